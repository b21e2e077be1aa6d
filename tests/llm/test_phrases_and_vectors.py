"""Fingerprints, fixed phrases and whitening against brute force on invented rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from collocate.llm import phrase_mining, simhash
from collocate.llm.phrase_mining import fixed_phrases
from collocate.llm.simhash import GrayIndex, fingerprint_groups
from collocate.llm.whitening import whitened_rows


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_of(codes, differences):
    """The smallest place that links lead to, for each fingerprint."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if (a ^ b).bit_count() <= differences and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("crowds", [1, 12])
def test_gray_index(crowds):
    rnd = random.Random(crowds)
    codes = set()
    for _ in range(crowds):
        centre = rnd.getrandbits(64)
        codes |= {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))) for _ in range(240 // crowds)}
    index = GrayIndex(np.array(sorted(codes), np.uint64))
    assert index.join(4).tolist() == groups_of(index.codes.tolist(), 4)


@pytest.mark.parametrize("bucket", [4000, 3])
def test_fingerprint_groups(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("ABcdé") for _ in range(rnd.randint(1, 6)))
    base = [word() for _ in range(300)]
    texts = [None, "", " \n\t", "One", "one", "two words", " ", " ".join(base), " ".join(base).upper()]
    for _ in range(50):
        words = base if rnd.random() < 0.5 else [word() for _ in range(rnd.randint(1, 90))]
        words = [word() if rnd.random() < 0.02 else w for w in words]
        texts.append(rnd.choice([" ", "\n", "\x0b  "]).join(words))
    codes = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
                  for i in range(max(1, len(words) - 3) if words else 0)]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    expected = [(i, f"{c:016x}", g) for i, (c, g) in enumerate(zip(codes, groups_of(codes, 4)))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, code int, component string").repartition(3)
    assert sorted(map(tuple, fingerprint_groups(docs).collect())) == expected


@pytest.mark.parametrize("group, top", [(500_000, 2000), (40, 5)])
def test_fixed_phrases(spark, monkeypatch, group, top):
    monkeypatch.setattr(phrase_mining, "GROUP_SUFFIXES", group)
    rnd = random.Random(4)
    rows = [(None, None), ("en", ""), (None, "a b a b a b"), ("de", "…"), ("en", "x\x01y x\x00 x y"), ("en", "a" * 3000)]
    for _ in range(120):
        words = [rnd.choice(["A", "b", "c", "dé", "e\x01", "f-g"]) + rnd.choice(["", "", "", ".", ",", "\n", "\r\n", "\t", "  "])
                 for _ in range(rnd.randint(0, 60))]
        rows.append((rnd.choice(["en", "en", "de", None]), " ".join(words)))
    counts, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:j])) for i in range(len(words))
                          for j in range(i + 1, min(i + 5, len(words)) + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= 5}
    covered = {(lang, p[i:j]) for (lang, p), n in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
               if j - i < len(p) and n >= counts[lang, p[i:j]]}
    found = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in covered:
            n = total[lang]
            score, k = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    expected = [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, rows_of in found.items()
                for rank, (score, a, phrase, l, r) in enumerate(sorted(rows_of)[:top], 1)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    assert sorted(map(tuple, fixed_phrases(docs.repartition(4), least=5, top=top).collect())) == sorted(expected)


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(200, 12)) @ rng.normal(size=(12, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(5, values[5].tolist())]
    odd = [(900, None), (901, [None] * 12), (902, [float("inf")] * 12), (903, [float("nan")] + [0.0] * 11)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, n int")
    x = np.floor(1024 * np.array([v for _, v in rows])).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    white = centred @ axes[:, :8] / np.sqrt(variances[:8])
    found = whitened_rows(vectors.repartition(3)).orderBy("vec_id", "component").collect()
    assert len(found) == 8 * n
    for row in found:
        assert row.n == n and row.deviation == ((n * x[row.vec_id] - sums) ** 2).sum()
        assert abs(abs(row.whitened) - abs(white[row.vec_id, row.component - 1])) < 1e-9
        assert abs(row.explained - variances[row.component - 1] / variances.sum()) < 1e-9
        assert row.identity_error < 1e-9


def test_whitening_of_rows_in_few_directions(spark):
    schema = "vec_id long, embedding array<double>"
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], schema)
    assert {(r.component, round(r.explained, 9)) for r in whitened_rows(line).collect()} == {(1, 1.0)}
    assert whitened_rows(spark.createDataFrame([(1, [1.0]), (2, [1.0])], schema)).count() == 0
    short = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0]), (3, [2.0, 3.0]), (4, [])], schema)
    assert {r.vec_id for r in whitened_rows(short).collect()} == {1, 2, 3, 4}


@pytest.mark.parametrize("operator", [fingerprint_groups, fixed_phrases, whitened_rows])
def test_empty_tables(spark, operator):
    schema = "doc_id long, lang string, text string, vec_id long, embedding array<double>"
    assert operator(spark.createDataFrame([], schema)).count() == 0
