"""Exact deduplication and the similarity join against brute force on invented texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from collocate.llm import jaccard_join, repeats
from collocate.llm.components import connected_components
from collocate.llm.phrase_dedup import recurring_words
from collocate.llm.suffix_dedup import (common_prefixes, remove_repeated_strings, repeated_strings,
                                        suffix_array)
from corpus_pipeline import remove_near_duplicates

SCHEMA = "doc_id long, text string, _row string, spans int, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6)))
    shared = [" ".join(word() for _ in range(60)) for _ in range(3)]
    out = [None, "", " \n ", "one", "one", "a" * 900, "ab" * 300, shared[0], shared[0]]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rnd.randint(0, 80)))]
        parts += rnd.sample(shared, rnd.randint(0, 2)) + [" ".join(word() for _ in range(20))]
        out.append(rnd.choice(" \n\t").join(parts))
    for _ in range(40):  # copies of one text with small changes
        words = shared[1].split() + shared[2].split()
        for _ in range(rnd.randint(0, 6)):
            words[rnd.randrange(len(words))] = word()
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns have the names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def covered(symbols, length, count):
    hit = [False] * len(symbols)
    for i in range(len(symbols) - length + 1):
        if count[tuple(symbols[i:i + length])] > 1:
            hit[i:i + length] = [True] * length
    return hit


def windows(sequences, length):
    return Counter(tuple(s[i:i + length]) for s in sequences for i in range(len(s) - length + 1))


@pytest.mark.parametrize("hot", [1, 4000])
def test_repeated_strings(spark, work_dir, docs, texts, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_ROWS", hot)
    data = [(t or "").encode() for t in texts]
    count = windows(data, 200)
    docs.write.parquet(f"{work_dir}/docs")
    for row in repeated_strings(spark.read.parquet(f"{work_dir}/docs")).collect():
        text, hit = data[row.doc_id], covered(data[row.doc_id], 200, count)
        runs = sum(a and not b for a, b in zip(hit, [False, *hit]))
        kept = bytes(b for b, gone in zip(text, hit) if not gone)
        assert tuple(row)[1:] == (len(text), sum(hit), runs, hashlib.sha256(kept).hexdigest())


def test_recurring_words(spark, work_dir, docs, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = windows(words, 35)
    docs.write.parquet(f"{work_dir}/docs")
    for row in recurring_words(spark.read.parquet(f"{work_dir}/docs")).collect():
        own = words[row.doc_id]
        hit = covered(own, 35, count)
        kept = " ".join(w for w, gone in zip(own, hit) if not gone)
        assert tuple(row)[1:] == (len(own), sum(hit), hashlib.sha256(kept.encode()).hexdigest())


def test_cut_texts_keep_their_columns(spark):
    rows = [(1, "é" * 300, 5), (2, None, None), (3, "short", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert sorted(map(tuple, remove_repeated_strings(docs).collect())) == [
        (1, "", 0), (2, None, None), (3, "short", 5)]


def test_cut_texts_keep_columns_with_any_name(spark):
    rows = [(1, "é" * 300, "a", 7), (2, "short", "b", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, spans int")
    found = remove_repeated_strings(docs)
    assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == [(1, "", "a", 7), (2, "short", "b", 8)]


def test_suffix_arrays():
    rnd = random.Random(3)
    for _ in range(150):
        letters = [rnd.randint(0, rnd.choice([0, 1, 9])) for _ in range(rnd.randint(1, 60))]
        order = suffix_array(np.array(letters), 10)
        assert order.tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])
        shared = common_prefixes(np.array(letters), order)
        for a, b in zip(order, order[1:]):
            n = int(shared[b])
            assert letters[a:a + n] == letters[b:b + n] and letters[a + n:a + n + 1] != letters[b + n:b + n + 1]


@pytest.mark.parametrize("region, size, percent", [(3, 4, 85), (4000, 4, 85), (4000, 5, 80)])
def test_similarity_groups(docs, texts, monkeypatch, region, size, percent):
    monkeypatch.setattr(jaccard_join, "REGION", region)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in jaccard_join.similarity_groups(docs, percent, size).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_components_of_a_chain_and_of_nothing(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [repeated_strings, recurring_words, jaccard_join.similarity_groups])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = "some words that are the same in all of these rows"
    rows = [(5, text, "a"), (3, text.upper(), "b"), (9, "other", None), (None, text, "c"), (7, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.key or "" for r in kept.collect()) == ["", "b", "d"]


def test_one_row_of_repeated_rows_stays(spark):
    text = "a text that was delivered several times over"
    rows = [(1, text), (1, text), (1, text + " again"), (None, "no number at all"), (None, "no number at all"),
            (2, None), (2, None), (3, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = jaccard_join.drop_near_duplicates(docs, percent=60)
    found = sorted(((r.doc_id or 0, r.text or "") for r in kept.collect()))
    assert [i for i, _ in found] == [0, 1, 2, 2, 3]


def test_text_delivered_twice_is_not_cut_away(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    kept = remove_repeated_strings(remove_near_duplicates(spark, docs, ""))
    assert [r.text for r in kept.collect()] == [text]


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    near = words[:50] + [f"x{i}" for i in range(6)] + words[56:]  # 90 of 110 runs of five words
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert [r.doc_id for r in remove_near_duplicates(spark, docs, "").collect()] == [1]
