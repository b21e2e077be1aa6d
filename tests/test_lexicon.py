"""Recurring phrases and periods of use against brute force on invented books."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from collocate.operators.periods import best_periods
from collocate.operators.recurrence import PHRASE_SCHEMA, recurring_phrases
from collocate.operators.similarity import similar_words
from collocate.operators.smoothing import kneser_ney
from collocate.plans.lexicon import gapped_collocations_by_decade

BOOK_SCHEMA = "book_id long, lang string, pub_year int, text string"


def recurring(books):
    """Every phrase of two books, but those that a longer one covers in all places."""
    places = defaultdict(list)
    for book_id, lang, year, text in books:
        for segment in (text or "").split(".") if lang is not None else []:
            words = segment.split()
            for i, j in itertools.combinations(range(len(words) + 1), 2):
                if j - i > 2:
                    places[lang, tuple(words[i:j])].append((book_id, year))
    found = []
    for (lang, p), at in places.items():
        longer = [q for (other, q), more in places.items() if other == lang and len(q) == len(p) + 1
                  and p in (q[1:], q[:-1]) and len(more) == len(at)]
        if len({b for b, _ in at}) > 1 and not longer:
            years = [y for _, y in at if y is not None]
            found.append((lang, " ".join(p), len(p), len(at), len({b for b, _ in at}),
                          min(years, default=None), max(years, default=None)))
    return sorted(found)


@pytest.mark.parametrize("words", ["ab", "abcde"])
def test_recurring_phrases(spark, words):
    rnd = random.Random(len(words))
    books = [(1, None, 1900, "a b c d"), (2, "eng", None, None), (3, "eng", None, ""), (4, "ger", 1900, "a a a a a a")]
    for i in range(5, 25):
        text = ". ".join(" ".join(rnd.choices(words, k=rnd.randint(0, 9))) for _ in range(3))
        books.append((i, rnd.choice(["eng", "eng", "ger"]), rnd.choice([1900, 1950, None]), text))
    books.append((99, "eng", 1999, books[8][3]))  # a later edition
    expected = recurring(books)
    assert expected
    found = recurring_phrases(spark.createDataFrame(books, BOOK_SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected


def test_no_books_give_no_phrases(spark):
    found = recurring_phrases(spark.createDataFrame([], BOOK_SCHEMA))
    assert found.count() == 0 and found.schema == spark.createDataFrame([], PHRASE_SCHEMA).schema


def test_best_periods():
    rng = np.random.default_rng(1)
    for _ in range(30):
        years = int(rng.integers(1, 8))
        total = rng.integers(1, 30, years)
        having = np.stack([rng.binomial(total, rng.random(years)) for _ in range(5)])
        cost = math.log(total.sum())

        def worth(row, cuts):
            value = -cost * len(cuts)
            for a, b in itertools.pairwise([0, *cuts, years]):
                n, k = int(total[a:b].sum()), int(row[a:b].sum())
                value += (k * math.log(k / n) if k else 0) + ((n - k) * math.log(1 - k / n) if k < n else 0)
            return value

        for row, begins in zip(having, best_periods(total, having, cost), strict=True):
            every = [c for n in range(years) for c in itertools.combinations(range(1, years), n)]
            assert begins[0] == 0
            assert math.isclose(worth(row, begins[1:]), max(worth(row, c) for c in every), abs_tol=1e-9)


def test_next_word_probabilities_sum_to_one(spark):
    rnd = random.Random(1)
    pairs = {(rnd.choice("abcd"), rnd.choice("abcdefgh")): rnd.choice([1, 1, 2, 3, 50]) for _ in range(25)}
    rows = [("eng", a, b, n) for (a, b), n in pairs.items()] + [("ger", "a", "b", 7)]
    found = kneser_ney(spark.createDataFrame(rows, "lang string, w1 string, w2 string, c12 long")).collect()
    continuation = {r.w2: r.continuation for r in found if r.lang == "eng"}
    assert math.isclose(sum(continuation.values()), 1)
    for first in {a for a, _ in pairs}:
        seen = {r.w2: r for r in found if (r.lang, r.w1) == ("eng", first)}
        backoff = next(iter(seen.values())).backoff
        unseen = sum(backoff * c for w, c in continuation.items() if w not in seen)
        assert math.isclose(sum(r.p for r in seen.values()) + unseen, 1)
    assert [(r.p, r.backoff) for r in found if r.lang == "ger"] == [(1.0, 0.0)]


@pytest.mark.parametrize("block_features,at_once", [(1 << 20, 1 << 21), (40, 50)])
def test_similar_words(spark, block_features, at_once):
    rnd = random.Random(3)
    words = {(lang, f"w{i}"): {f: rnd.choice([0.5, 1.0, 2.5])
                               for f in {1, *rnd.choices(range(40), k=rnd.randint(0, 9))}}
             for lang in ("eng", "ger") for i in range(40)}  # all words have feature 1
    rows = [(lang, word, f, weight) for (lang, word), own in words.items() for f, weight in own.items()]
    expected = []
    for (lang, word), own in words.items():
        found = []
        for (other_lang, other), its in words.items():
            common = own.keys() & its.keys()
            if other_lang == lang and other != word and len(common) > 1:
                both = sum(own[f] + its[f] for f in common) / (sum(own.values()) + sum(its.values()))
                found.append((-round(both, 9), other, len(common)))
        expected += [(lang, word, i, other, n, -s) for i, (s, other, n) in enumerate(sorted(found)[:3], 1)]
    features = spark.createDataFrame(rows, "lang string, word string, feature long, weight double")
    found = similar_words(features, 3, block_features, at_once).collect()
    assert sorted((*r[:5], round(r.similarity, 9)) for r in found) == sorted(expected)
    assert similar_words(features.limit(0)).count() == 0


def test_pairs_with_gaps_are_scored_without_moving_them_again(spark, sf001):
    plan = gapped_collocations_by_decade(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
