"""The collocation pipeline on a hand-sized corpus and on edge cases."""

import pytest
from pyspark.sql import functions as F

from collocate.operators import counting, joins
from collocate.plans.pipeline import CollocationPipeline
from collocate.sources.stopwords import clean_stop_list, stop_list_from_words
from tests.corpus import (GOLDEN_ONEGRAMS, GOLDEN_STOP, GOLDEN_TOP, GOLDEN_TWOGRAMS,
                          count_table, stop_table)


def golden(spark, **kwargs):
    return CollocationPipeline(count_table(spark, GOLDEN_ONEGRAMS),
                               count_table(spark, GOLDEN_TWOGRAMS),
                               stop_table(spark, GOLDEN_STOP), **kwargs)


@pytest.mark.parametrize("hot", [None, 1])
def test_golden_top(spark, hot):
    rows = golden(spark, hot_min_rows=hot).top().orderBy("decade", "rank").collect()
    got = [(r.decade, r.rank, r.w1, r.w2, r.c12, r.c1, r.c2, r.n, round(r.llr, 6)) for r in rows]
    assert got == GOLDEN_TOP
    assert all(r.lang == "eng" for r in rows)


def test_golden_top_one(spark):
    rows = golden(spark).top(k=1).orderBy("decade").collect()
    assert [(r.decade, r.w1, r.w2) for r in rows] == [(199, "new", "york"), (200, "new", "york")]


def test_golden_missing_partners(spark):
    missing = {(r.decade, r.w1, r.w2): r.missing
               for r in joins.incomplete_pairs(golden(spark).stats).collect()}
    assert missing == {(199, "new", "zeal"): "c2", (198, "new", "york"): "c1,c2,n"}


def test_counts_are_64_bit_and_case_sensitive(spark):
    one = count_table(spark, [("Shat", 1990, 2_000_000_000), ("Shat", 1991, 2_000_000_000),
                              ("shat", 1990, 5), ("  Shat\t", 1992, 1), ("a b", 1990, 1),
                              ("", 1990, 1), ("Shat", None, 3)])
    stop = stop_table(spark, ["shat"])
    rows = {(r.decade, r.word): r.c for r in counting.unigram_counts(one, stop).collect()}
    assert rows == {(199, "Shat"): 4_000_000_001}


def test_one_digit_years_fall_in_decade_zero(spark):
    one = count_table(spark, [("x", 7, 1), ("x", 3, 2)])
    assert [(r.decade, r.c) for r in counting.unigram_counts(one, None).collect()] == [(0, 3)]


def test_spacing_variants_are_one_pair(spark):
    two = count_table(spark, [("a b", 1990, 1), (" a  b ", 1991, 2), ("a\tb", 1992, 3),
                              ("b a", 1990, 1), ("a a", 1990, 4)])
    rows = {(r.w1, r.w2): r.c12 for r in counting.bigram_counts(two, None).collect()}
    assert rows == {("a", "b"): 6, ("b", "a"): 1, ("a", "a"): 4}


def test_stop_list_cleaning(spark):
    raw = spark.createDataFrame(
        [("eng", 1, " the"), ("eng", 2, "the\t"), ("eng", 3, "\tthe \r"), ("eng", 4, ""),
         ("eng", 5, "THE"), ("heb", 1, " של ")], "lang string, line_no int, word string")
    got = sorted((r.lang, r.word) for r in clean_stop_list(raw).collect())
    assert got == [("eng", "THE"), ("eng", "the"), ("heb", "של")]
    from_words = stop_list_from_words(spark, {"en": ["the", "the ", "of"]})
    assert sorted(r.word for r in from_words.collect()) == ["of", "the"]


def test_result_does_not_depend_on_partitioning(spark):
    pipe = golden(spark)
    again = CollocationPipeline(count_table(spark, GOLDEN_ONEGRAMS).repartition(5),
                                count_table(spark, list(reversed(GOLDEN_TWOGRAMS))).repartition(3),
                                stop_table(spark, GOLDEN_STOP))
    assert sorted(pipe.top().collect()) == sorted(again.top().collect())


def test_empty_input_keeps_schema(spark):
    empty = count_table(spark, [])
    top = CollocationPipeline(empty, empty, None).top()
    assert top.count() == 0
    assert top.columns == ["lang", "decade", "rank", "w1", "w2", "c12", "c1", "c2", "n", "llr"]


def test_salted_lookup_equals_plain_join(spark):
    rows = [(f"Shat w{i}", 1990, 1) for i in range(300)] + [("x y", 1990, 2)]
    words = [("Shat", 1990, 50)] + [(f"w{i}", 1990, 1) for i in range(300)] + [("x", 1990, 1)]
    two, one = count_table(spark, rows), count_table(spark, words)
    plain = CollocationPipeline(one, two, None).stats.collect()
    salted = CollocationPipeline(one, two, None, hot_min_rows=10).stats.collect()
    assert sorted(plain) == sorted(salted)
    assert len(salted) == 301
    assert F is not None


def test_salting_switches_on_without_adaptive_skew_handling(spark):
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        pipe = golden(spark)
        assert pipe.hot_min_rows is not None
        rows = pipe.top().orderBy("decade", "rank").collect()
        assert [(r.decade, r.rank, r.w1, r.w2) for r in rows] == [t[:4] for t in GOLDEN_TOP]
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    assert golden(spark).hot_min_rows is None


def test_without_adaptive_execution_totals_are_broadcast_after_a_check(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pipe = golden(spark)
        assert pipe.check_totals and pipe.materialize_unigrams and pipe.hot_min_rows
        rows = pipe.top().orderBy("decade", "rank").collect()
        assert [(r.decade, r.rank, r.w1, r.w2) for r in rows] == [t[:4] for t in GOLDEN_TOP]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_stop_list_files(spark, work_dir):
    import os
    from collocate.sources.stopwords import load_stop_list_files
    path = os.path.join(work_dir, "eng.txt")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(" the\nthe\t\r\n\nof  \nOf\n")
    got = sorted((r.lang, r.word) for r in load_stop_list_files(spark, {"eng": path}).collect())
    assert got == [("eng", "Of"), ("eng", "of"), ("eng", "the")]
