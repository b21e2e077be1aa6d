"""Ranking: the range-partitioned full ranking against a window, and top-k ties."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from collocate.operators.ranking import position, rank_all, rank_pairs, top_pairs_per_decade


def _scores(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = [("eng" if i % 3 else "heb", 190 + i % 4, f"w{rnd.randrange(60)}", f"v{i}",
             float(rnd.randrange(40)) / 4) for i in range(n)]
    return spark.createDataFrame(rows, "lang string, decade int, w1 string, w2 string, llr double")


def test_rank_all_equals_window(spark):
    scores = _scores(spark).repartition(7)
    window = Window.partitionBy("lang", "decade").orderBy(
        F.round("llr", 6).desc(), "w1", "w2")
    want = scores.withColumn("rank", F.row_number().over(window))
    assert sorted(rank_pairs(scores).collect()) == sorted(want.collect())


def test_positions_pass_32_bits(spark):
    row = spark.sql("select 2L as _row, 1L as _first, 3000000000L as _before")
    assert row.select(position().alias("pos")).first().pos == 3_000_000_002


def test_global_positions_have_no_gaps(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(9)
    got = rank_all(df, [], ["k"], "pos", num_partitions=6)
    rows = got.collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    assert all(r.pos == r.k + 1 for r in rows)


def test_tie_at_the_cut_adds_no_rows(spark):
    rows = [("eng", 199, f"a{i:03d}", "b", 5.0) for i in range(101)]
    df = spark.createDataFrame(rows, "lang string, decade int, w1 string, w2 string, llr double")
    top = top_pairs_per_decade(df, 100).collect()
    assert len(top) == 100
    assert sorted(r.w1 for r in top) == [f"a{i:03d}" for i in range(100)]


def test_rounding_decides_ties(spark):
    rows = [("eng", 199, "b", "x", 1.0000000001), ("eng", 199, "a", "x", 1.0)]
    df = spark.createDataFrame(rows, "lang string, decade int, w1 string, w2 string, llr double")
    assert [r.w1 for r in top_pairs_per_decade(df, 1).collect()] == ["a"]
