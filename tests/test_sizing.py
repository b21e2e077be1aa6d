"""Size checks before broadcasting, and the bound on hot keys."""

from collocate.operators.sizing import broadcast_if_small, hot_keys, lookup_join


def _hinted(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString() or \
        "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_below_the_limit(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert _hinted(broadcast_if_small(small, max_rows=100))
    assert not _hinted(broadcast_if_small(big, max_rows=100))


def test_hot_keys_are_bounded_by_rows_over_threshold(spark):
    rows = spark.range(10_000).selectExpr("CAST(id % 7 AS INT) AS k", "id AS v")
    hot = hot_keys(rows, ["k"], min_rows=1_400).collect()
    # 10,000 rows / 1,400 per hot key: at most 7 keys, here every key qualifies.
    assert len(hot) <= 10_000 // 1_400 and {r.k for r in hot} == set(range(7))
    assert hot_keys(rows, ["k"], min_rows=2_000).count() == 0


def test_salted_join_keeps_every_row(spark):
    left = spark.range(5_000).selectExpr("CAST(id % 3 AS INT) AS k", "CAST(id AS STRING) AS s")
    right = spark.createDataFrame([(0, "zero"), (1, "one")], "k int, name string")
    plain = left.join(right, ["k"], "left")
    salted = lookup_join(left, right, ["k"], hot_keys(left, ["k"], 1_000), "s", buckets=8)
    assert sorted(plain.collect()) == sorted(salted.collect())
