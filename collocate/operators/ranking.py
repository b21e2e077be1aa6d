"""Ordering, ranking and top-k within groups.

``top_k`` numbers rows with ``row_number`` and keeps the first k.  Spark plans
that as a WindowGroupLimit on both sides of the shuffle, so each map task
sends at most k rows per group: a huge group never reaches one task whole.

``rank_all`` numbers *every* row of each group without a per-group window.
A window over (lang, decade) would put a whole decade, billions of pairs at
full scale, into one task.  Instead the rows are range-partitioned on the full
sort key, so one group spreads over many tasks in order; each row's position
is its offset inside its partition plus the rows of its group in earlier
partitions, taken from a small per-partition count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collocate.functions.score import ranking_score
from collocate.operators.sizing import broadcast_if_small
from collocate.session import checkpoint_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
          k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``; ties at the cut add none."""
    window = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= k))


def rank_all(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
             rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Number every row of each group from 1 by ``order_cols`` (no gaps, no shared ranks).

    ``order_cols`` must order rows within a group totally, so the numbering is
    the same however often a lost partition is recomputed.  The numbered rows
    are saved to the session's checkpoint folder before the offsets are joined
    in, so that both come from the same partitions.  Positions are 64-bit.
    """
    order = _cols(order_cols)
    keys = [F.col(c) for c in group_cols] + order
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id()))
    checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    group = list(group_cols)
    per_part = (numbered.groupBy("_part", *group)
                .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per (partition, group): at most partitions x groups rows.
    offsets = per_part.withColumn(
        "_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    joined = numbered.join(
        broadcast_if_small(offsets.select("_part", *group, "_first", "_before")),
        ["_part", *group])
    return (joined.withColumn(rank_col, position())
            .drop("_part", "_row", "_first", "_before"))


def position() -> Column:
    """A row's place in its group: its place in the partition after all earlier ones."""
    return F.col("_row") - F.col("_first") + F.lit(1) + F.col("_before")


def pair_order(score_col: str = "llr") -> list[Column]:
    """Best score first (rounded to 6 places), then w1, then w2 by code point."""
    return [ranking_score(score_col).desc(), F.col("w1").asc(), F.col("w2").asc()]


def top_pairs_per_decade(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best-scoring pairs of each language and decade, with rank."""
    return top_k(scores, ["lang", "decade"], pair_order(), k)


def rank_pairs(scores: DataFrame) -> DataFrame:
    """Every scored pair of each language and decade with its rank."""
    return (rank_all(scores, ["lang", "decade"], pair_order())
            .withColumn("rank", F.col("rank").cast("int")))
