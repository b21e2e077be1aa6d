"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Each round first ties a node's larger neighbours, then its smaller ones, to the
    smallest node that it knows, until every component is a star.  Rounds are
    written to the shared work folder, so that none is computed again.
    """
    spark = edges.sparkSession
    folder, turn = new_work_dir(spark, "components"), 0

    def saved(df: DataFrame) -> tuple[DataFrame, tuple]:
        nonlocal turn
        path, turn = f"{folder}/{turn}", turn + 1
        df.write.parquet(path)
        kept = spark.read.schema("a long, b long").parquet(path)
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, state = saved(down.distinct())
    while state[0]:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        before = state
        stars, state = saved(small)
        if state == before:
            break
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))
