"""Interpolated Kneser-Ney smoothing of next-word probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.sizing import broadcast_if_small


def kneser_ney(pairs: DataFrame) -> DataFrame:
    """Add p, backoff and continuation to saved pair counts (lang, w1, w2, c12).

    Each count gives up the same discount.  What the pairs of a first word give up is
    its ``backoff``; all second words, seen after it or not, share that by their
    ``continuation``, the part of all different pairs that they end.
    """
    def kinds(count: int):
        return F.count(F.when(F.col("c12") == count, 1))

    discount = F.coalesce(F.try_divide(kinds(1), kinds(1) + 2 * kinds(2)), F.lit(0.0))
    languages = pairs.groupBy("lang").agg(discount.alias("d"), F.count("*").alias("all_pairs"))
    first = pairs.groupBy("lang", "w1").agg(F.sum("c12").alias("s"), F.count("*").alias("followers"))
    second = pairs.groupBy("lang", "w2").agg(F.count("*").alias("leaders"))
    return (pairs.join(broadcast_if_small(languages), "lang").join(first, ["lang", "w1"]).join(second, ["lang", "w2"])
            .withColumn("backoff", F.col("d") * F.col("followers") / F.col("s"))
            .withColumn("continuation", F.col("leaders") / F.col("all_pairs"))
            .withColumn("p", (F.col("c12") - F.col("d")) / F.col("s") + F.col("backoff") * F.col("continuation"))
            .select("lang", "w1", "w2", "c12", "p", "backoff", "continuation"))
