"""Association measures, and how well each separates collocations from other pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def association_measures(scores: DataFrame) -> DataFrame:
    """A row for each scored pair and measure, with the measure's value.

    Values are rounded, so that pairs that are equally associated compare as equal.
    """
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "n"))
    values = {"llr": F.round("llr", 6), "frequency": c12,
              "pmi": F.round(F.log(c12 * n / (c1 * c2)), 12),
              "dice": F.round(2 * c12 / (c1 + c2), 12),
              "t_score": F.round((c12 - c1 * c2 / n) / F.sqrt(c12), 12)}
    return scores.where("c12 > 0").select("*", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in values.items()])))


def separation(labelled: DataFrame) -> DataFrame:
    """Per language and measure, the share of couples of a positive (label 1) and a
    negative (0) in which the positive has the higher value; equal values count half.

    NULL if one of the two kinds is missing.  Only judged pairs take part, so the
    window over a language's values stays small.
    """
    lower = Window.partitionBy("lang", "measure").orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1)
    levels = (labelled.groupBy("lang", "measure", "value")
              .agg(F.count_if(F.col("label") == 1).alias("yes"), F.count_if(F.col("label") == 0).alias("no"))
              .withColumn("below", F.coalesce(F.sum("no").over(lower), F.lit(0))))
    return (levels.groupBy("lang", "measure")
            .agg(F.sum("yes").alias("positives"), F.sum("no").alias("negatives"),
                 F.sum(F.col("yes") * (2 * F.col("below") + F.col("no"))).alias("_halves"))
            .select("lang", "measure", "positives", "negatives", F.try_divide(
                F.col("_halves").cast("double"),
                (2 * F.col("positives") * F.col("negatives")).cast("double")).alias("auc")))
