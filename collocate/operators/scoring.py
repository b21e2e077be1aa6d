"""Scoring complete pair statistics with Dunning's G²."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.score import (
    cell_counts, llr_score, log_likelihoods, pair_probabilities_cols, valid_table)

PAIR_KEY = ["lang", "decade", "w1", "w2"]


def with_cells(stats: DataFrame) -> DataFrame:
    """Add the exact 2x2 cells k11, k12, k21, k22."""
    return stats.withColumns(cell_counts())


def impossible_pairs(complete: DataFrame) -> DataFrame:
    """Complete pairs whose counts cannot form a 2x2 table (n = 0 or a cell < 0)."""
    return with_cells(complete).where(~valid_table())


def score_pairs(complete: DataFrame) -> DataFrame:
    """Valid complete pairs with llr; impossible tables get no score."""
    return complete.where(valid_table()).withColumn("llr", llr_score())


def pair_probabilities(complete: DataFrame) -> DataFrame:
    """p, p1, p2 for every complete pair (NULL on a zero denominator)."""
    return complete.select(*PAIR_KEY, *[c.alias(name) for name, c in
                                        pair_probabilities_cols().items()])


def hypothesis_log_likelihoods(complete: DataFrame) -> DataFrame:
    """ll_indep and ll_dep of every scorable pair."""
    return (complete.where(valid_table())
            .select(*PAIR_KEY, *[c.alias(name) for name, c in log_likelihoods().items()]))


SIGNIFICANCE_0_1_PERCENT = 10.828  # chi-square, 1 degree of freedom, 0.999 quantile


def significance_by_group(scores: DataFrame, group=("lang", "decade"),
                          threshold: float = SIGNIFICANCE_0_1_PERCENT) -> DataFrame:
    """Per group: scored pairs, pairs with llr >= threshold, and their share."""
    return (scores.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count(F.when(F.col("llr") >= threshold, 1)).alias("significant"))
            .withColumn("share", F.col("significant") / F.col("scored")))
