"""Significance of pair scores with a correction for testing many pairs.

G² is asymptotically chi-square distributed with one degree of freedom under
independence, so a pair's p-value is erfc(sqrt(G² / 2)).  A decade scores
millions of pairs, so a fixed cut such as 10.828 (p < 0.001) lets thousands of
chance associations through.  Two corrections are given per (lang, decade):

* Bonferroni: p <= alpha / m, with m the number of scored pairs;
* Benjamini-Hochberg (false discovery rate alpha): with pairs in rank order
  (best score first, so p ascending), the k best pairs are significant where
  k is the largest rank i with p_i <= i * alpha / m.

Both need only the full ranking (range-partitioned, see
``collocate.operators.ranking``) and per-decade aggregates; no decade is ever
gathered into one task.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.score import ranking_score
from collocate.operators.sizing import broadcast_if_small

GROUP = ["lang", "decade"]
_erfc = np.vectorize(math.erfc, otypes=[float])


def _survival(llr: pd.Series) -> pd.Series:
    values = np.sqrt(np.maximum(llr.to_numpy(dtype=float), 0.0) / 2.0)
    return pd.Series(_erfc(values))


def chi_square_1df_survival(llr):
    """P(X >= llr) for X chi-square with one degree of freedom (Arrow-batched)."""
    return F.pandas_udf(_survival, "double")(llr)


def corrected_significance(ranked: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Pairs significant after the Benjamini-Hochberg correction at ``alpha``.

    ``ranked`` holds every scored pair with its rank.  Returns lang, decade,
    rank, w1, w2, llr, p_value and ``bonferroni`` (also significant after the
    stricter Bonferroni correction).
    """
    # No pair passes with a p-value above alpha; those far above it need none.
    least = 0.99 * NormalDist().inv_cdf(1 - alpha / 2) ** 2
    with_p = ranked.where(ranking_score() >= least).withColumn("p_value", chi_square_1df_survival(ranking_score()))
    sizes = ranked.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_m"))
    tested = with_p.join(broadcast_if_small(sizes), GROUP)
    passing = F.when(F.col("p_value") <= F.col("rank") * F.lit(alpha) / F.col("_m"),
                     F.col("rank"))
    cutoffs = tested.groupBy(*GROUP).agg(F.max(passing).alias("_k"))
    return (tested.join(broadcast_if_small(cutoffs), GROUP)
            .where(F.col("rank") <= F.col("_k"))
            .select("lang", "decade", "rank", "w1", "w2", "llr", "p_value",
                    (F.col("p_value") <= F.lit(alpha) / F.col("_m")).alias("bonferroni")))
