"""Attaching word counts and decade totals to pair counts.

Each pair (lang, decade, w1, w2, c12) gets c1 = the count of w1 and c2 = the
count of w2 in the same language and decade, and n = that decade's token
total.  The joins are left joins: no pair is added or lost, and a missing
partner is NULL (never a neighbour's or another decade's value).

The word lookups are shuffle joins on (lang, decade, word), because the
vocabulary grows with the corpus.  A first word such as a very common name can
own a large share of all pairs, so keys carrying many pairs are salted (see
``collocate.operators.sizing``).  The decade totals are one row per language
and decade; adaptive execution broadcasts them after measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.sizing import (
    HOT_KEY_MIN_ROWS, broadcast_if_small, hot_keys, lookup_join)

PAIR_KEY = ["lang", "decade", "w1", "w2"]
STAT_COLS = ["lang", "decade", "w1", "w2", "c12", "c1", "c2", "n"]


def attach_first_word_count(bigrams: DataFrame, unigrams: DataFrame,
                            hot_min_rows: int | None = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Add c1, the decade count of w1 (NULL when w1 has no 1-gram count)."""
    lookup = unigrams.select("lang", "decade", F.col("word").alias("w1"),
                             F.col("c").alias("c1"))
    keys = ["lang", "decade", "w1"]
    hot = hot_keys(bigrams, keys, hot_min_rows) if hot_min_rows else None
    return lookup_join(bigrams, lookup, keys, hot, spread_col="w2")


def attach_second_word_count(pairs: DataFrame, unigrams: DataFrame,
                             hot_min_rows: int | None = HOT_KEY_MIN_ROWS,
                             hot_source: DataFrame | None = None) -> DataFrame:
    """Add c2, the decade count of w2; word order is kept even when w1 = w2.

    ``hot_source`` is the table to find hot w2 keys in (the pair counts
    before the first join, so the first join is not computed twice).
    """
    lookup = unigrams.select("lang", "decade", F.col("word").alias("w2"),
                             F.col("c").alias("c2"))
    keys = ["lang", "decade", "w2"]
    hot = (hot_keys(hot_source if hot_source is not None else pairs, keys, hot_min_rows)
           if hot_min_rows else None)
    return lookup_join(pairs, lookup, keys, hot, spread_col="w1")


def attach_decade_total(pairs: DataFrame, totals: DataFrame, checked: bool = False) -> DataFrame:
    """Add n, the token total of the pair's own language and decade.

    The totals hold one row per language and decade.  Adaptive execution
    measures them once their stage has run and broadcasts them when they are
    under the broadcast threshold, as they are for any real calendar.  With
    ``checked`` the totals are counted first (cheap when they come from saved
    word counts) and broadcast when small.
    """
    small = totals.select("lang", "decade", "n")
    if checked:
        small = broadcast_if_small(small)
    return pairs.join(small, ["lang", "decade"], "left")


def pair_decade_totals(bigrams: DataFrame, unigrams: DataFrame, totals: DataFrame,
                       hot_min_rows: int | None = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Every pair with c1, c2 and n attached (NULL where a partner is missing)."""
    with_c1 = attach_first_word_count(bigrams, unigrams, hot_min_rows)
    with_c2 = attach_second_word_count(with_c1, unigrams, hot_min_rows, hot_source=bigrams)
    return attach_decade_total(with_c2, totals).select(*STAT_COLS)


def complete_pairs(stats: DataFrame) -> DataFrame:
    """Pairs whose c1, c2 and n are all known (written as IS NOT NULL tests, so
    the optimizer turns the outer joins above into inner joins)."""
    return stats.where(F.col("c1").isNotNull() & F.col("c2").isNotNull()
                       & F.col("n").isNotNull())


def incomplete_pairs(stats: DataFrame) -> DataFrame:
    """Pairs missing c1, c2 or n, with ``missing`` naming them in the order c1,c2,n."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("c1", "c2", "n")])
    return (stats.where(F.col("c1").isNull() | F.col("c2").isNull() | F.col("n").isNull())
            .withColumn("missing", missing))
