"""Join helpers that check sizes before broadcasting and split hot keys.

Two hazards grow with the corpus: broadcasting a table whose size nobody
checked, and a single hot key (one very frequent first word, say) sending a
third of all rows to one task.  ``broadcast_if_small`` broadcasts only after a
bounded count proves the table small and otherwise leaves the join to a
shuffle.  ``hot_keys`` + ``lookup_join`` salt exactly the keys that carry many
rows: their rows are spread over several sub-keys and the matching lookup row
is copied into each, so no task receives a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side with at most this many rows is broadcast.
BROADCAST_MAX_ROWS = 1_000_000
# A key with at least this many rows on the big side is split.  The hot-key
# table therefore has at most (big side rows / HOT_KEY_MIN_ROWS) rows, which
# bounds what is broadcast to mark hot rows.
HOT_KEY_MIN_ROWS = 2_000_000
# How many sub-keys one hot key is spread over.
SALT_BUCKETS = 64


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; the caller's join then shuffles instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, keys: Sequence[str],
             min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Keys of ``df`` that carry at least ``min_rows`` rows, as (keys..., _hot=true).

    Computed with a partial (map-side) count, so the shuffle carries one row
    per key and map task.  At most ``count(df) / min_rows`` keys come back.
    """
    return (df.groupBy(*keys).count()
            .where(F.col("count") >= min_rows)
            .select(*keys, F.lit(True).alias("_hot")))


def lookup_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                hot: DataFrame | None, spread_col: str,
                buckets: int = SALT_BUCKETS, how: str = "left") -> DataFrame:
    """Join ``right`` (at most one row per key) onto ``left`` on ``keys``.

    Rows of ``left`` whose key is in ``hot`` get a salt from a hash of
    ``spread_col``; the matching ``right`` row is copied once per salt.  Other
    keys use salt 0 on both sides, so the join is an ordinary shuffle join for
    them and the result equals the plain join row for row.
    """
    keys = list(keys)
    if hot is None:
        return left.join(right, keys, how)
    marks = F.broadcast(hot)
    salted_left = (left.join(marks, keys, "left")
                   .withColumn("_salt", F.when(
                       F.col("_hot"),
                       F.pmod(F.xxhash64(spread_col), F.lit(buckets)).cast("int"))
                       .otherwise(F.lit(0)))
                   .drop("_hot"))
    salted_right = (right.join(marks, keys, "left")
                    .withColumn("_salt", F.explode(F.when(
                        F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                        .otherwise(F.array(F.lit(0)))))
                    .drop("_hot"))
    return salted_left.join(salted_right, keys + ["_salt"], how).drop("_salt")
