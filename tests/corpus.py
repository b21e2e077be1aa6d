"""Small hand-made corpora for the tests (all words and counts are invented)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

COUNT_SCHEMA = ("lang string, gram string, year int, match_count bigint, page_count bigint, "
                "volume_count bigint, shard string, loaded_at timestamp")
LOADED = datetime.datetime(2026, 2, 2, 0, 0, 0)

# One language with the stop list "the", "of".
GOLDEN_ONEGRAMS = [
    ("new", 1990, 12), ("new", 1999, 8), ("york", 1995, 30), ("city", 1993, 100),
    ("The", 1994, 100), ("filler", 1991, 750), ("the", 1992, 5000), ("two words", 1990, 9),
    ("new", 2000, 5), ("york", 2009, 5), ("filler", 2001, 90),
]
GOLDEN_TWOGRAMS = [
    ("new york", 1990, 4), ("new york", 1999, 6), ("york new", 1995, 10), ("The city", 1994, 1),
    ("new city", 1996, 2), ("the city", 1992, 40), ("city of", 1992, 30), ("new zeal", 1997, 3),
    ("new york", 1985, 1), ("new york city", 1990, 2), ("new york", 2005, 5),
]
GOLDEN_STOP = ["the", "of"]

# Expected flagship rows: decade, rank, w1, w2, c12, c1, c2, n, llr.
GOLDEN_TOP = [
    (199, 1, "new", "york", 10, 20, 30, 1000, 46.496606),
    (199, 2, "york", "new", 10, 30, 20, 1000, 46.496606),
    (199, 3, "The", "city", 1, 100, 100, 1000, 15.238033),
    (199, 4, "new", "city", 2, 20, 100, 1000, 0.0),
    (200, 1, "new", "york", 5, 5, 5, 100, 39.703049),
]


def count_table(spark: SparkSession, rows, lang: str = "eng", shard: str = "f-000",
                loaded_at: datetime.datetime = LOADED) -> DataFrame:
    return spark.createDataFrame(
        [(lang, g, y, c, None, None, shard, loaded_at) for g, y, c in rows], COUNT_SCHEMA)


def stop_table(spark: SparkSession, words, lang: str = "eng") -> DataFrame:
    return spark.createDataFrame([(lang, w) for w in words], "lang string, word string")
