"""Stop lists: cleaning raw list lines and building lists from words."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.text import strip_controls


def clean_stop_list(lines: DataFrame) -> DataFrame:
    """One row per distinct (lang, word) of raw list lines.

    Every character U+0000..U+0020 is removed from both ends of a line (so
    padding with spaces, tabs or a carriage return does not matter); lines
    left empty are dropped.  Case, inner characters and Unicode form are kept.
    """
    return (lines
            .select("lang", strip_controls("word").alias("word"))
            .where(F.length("word") > 0)
            .distinct())


def stop_list_from_words(spark: SparkSession,
                         words: Mapping[str, Iterable[str]]) -> DataFrame:
    """A (lang, word) stop table from in-memory lists, cleaned like list files."""
    rows = [(lang, w) for lang, ws in words.items() for w in ws]
    raw = spark.createDataFrame(rows, "lang string, word string")
    return clean_stop_list(raw)


def load_stop_list_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one UTF-8 list file (one word per line) per language and clean it."""
    frames = [spark.read.text(path).select(F.lit(lang).alias("lang"),
                                           F.col("value").alias("word"))
              for lang, path in paths.items()]
    raw = frames[0]
    for other in frames[1:]:
        raw = raw.unionByName(other)
    return clean_stop_list(raw)
