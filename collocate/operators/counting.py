"""Counting: yearly n-gram rows to per-decade word and pair totals.

A count row counts when its year and match_count are both present.  Its
tokens are the runs of non-whitespace in ``gram``; a 1-gram row needs exactly
one token and a 2-gram row exactly two, so spacing variants of a gram count
as the same gram.  Words are compared exactly: case, Unicode form and marks
all matter.  Stop words are removed by exact match within the row's language,
and a pair is removed when either word is a stop word.  All sums are 64-bit.

Every aggregate here is a hash aggregate with a partial (map-side) phase, so
a word or pair that occurs in millions of rows leaves each map task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.text import decade_of, tokens_of
from collocate.operators.sizing import broadcast_if_small

GROUP = ["lang", "decade"]


def counting_rows(counts: DataFrame, arity: int) -> DataFrame:
    """(lang, decade, tokens, match_count) of the rows that count, with ``arity`` tokens."""
    return (counts
            .where(F.col("year").isNotNull() & F.col("match_count").isNotNull())
            .select("lang", decade_of("year").alias("decade"),
                    tokens_of("gram").alias("tokens"), "match_count")
            .where(F.size("tokens") == arity))


def prepare_stop_table(stop: DataFrame | None) -> DataFrame | None:
    """The (lang, word) stop table, marked for broadcast once a bounded count
    shows it is small.  Do this once per job and pass the result on."""
    if stop is None:
        return None
    return broadcast_if_small(stop.select("lang", "word"))


def drop_stop_words(rows: DataFrame, stop: DataFrame | None, *word_cols: str) -> DataFrame:
    """Drop rows where any of ``word_cols`` is a stop word of the row's language.

    ``stop`` should come from ``prepare_stop_table``; an unprepared table
    gives the same rows, with the join strategy left to the optimizer.
    """
    table = stop
    if table is None:
        return rows
    for word_col in word_cols:
        rows = rows.join(table.withColumnRenamed("word", word_col),
                         ["lang", word_col], "left_anti")
    return rows


def unigram_rows(onegrams: DataFrame, stop: DataFrame | None) -> DataFrame:
    """Counting 1-gram rows as (lang, decade, word, match_count), stop words removed."""
    rows = counting_rows(onegrams, 1).select(
        "lang", "decade", F.col("tokens")[0].alias("word"), "match_count")
    return drop_stop_words(rows, stop, "word")


def bigram_rows(twograms: DataFrame, stop: DataFrame | None) -> DataFrame:
    """Counting 2-gram rows as (lang, decade, w1, w2, match_count), stop pairs removed."""
    rows = counting_rows(twograms, 2).select(
        "lang", "decade", F.col("tokens")[0].alias("w1"),
        F.col("tokens")[1].alias("w2"), "match_count")
    return drop_stop_words(rows, stop, "w1", "w2")


def sum_words(rows: DataFrame) -> DataFrame:
    """(lang, decade, word, c) from counting 1-gram rows."""
    return rows.groupBy("lang", "decade", "word").agg(F.sum("match_count").alias("c"))


def sum_pairs(rows: DataFrame) -> DataFrame:
    """(lang, decade, w1, w2, c12) from counting 2-gram rows."""
    return rows.groupBy("lang", "decade", "w1", "w2").agg(F.sum("match_count").alias("c12"))


def unigram_counts(onegrams: DataFrame, stop: DataFrame | None) -> DataFrame:
    """(lang, decade, word, c): each word's occurrences per language and decade."""
    return sum_words(unigram_rows(onegrams, stop))


def bigram_counts(twograms: DataFrame, stop: DataFrame | None) -> DataFrame:
    """(lang, decade, w1, w2, c12): each ordered pair's occurrences per decade."""
    return sum_pairs(bigram_rows(twograms, stop))


def decade_totals(unigrams: DataFrame) -> DataFrame:
    """(lang, decade, n): token total of a decade, stop words excluded."""
    return unigrams.groupBy(*GROUP).agg(F.sum("c").alias("n"))
