"""Ingest checks of the delivered count files.

The reports work on the raw count tables (before any cleaning) and count
exactly.  Each is a two-level aggregate whose first level groups on a wide
key, so a file (shard) or gram holding a large share of all rows is
pre-aggregated in every map task before anything is shuffled by the narrow
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.text import decade_of, tokens_of
from collocate.operators.counting import drop_stop_words, prepare_stop_table

ROW_COLS = ["lang", "gram", "year", "match_count", "page_count", "volume_count"]


def tagged(onegrams: DataFrame, twograms: DataFrame) -> DataFrame:
    """Both count tables in one frame with table_name and the expected arity."""
    return (onegrams.withColumns({"table_name": F.lit("onegram_counts"), "arity": F.lit(1)})
            .unionByName(twograms.withColumns({"table_name": F.lit("twogram_counts"),
                                               "arity": F.lit(2)})))


def year_coverage(onegrams: DataFrame, twograms: DataFrame) -> DataFrame:
    """Rows, occurrences and distinct gram texts per table, language and year."""
    rows = tagged(onegrams, twograms).where(F.col("year").isNotNull())
    per_gram = (rows.groupBy("table_name", "lang", "year", "gram")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum("match_count").alias("occ")))
    return (per_gram.groupBy("table_name", "lang", "year")
            .agg(F.sum("rows").alias("rows"),
                 F.coalesce(F.sum("occ"), F.lit(0)).cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).alias("grams")))


def ingest_quality(onegrams: DataFrame, twograms: DataFrame) -> DataFrame:
    """Per delivered file: rows, NULL years, NULL counts, wrong arity and repeats."""
    rows = tagged(onegrams, twograms)
    distinct_rows = (rows.groupBy("table_name", "shard", "arity", *ROW_COLS, "loaded_at")
                     .agg(F.count(F.lit(1)).alias("copies")))
    bad_arity = F.size(tokens_of("gram")) != F.col("arity")

    def copies_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint")
    return (distinct_rows.groupBy("table_name", "shard")
            .agg(F.min("lang").alias("lang"),
                 F.sum("copies").alias("rows"),
                 copies_where(F.col("year").isNull()).alias("null_year"),
                 copies_where(F.col("match_count").isNull()).alias("null_count"),
                 copies_where(bad_arity).alias("bad_arity"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("repeated")))


def duplicate_rows(onegrams: DataFrame, twograms: DataFrame) -> DataFrame:
    """Count rows delivered more than once, with copies, files and load times."""
    rows = tagged(onegrams, twograms)
    per_file = (rows.groupBy("table_name", *ROW_COLS, "shard")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("loaded_at").alias("first_loaded"),
                     F.max("loaded_at").alias("last_loaded")))
    return (per_file.groupBy("table_name", *ROW_COLS)
            .agg(F.sum("copies").alias("copies"),
                 F.count(F.lit(1)).alias("shards"),
                 F.min("first_loaded").alias("first_loaded"),
                 F.max("last_loaded").alias("last_loaded"))
            .where(F.col("copies") > 1))


def local_aggregation(onegrams: DataFrame, twograms: DataFrame,
                      stop: DataFrame | None) -> DataFrame:
    """How far summing within each delivered file would shrink the filtered data.

    Counts the rows and bytes (gram bytes + 12) that reach the first shuffle
    with no map-side combining (``raw``) and with combining per file
    (``local``: one row per file, decade and gram).
    """
    stop = prepare_stop_table(stop)

    def prepared(df: DataFrame, arity: int) -> DataFrame:
        rows = (df.where(F.col("year").isNotNull() & F.col("match_count").isNotNull())
                .select("lang", "shard", decade_of("year").alias("decade"),
                        tokens_of("gram").alias("tokens"))
                .where(F.size("tokens") == arity))
        if arity == 1:
            rows = drop_stop_words(rows.withColumn("word", F.col("tokens")[0]), stop, "word")
        else:
            rows = drop_stop_words(rows.withColumns({"w1": F.col("tokens")[0],
                                                     "w2": F.col("tokens")[1]}),
                                   stop, "w1", "w2")
        return rows.select("lang", F.lit(arity).alias("arity"), "shard", "decade",
                           F.array_join("tokens", " ").alias("g"))
    rows = prepared(onegrams, 1).unionByName(prepared(twograms, 2))
    groups = (rows.groupBy("lang", "arity", "shard", "decade", "g")
              .agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("bytes", F.octet_length("g").cast("bigint") + 12))
    return (groups.groupBy("lang", "arity")
            .agg(F.sum("rows").alias("rows_raw"),
                 F.sum(F.col("rows") * F.col("bytes")).alias("bytes_raw"),
                 F.count(F.lit(1)).alias("rows_local"),
                 F.sum("bytes").alias("bytes_local")))


def with_reason(rows: DataFrame) -> DataFrame:
    """``tagged`` rows with the reason why a row cannot be used, or NULL."""
    return rows.withColumn("reason", F.when(F.col("year").isNull(), "no year")
                           .when(F.col("match_count").isNull(), "no count")
                           .when(F.size(tokens_of("gram")) != F.col("arity"), "wrong number of words"))


def clean_counts(rows: DataFrame) -> DataFrame:
    """Yearly counts of usable ``tagged`` rows, with spacing repaired.

    Rows that agree in everything but their file and load time are copies of one
    delivery, which counts once.
    """
    return (rows.groupBy("arity", *ROW_COLS).agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("lang", "arity", F.array_join(tokens_of("gram"), " ").alias("gram"), "year")
            .agg(F.sum("match_count").alias("occurrences"), F.count(F.lit(1)).alias("deliveries"),
                 (F.sum("rows") - F.count(F.lit(1))).alias("copies")))
