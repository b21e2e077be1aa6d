"""Readers for the Parquet tables of a corpus folder, each with a declared schema.

Declaring the schema avoids a schema-inference pass over every file footer and
fails fast when a delivery changes type.  Only the columns a job selects are
read: Parquet column pruning and filter pushdown apply below these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNT_SCHEMA = (
    "lang string, gram string, year int, match_count bigint, page_count bigint, "
    "volume_count bigint, shard string, loaded_at timestamp")
RECORD_SCHEMA = "rec_key bigint, lang string, corpus string, shard string, value string"
STOP_WORD_SCHEMA = "lang string, line_no int, word string"
JUDGMENT_SCHEMA = (
    "judgment_id bigint, lang string, w1 string, w2 string, annotator string, "
    "is_collocation int, judged_at timestamp")
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BOOK_SCHEMA = "book_id bigint, lang string, pub_year int, text string"

SCHEMAS = {
    "onegram_counts": COUNT_SCHEMA,
    "twogram_counts": COUNT_SCHEMA,
    "ngram_records": RECORD_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "pair_judgments": JUDGMENT_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
    "books": BOOK_SCHEMA,
    "extra_stop_words": STOP_WORD_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_onegrams(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "onegram_counts")


def read_twograms(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "twogram_counts")


def read_stop_words(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stop_words")


def read_all_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """The lines of both stop-word tables."""
    return read_stop_words(spark, base).unionByName(read_table(spark, base, "extra_stop_words"))


def read_books(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "books")


def read_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ngram_records")


def read_judgments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pair_judgments")


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")
