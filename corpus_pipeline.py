"""Prepare the documents of a folder for language-model training.

Each stage works on all documents that the stage before it kept.  Its result is
written to the shared work folder and read from there by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collocate.llm.bpe import VOCABULARY, bpe_round_trip
from collocate.llm.decontaminate import drop_contaminated
from collocate.llm.jaccard_join import drop_near_duplicates
from collocate.llm.suffix_dedup import remove_repeated_strings
from collocate.llm.text import read_table, tokenizer_json
from collocate.llm.toxicity import drop_toxic, learn_toxicity
from collocate.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop toxic documents, learnt from the labelled ones."""
    return drop_toxic(docs, learn_toxicity(docs, read_table(spark, base, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words."""
    return drop_near_duplicates(docs, percent=80, size=5)


def remove_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut long strings that several places share out of the texts."""
    return remove_repeated_strings(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_table(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe_round_trip(docs, tokenizer_json(VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated strings", remove_repeats),
    ("benchmark passages", remove_benchmark),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``base``."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
