"""Saving results as tables with one folder for each language.

Folder names cannot hold an empty label: it would be read back as NULL.  An empty
label, and one that starts with the mark, therefore gets a mark in front, which
reading takes away again.  All other folders are named by their label as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "="


def folder_label(name: str) -> Column:
    """The text column ``name`` as it names a folder."""
    label = F.col(name)
    return F.when((label == "") | label.startswith(MARK), F.concat(F.lit(MARK), label)).otherwise(label)


def label_of_folder(name: str) -> Column:
    """The label that ``folder_label`` was given.  Filters on it still skip folders."""
    label = F.col(name)
    return F.when(label.startswith(MARK), F.substr(label, F.lit(len(MARK) + 1))).otherwise(label)


def save_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                     schema: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` with a folder for each value of ``partition_cols`` (text columns)
    and return the saved table.

    The table is read back with its declared schema (so partition values such
    as a language label are never re-typed) and in the original column order.
    """
    (df.withColumns({name: folder_label(name) for name in partition_cols})
     .write.mode(mode).partitionBy(*partition_cols).parquet(path))
    return read_saved(df.sparkSession, path, partition_cols, schema).select(*df.columns)


def read_saved(spark, path: str, partition_cols: Sequence[str], schema: str) -> DataFrame:
    """The table that ``save_partitioned`` wrote."""
    return (spark.read.schema(schema).parquet(path)
            .withColumns({name: label_of_folder(name) for name in partition_cols}))
