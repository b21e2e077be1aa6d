"""The tab-separated text layout of the classic stage files.

Each stage file line is ``key⇥decade⇥value``: the key is a word or two words
joined by one space, and the value one count, several counts joined by
spaces, or a score.  A missing count is written as the text ``null``.  Files
are headerless and unquoted UTF-8, one folder per language.  Words never
contain whitespace, so the single space and the tabs always split correctly;
a word spelled ``null`` or a double quote is written and read back as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.sources.tables_out import folder_label, label_of_folder

# Columns of each stage: the key columns, then the value columns.
STAGE_LAYOUTS = {
    "unigrams": (["word"], ["c"]),
    "bigrams": (["w1", "w2"], ["c12"]),
    "totals": ([], ["n"]),
    "pairs_c1": (["w1", "w2"], ["c12", "c1"]),
    "pairs_c2": (["w1", "w2"], ["c12", "c1", "c2"]),
    "stats": (["w1", "w2"], ["c12", "c1", "c2", "n"]),
    "scores": (["w1", "w2"], ["llr"]),
}


def _text(value: Column, is_score: bool) -> Column:
    if is_score:
        return F.format_string("%.6f", value)
    return F.coalesce(value.cast("string"), F.lit("null"))


def stage_lines(df: DataFrame, stage: str) -> Column:
    """The stage-file line of each row of ``df``."""
    keys, values = STAGE_LAYOUTS[stage]
    value = F.concat_ws(" ", *[_text(F.col(v), v == "llr") for v in values])
    parts = ([F.concat_ws(" ", *[F.col(k) for k in keys])] if keys else []) + [
        F.col("decade").cast("string"), value]
    return F.concat_ws("\t", *parts)


def write_stage_tsv(df: DataFrame, path: str, stage: str, mode: str = "errorifexists") -> None:
    """Save ``df`` (with a lang column) as stage text files, one folder per language."""
    (df.select(folder_label("lang").alias("lang"), stage_lines(df, stage).alias("value"))
     .write.mode(mode).partitionBy("lang").text(path))


def read_stage_tsv(spark: SparkSession, paths: str | list[str], stage: str,
                   lang: str | None = None) -> DataFrame:
    """Read stage text files into typed columns.

    ``paths`` names folders saved by ``write_stage_tsv``, or, with ``lang``, plain
    files, folders or globs of one language.
    """
    keys, values = STAGE_LAYOUTS[stage]
    if lang is None:
        lines = (spark.read.schema("value string, lang string").text(paths)
                 .withColumn("lang", label_of_folder("lang")))
    else:
        lines = spark.read.text(paths).withColumn("lang", F.lit(lang))
    fields = F.split("value", "\t")
    cols: dict[str, Column] = {}
    pos = 0
    if keys:
        words = F.split(F.get(fields, 0), " ")
        for i, k in enumerate(keys):
            cols[k] = F.get(words, i)
        pos = 1
    cols["decade"] = F.get(fields, pos).cast("int")
    parts = F.split(F.get(fields, pos + 1), " ")
    for i, v in enumerate(values):
        text = F.get(parts, i)
        if v == "llr":
            cols[v] = text.cast("double")
        else:
            cols[v] = F.when(text == F.lit("null"), F.lit(None)).otherwise(text).cast("bigint")
    return lines.select("lang", cols["decade"].alias("decade"), *[cols[k].alias(k) for k in keys],
                        *[cols[v].alias(v) for v in values])
