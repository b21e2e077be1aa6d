"""Parsing raw count-file records into typed n-gram rows.

A record's value holds one or more lines ``gram⇥year⇥match_count⇥...``.  The
value is split at every newline; ``line_no`` is the 1-based position of a
piece, and empty pieces are skipped.  A line is well formed when it has at
least three tab-separated fields, the second is a run of ASCII digits that
fits an int (the year) and the third a run of ASCII digits below 2^63 (the
occurrences); further fields are ignored and the gram is kept unchanged.
Every other line is malformed and goes to a quarantine table with its file,
record offset and line number, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.sources.tables_out import read_saved, save_partitioned

# The whole field; ``$`` would also accept a line end after the digits.
DIGITS = r"\A[0-9]+\z"

PARSED_COLS = ["shard", "rec_key", "line_no", "lang", "corpus", "gram", "year", "occurrences"]
PARSED_SCHEMA = ("shard string, rec_key bigint, line_no int, lang string, corpus string, "
                 "gram string, year int, occurrences bigint")
QUARANTINE_COLS = ["shard", "rec_key", "line_no", "lang", "corpus", "text"]
QUARANTINE_SCHEMA = ("shard string, rec_key bigint, line_no int, lang string, corpus string, "
                     "text string")
_LINE_SCHEMA = PARSED_SCHEMA + ", text string, status string"
_FOLDERS = ["status", "lang", "corpus"]


def split_lines(records: DataFrame) -> DataFrame:
    """(shard, rec_key, lang, corpus, line_no, text): the non-empty lines of every record."""
    return (records
            .select("shard", "rec_key", "lang", "corpus",
                    F.posexplode(F.split("value", "\n")).alias("pos", "text"))
            .where(F.length("text") > 0)
            .select("shard", "rec_key", "lang", "corpus",
                    (F.col("pos") + 1).cast("int").alias("line_no"), "text"))


def classify_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Lines with parsed fields and ``status`` 'parsed' or 'malformed'.

    With ``strict`` the first malformed line fails the job instead.
    """
    fields = F.split("text", "\t")
    year_txt, count_txt = F.get(fields, 1), F.get(fields, 2)
    year = F.when(year_txt.rlike(DIGITS), year_txt.try_cast("int"))
    occurrences = F.when(count_txt.rlike(DIGITS), count_txt.try_cast("bigint"))
    parsed = lines.withColumns({"gram": F.get(fields, 0), "year": year,
                                "occurrences": occurrences})
    ok = (F.size(fields) >= 3) & F.col("year").isNotNull() & F.col("occurrences").isNotNull()
    status = F.when(ok, F.lit("parsed")).otherwise(F.lit("malformed"))
    if strict:
        status = F.when(ok, F.lit("parsed")).otherwise(F.raise_error(F.concat(
            F.lit("malformed count line in "), F.col("shard"), F.lit(" at offset "),
            F.col("rec_key").cast("string"), F.lit(" line "), F.col("line_no").cast("string"))))
    return parsed.withColumn("status", status)


def parse_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Well-formed lines as typed rows (PARSED_COLS)."""
    return (classify_lines(split_lines(records), strict)
            .where(F.col("status") == "parsed").select(*PARSED_COLS))


def malformed_lines(records: DataFrame) -> DataFrame:
    """Malformed lines with their file, record offset and line number (QUARANTINE_COLS)."""
    return (classify_lines(split_lines(records))
            .where(F.col("status") == "malformed").select(*QUARANTINE_COLS))


def _split_output(lines: DataFrame) -> DataFrame:
    return lines.select(*PARSED_COLS, F.when(F.col("status") == "malformed", F.col("text"))
                        .alias("text"), "status")


def save_parsed(records: DataFrame, out: str, strict: bool = False,
                mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Parse ``records`` once and save both outcomes under ``out``.

    Well-formed rows land in ``out/status=parsed`` and malformed lines in
    ``out/status=malformed``, each partitioned by lang and corpus, in a
    single pass over the records.  Returns the two saved tables; a table
    without rows is empty.
    """
    lines = _split_output(classify_lines(split_lines(records), strict))
    save_partitioned(lines, out, _FOLDERS, _LINE_SCHEMA, mode)
    spark = records.sparkSession
    return read_parsed(spark, out), read_quarantine(spark, out)


def read_parsed(spark: SparkSession, out: str) -> DataFrame:
    return (read_saved(spark, out, _FOLDERS, _LINE_SCHEMA)
            .where("status = 'parsed'").select(*PARSED_COLS))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return (read_saved(spark, out, _FOLDERS, _LINE_SCHEMA)
            .where("status = 'malformed'").select(*QUARANTINE_COLS))


def as_count_tables(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed rows as 1-gram and 2-gram count rows (lang, gram, year, match_count)."""
    def one(corpus: str) -> DataFrame:
        return (parsed.where(F.col("corpus") == corpus)
                .select("lang", "gram", "year", F.col("occurrences").alias("match_count")))
    return one("1gram"), one("2gram")
