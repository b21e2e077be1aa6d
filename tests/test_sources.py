"""Readers and writers: raw records, the stage text layout and documents."""

import collections
import os
import re

import pytest

from collocate.sources import records, stage_tsv

RECORDS = [
    # Made-up count-file records: shard, offset, language, corpus, value.
    ("f1", 0, "eng", "1gram", "new\t1990\t12"),
    ("f1", 13, "eng", "1gram", "new\t1990\t12\t9\t7"),
    ("f1", 30, "eng", "1gram", "york\t1991\t3\n\ncity\t1992\t4\n"),
    ("f1", 60, "eng", "1gram", "new\t1990"),
    ("f1", 70, "eng", "1gram", "new\t19x0\t1"),
    ("f1", 80, "eng", "1gram", "   "),
    ("f1", 90, "eng", "1gram", "big\t7\t9223372036854775807"),
    ("f1", 99, "eng", "1gram", "big\t7\t9223372036854775808"),
    ("f2", 0, "heb", "2gram", "תל אביב\t1993\t4"),
    ("f2", 20, "heb", "2gram", "\" quoted\t1994\t1"),
    ("f2", 40, "heb", "2gram", "null\t1995\t3"),
]


def _records(spark):
    return spark.createDataFrame(
        RECORDS, "shard string, rec_key bigint, lang string, corpus string, value string")


def test_parse_and_quarantine(spark, work_dir):
    parsed, quarantine = records.save_parsed(_records(spark), os.path.join(work_dir, "out"))
    got = sorted((r.shard, r.rec_key, r.line_no, r.gram, r.year, r.occurrences)
                 for r in parsed.collect())
    assert got == [
        ("f1", 0, 1, "new", 1990, 12), ("f1", 13, 1, "new", 1990, 12),
        ("f1", 30, 1, "york", 1991, 3), ("f1", 30, 3, "city", 1992, 4),
        ("f1", 90, 1, "big", 7, 9223372036854775807),
        ("f2", 0, 1, "תל אביב", 1993, 4), ("f2", 20, 1, "\" quoted", 1994, 1),
        ("f2", 40, 1, "null", 1995, 3)]
    bad = sorted((r.rec_key, r.line_no, r.text) for r in quarantine.collect())
    assert bad == [(60, 1, "new\t1990"), (70, 1, "new\t19x0\t1"), (80, 1, "   "),
                   (99, 1, "big\t7\t9223372036854775808")]
    assert parsed.columns == records.PARSED_COLS


def test_strict_mode_fails(spark):
    with pytest.raises(Exception, match="malformed count line"):
        records.parse_records(_records(spark), strict=True).collect()


def test_stage_text_round_trip(spark, work_dir):
    rows = [("heb", 199, "תל", "אביב", 4, 10, None, 100), ("eng", 199, "\"", "null", 3, 5, 6, 100),
            ("eng", 200, "a", "a", 3_000_000_000, 6_000_000_000, 6_000_000_000, None)]
    df = spark.createDataFrame(rows, "lang string, decade int, w1 string, w2 string, "
                                     "c12 bigint, c1 bigint, c2 bigint, n bigint")
    path = os.path.join(work_dir, "stats")
    stage_tsv.write_stage_tsv(df, path, "stats")
    lines = sorted(open(os.path.join(root, f)).read() for root, _, files in os.walk(path)
                   for f in files if f.startswith("part-"))
    assert "\" null\t199\t3 5 6 100\n" in lines
    back = stage_tsv.read_stage_tsv(spark, path, "stats")
    assert sorted(back.collect()) == sorted(df.collect())


def test_score_lines_have_six_decimals(spark):
    df = spark.createDataFrame([("eng", 199, "new", "york", 46.4966058)],
                               "lang string, decade int, w1 string, w2 string, llr double")
    line = df.select(stage_tsv.stage_lines(df, "scores").alias("l")).first().l
    assert line == "new york\t199\t46.496606"


def _brute_ngrams(docs):
    out = collections.Counter()
    for doc_id, text, lang in docs:
        if text is None:
            continue
        year = 1960 + doc_id % 50
        for seg in re.split(r"[^\w ]+|_+", text):
            toks = [t for t in seg.split(" ") if t]
            for t in toks:
                out[(lang, 1, t, year)] += 1
            for a, b in zip(toks, toks[1:]):
                out[(lang, 2, f"{a} {b}", year)] += 1
    return out


def test_sequencefile_records_parse(spark, work_dir):
    path = os.path.join(work_dir, "seq")
    # Made-up SequenceFile content: offset keys and count lines.
    spark.sparkContext.parallelize(
        [(0, "new\t1990\t12"), (12, "york\t1991\t3\ncity\t19x0\t1")], 2).saveAsSequenceFile(path)
    from collocate.sources.sequencefile import read_ngram_sequencefile
    raw = read_ngram_sequencefile(spark, path, "eng", "1gram")
    parsed = records.parse_records(raw)
    assert sorted((r.rec_key, r.gram, r.year, r.occurrences) for r in parsed.collect()) == [
        (0, "new", 1990, 12), (12, "york", 1991, 3)]
