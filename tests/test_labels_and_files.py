"""Language labels in saved tables, file names of records, and values worked out by hand."""

import math

from collocate.operators import quality, scoring
from collocate.sources import records, stage_tsv, tables_out
from collocate.sources.sequencefile import read_ngram_sequencefile
from tests.corpus import count_table, stop_table

LABELS = ["", None, "eng", "=", "=eng", "a/b=c", "__HIVE_DEFAULT_PARTITION__x"]


def test_every_label_survives_in_saved_tables(spark, work_dir):
    rows = [(label, i) for i, label in enumerate(LABELS)]
    df = spark.createDataFrame(rows, "lang string, i int")
    saved = tables_out.save_partitioned(df, f"{work_dir}/t", ["lang"], "lang string, i int")
    assert sorted(map(tuple, saved.collect()), key=lambda r: r[1]) == rows
    assert [r.i for r in saved.where("lang = ''").collect()] == [0]


def test_label_filter_skips_folders(spark, work_dir):
    df = spark.createDataFrame([("eng", 1), ("", 2)], "lang string, i int")
    saved = tables_out.save_partitioned(df, f"{work_dir}/t", ["lang"], "lang string, i int")
    plan = saved.where("lang = ''")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_every_label_survives_in_stage_files(spark, work_dir):
    rows = [(label, 199, "new", 5) for label in LABELS]
    df = spark.createDataFrame(rows, "lang string, decade int, word string, c bigint")
    stage_tsv.write_stage_tsv(df, f"{work_dir}/t", "unigrams")
    found = stage_tsv.read_stage_tsv(spark, f"{work_dir}/t", "unigrams")
    assert sorted(map(str, found.collect())) == sorted(map(str, df.collect()))


def test_every_label_survives_parsing(spark, work_dir):
    rows = [("f", i, label, "1gram", "new\t1990\t1\nbad") for i, label in enumerate(LABELS)]
    df = spark.createDataFrame(rows, "shard string, rec_key bigint, lang string, corpus string, value string")
    for table in records.save_parsed(df, f"{work_dir}/t"):
        assert [r.lang for r in table.orderBy("rec_key").collect()] == LABELS


def test_quarantined_lines_name_their_file(spark, work_dir):
    for name in ("one", "two"):
        lines = [(i, f"{name}\t1990\t{i}" if i % 2 else name) for i in range(40)]
        spark.sparkContext.parallelize(lines, 2).saveAsSequenceFile(f"{work_dir}/{name}")
    raw = read_ngram_sequencefile(spark, f"{work_dir}/*", "eng", "1gram")
    assert "Python" not in raw._jdf.queryExecution().executedPlan().toString()
    bad = records.malformed_lines(raw).collect()
    assert len(bad) == 40
    assert all(r.shard.rsplit("/", 2)[1] == r.text and "/part-0000" in r.shard for r in bad)


def test_sums_within_files_by_hand(spark):
    one = [("new", 1990, 1), ("new", 1995, 2), (" new", 1999, 3), ("é", 1990, 1), ("the", 1990, 9), ("new", 2000, 1),
           ("two words", 1990, 1), ("new", None, 1), ("new", 1990, None)]
    words = count_table(spark, one).unionByName(count_table(spark, [("new", 1991, 5)], shard="f-001"))
    pairs = count_table(spark, [("new york", 1990, 1), ("new  york", 1991, 1), ("the new", 1990, 1)])
    # new (3 + 12 bytes): 1990s four rows in two files, 2000s one; é: 2 + 12 bytes; new york: 8 + 12 bytes.
    assert sorted(map(tuple, quality.local_aggregation(words, pairs, stop_table(spark, ["the"])).collect())) == [
        ("eng", 1, 6, 5 * 15 + 14, 4, 3 * 15 + 14), ("eng", 2, 2, 40, 1, 20)]


def test_probabilities_by_hand(spark):
    rows = [("eng", 199, "new", "york", 10, 20, 30, 1000), ("eng", 199, "all", "words", 4, 50, 5, 50),
            ("eng", 199, "no", "count", 1, 0, 7, 10), ("eng", 199, "too", "many", 9, 3, 6, 12)]
    stats = spark.createDataFrame(rows, "lang string, decade int, w1 string, w2 string, c12 long, c1 long, c2 long, n long")
    found = {r.w1: (r.p, r.p1, r.p2) for r in scoring.pair_probabilities(stats).collect()}
    expected = {"new": (0.03, 0.5, 20 / 980), "all": (0.1, 0.08, None), "no": (0.7, None, 0.6), "too": (0.5, 3.0, -1 / 3)}
    for word, values in expected.items():
        for got, wanted in zip(found[word], values, strict=True):
            assert got is wanted is None or math.isclose(got, wanted, rel_tol=1e-12)
