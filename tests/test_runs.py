"""Staged runs, streaming and incremental stores end in the batch result."""

import datetime
import os

from pyspark.sql import functions as F

from collocate.plans.incremental import PairCountStore, TopTableStore
from collocate.plans.pipeline import CollocationPipeline
from collocate.plans.stage_run import STAGE_NAMES, StageRun, new_attempt
from collocate.streaming import jobs
from tests.corpus import (COUNT_SCHEMA, GOLDEN_ONEGRAMS, GOLDEN_STOP, GOLDEN_TWOGRAMS,
                          count_table, stop_table)


def _golden(spark):
    return (count_table(spark, GOLDEN_ONEGRAMS), count_table(spark, GOLDEN_TWOGRAMS),
            stop_table(spark, GOLDEN_STOP))


def test_stage_run_resumes(spark, work_dir):
    one, two, stop = _golden(spark)
    want = sorted(CollocationPipeline(one, two, stop).top().collect())
    run_dir = os.path.join(work_dir, "run")
    StageRun(one, two, stop, run_dir, stop_after="decade_token_totals").run()
    # A write that stopped halfway: data files but no commit marker.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(new_attempt(os.path.join(run_dir, "pair_first_word_counts")))
    resumed = StageRun(one, two, stop, run_dir)
    assert sorted(resumed.run().collect()) == want
    assert resumed.completed == STAGE_NAMES[:3]
    assert resumed.computed == STAGE_NAMES[3:]
    again = StageRun(one, two, stop, run_dir)
    assert sorted(again.run().collect()) == want
    assert again.computed == []


def _land(spark, rows_by_file, folder):
    for i, rows in enumerate(rows_by_file):
        spark.createDataFrame(rows, COUNT_SCHEMA).coalesce(1).write.parquet(f"{folder}/f{i}")
    return folder


def _split(rows, lang="eng"):
    t = datetime.datetime(2026, 2, 2)
    third = max(1, len(rows) // 3)
    return [[(lang, g, y, c, None, None, f"s{i}", t + datetime.timedelta(hours=i))
             for g, y, c in rows[i * third:(i + 1) * third if i < 2 else None]] for i in range(3)]


def test_streaming_counts_and_top(spark, work_dir):
    one, two, stop = _golden(spark)
    l1 = _land(spark, _split(GOLDEN_ONEGRAMS), os.path.join(work_dir, "l1"))
    l2 = _land(spark, _split(GOLDEN_TWOGRAMS), os.path.join(work_dir, "l2"))
    counts = jobs.stream_unigram_counts(spark, l1 + "/*", stop, os.path.join(work_dir, "u"),
                                        files_per_batch=1)
    want = CollocationPipeline(one, two, stop)
    assert sorted(counts.collect()) == sorted(want.unigrams.collect())
    top = jobs.StreamingTopCollocations(spark, l1 + "/*", l2 + "/*", stop,
                                        os.path.join(work_dir, "t"), files_per_batch=1)
    assert sorted(top.run().collect()) == sorted(want.top().collect())
    # A restart finds nothing new and publishes the same table.
    assert sorted(top.run().collect()) == sorted(want.top().collect())


def test_pair_store_applies_each_file_once(spark, work_dir):
    one, two, stop = _golden(spark)
    rows = [r for batch in _split(GOLDEN_TWOGRAMS) for r in batch]
    files = spark.createDataFrame(rows, COUNT_SCHEMA)
    store = PairCountStore(spark, os.path.join(work_dir, "store"), stop, compact_every=2)
    store.apply_pending(files.where(F.col("shard") == "s0"), files_per_merge=1)
    store.apply_pending(files, files_per_merge=1)
    store.apply_pending(files, files_per_merge=1)
    want = CollocationPipeline(one, two, stop).bigrams
    assert sorted(store.table().collect()) == sorted(want.collect())
    assert store.current_version() == 3
    assert sorted(r.shard for r in store.applied().collect()) == ["s0", "s1", "s2"]
    # A fresh store over the same folder (a restart) sees the same table.
    again = PairCountStore(spark, os.path.join(work_dir, "store"), stop)
    assert sorted(again.apply_pending(files).collect()) == sorted(want.collect())


def test_top_store_refreshes_touched_decades(spark, work_dir):
    one, two, stop = _golden(spark)
    store = TopTableStore(spark, os.path.join(work_dir, "top"), compact_every=2)
    early = two.where(F.col("year") < 2000)
    store.refresh(one, early, stop)
    late = count_table(spark, [("new york", 2005, 5)], shard="late")
    full = store.refresh(one, early.unionByName(late), stop, ["late"])
    assert sorted(full.collect()) == sorted(CollocationPipeline(one, two, stop).top().collect())
    # A touched decade whose pairs no longer score is cleared.
    without_words = one.where((F.col("year") < 2000) | (F.col("gram") == "filler"))
    extra = count_table(spark, [("filler", 2002, 1)], shard="late1")
    cleared = store.refresh(without_words.unionByName(extra), two, stop, ["late1"])
    assert {r.decade for r in cleared.collect()} == {199}


def test_compacted_logs_read_the_same(spark, work_dir):
    one, two, stop = _golden(spark)
    l1 = _land(spark, _split(GOLDEN_ONEGRAMS), os.path.join(work_dir, "l1"))
    l2 = _land(spark, _split(GOLDEN_TWOGRAMS), os.path.join(work_dir, "l2"))
    want = CollocationPipeline(one, two, stop)
    counts = jobs.stream_unigram_counts(spark, l1 + "/*", stop, os.path.join(work_dir, "u"),
                                        files_per_batch=1, compact_every=1)
    assert sorted(counts.collect()) == sorted(want.unigrams.collect())
    top = jobs.StreamingTopCollocations(spark, l1 + "/*", l2 + "/*", stop,
                                        os.path.join(work_dir, "t"), files_per_batch=1,
                                        compact_every=1)
    assert sorted(top.run().collect()) == sorted(want.top().collect())
    top.compact()
    assert sorted(top.current().collect()) == sorted(want.top().collect())
    assert os.path.isdir(os.path.join(work_dir, "t", "top"))
    assert any(name.startswith("snapshot=") for name in os.listdir(os.path.join(work_dir, "t", "top")))
