"""Streaming jobs over a landing folder of count or record files.

All jobs run with ``trigger(availableNow=True)`` by default: they process
every file present, in micro-batches of ``files_per_batch`` files, and stop;
scheduling them again picks up only new files.  Progress lives in
``<out>/_checkpoint``; results are epoch logs below ``out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import counting, ranking
from collocate.operators.joins import pair_decade_totals, complete_pairs
from collocate.operators.scoring import score_pairs
from collocate.plans.pipeline import RESULT_COLS, auto_hot_rows, TOP_K
from collocate.sources import records as rec
from collocate.sources.tables import COUNT_SCHEMA, RECORD_SCHEMA
from collocate.streaming import epochs

GROUP = ["lang", "decade"]
UNIGRAM_SCHEMA = "lang string, decade int, word string, c bigint"
BIGRAM_SCHEMA = "lang string, decade int, w1 string, w2 string, c12 bigint"
TOP_SCHEMA = ("lang string, decade int, rank int, w1 string, w2 string, c12 bigint, "
              "c1 bigint, c2 bigint, n bigint, llr double")


def _stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(query_builder, checkpoint: str, available_now: bool = True) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_unigram_counts(spark: SparkSession, landing: str, stop: DataFrame | None,
                          out: str, files_per_batch: int = 4,
                          compact_every: int = 50) -> DataFrame:
    """Keep word counts per language and decade current as 1-gram files land.

    A stateful streaming aggregation holds the running sums (no watermark:
    rows of late files still update old decades); each micro-batch publishes
    the changed sums into an epoch log.  Returns the current table.
    """
    rows = counting.unigram_rows(_stream(spark, landing, COUNT_SCHEMA, files_per_batch),
                                 counting.prepare_stop_table(stop))
    sums = rows.groupBy("lang", "decade", "word").agg(F.sum("match_count").alias("c"))
    log = f"{out}/unigram_counts"
    keys = ["lang", "decade", "word"]

    def publish(batch: DataFrame, epoch_id: int) -> None:
        epochs.write_epoch(batch, log, epoch_id)
        if compact_every and epoch_id > 0 and epoch_id % compact_every == 0:
            epochs.compact(epochs.read_log(spark, log, UNIGRAM_SCHEMA), log,
                           lambda rows: epochs.latest_per_key(rows, keys))
    _run(sums.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint")
    return current_unigram_counts(spark, out)


def current_unigram_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = epochs.read_log(spark, f"{out}/unigram_counts", UNIGRAM_SCHEMA)
    return epochs.latest_per_key(rows, ["lang", "decade", "word"])


def stream_record_parse(spark: SparkSession, landing: str, out: str,
                        files_per_batch: int = 4) -> tuple[DataFrame, DataFrame]:
    """Parse record files as they land; well-formed rows and quarantined lines
    are appended to two epoch logs.  Returns (parsed, quarantine)."""
    records = _stream(spark, landing, RECORD_SCHEMA, files_per_batch)
    lines = rec.classify_lines(rec.split_lines(records))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        epochs.write_epoch(batch.where(F.col("status") == "parsed").select(*rec.PARSED_COLS),
                           f"{out}/parsed", epoch_id)
        epochs.write_epoch(batch.where(F.col("status") == "malformed")
                           .select(*rec.QUARANTINE_COLS), f"{out}/quarantine", epoch_id)
        batch.unpersist()
    _run(lines.writeStream.foreachBatch(publish), f"{out}/_checkpoint")
    parsed = epochs.read_log(spark, f"{out}/parsed", rec.PARSED_SCHEMA).drop("epoch")
    quarantine = epochs.read_log(spark, f"{out}/quarantine", rec.QUARANTINE_SCHEMA).drop("epoch")
    return parsed, quarantine


def stream_load_volume(spark: SparkSession, landings: dict[str, str], out: str,
                       files_per_batch: int = 4) -> DataFrame:
    """Rows, occurrences and files landed per hour, table and language.

    Rows are counted in hourly event-time windows of ``loaded_at`` per file,
    so the distinct-file count is exact; the per-file sums are published in
    update mode and rolled up per hour when read.
    """
    streams = None
    for table_name, landing in landings.items():
        one = (_stream(spark, landing, COUNT_SCHEMA, files_per_batch)
               .select(F.lit(table_name).alias("table_name"), "lang", "shard", "loaded_at",
                       "match_count"))
        streams = one if streams is None else streams.unionByName(one)
    per_file = (streams.groupBy("table_name", "lang", F.window("loaded_at", "1 hour").alias("w"),
                                "shard")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.sum("match_count"), F.lit(0)).cast("bigint").alias("occurrences"))
                .select("table_name", "lang", F.col("w.start").alias("window_start"), "shard",
                        "rows", "occurrences"))
    log = f"{out}/per_file_hour"
    _run(per_file.writeStream.outputMode("update")
         .foreachBatch(lambda batch, epoch_id: epochs.write_epoch(batch, log, epoch_id)),
         f"{out}/_checkpoint")
    schema = ("table_name string, lang string, window_start timestamp, shard string, "
              "rows bigint, occurrences bigint")
    latest = epochs.latest_per_key(epochs.read_log(spark, log, schema),
                                   ["table_name", "lang", "window_start", "shard"])
    return (latest.groupBy("table_name", "lang", "window_start")
            .agg(F.sum("rows").alias("rows"), F.sum("occurrences").alias("occurrences"),
                 F.count(F.lit(1)).alias("shards")))


class StreamingTopCollocations:
    """Keeps the top pairs of every language and decade current as files land.

    Each micro-batch (new 1-gram and 2-gram rows together) is summed per word
    and pair and appended to two count logs; its (lang, decade) groups are
    then re-ranked from all counts landed so far and published as whole-group
    replacements.  Rows of late files re-rank old decades too.
    """

    def __init__(self, spark: SparkSession, onegram_landing: str, twogram_landing: str,
                 stop: DataFrame | None, out: str, k: int = TOP_K, files_per_batch: int = 4,
                 compact_every: int = 50):
        self.spark, self.out, self.k = spark, out.rstrip("/"), k
        self.stop = counting.prepare_stop_table(stop)
        self.onegram_landing, self.twogram_landing = onegram_landing, twogram_landing
        self.files_per_batch = files_per_batch
        self.compact_every = compact_every

    def _counts(self, name: str, schema: str, keys: list[str], value: str) -> DataFrame:
        rows = epochs.read_log(self.spark, f"{self.out}/{name}", schema)
        return rows.groupBy(*keys).agg(F.sum(value).alias(value))

    def _publish(self, batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        uni = counting.sum_words(counting.drop_stop_words(
            batch.where(F.col("arity") == 1).select("lang", "decade", F.col("w1").alias("word"),
                                                    "match_count"), self.stop, "word"))
        bi = counting.sum_pairs(counting.drop_stop_words(
            batch.where(F.col("arity") == 2).select("lang", "decade", "w1", "w2", "match_count"),
            self.stop, "w1", "w2"))
        # Groups are (language, decade) pairs: few enough to broadcast.
        touched = F.broadcast(batch.select(*GROUP).distinct())
        epochs.write_epoch(uni, f"{self.out}/unigram_counts", epoch_id)
        epochs.write_epoch(bi, f"{self.out}/bigram_counts", epoch_id)
        if epochs.epoch_committed(self.spark, f"{self.out}/top", epoch_id):
            batch.unpersist()
            return
        unigrams = self._counts("unigram_counts", UNIGRAM_SCHEMA,
                                ["lang", "decade", "word"], "c").join(touched, GROUP, "left_semi")
        bigrams = self._counts("bigram_counts", BIGRAM_SCHEMA,
                               ["lang", "decade", "w1", "w2"], "c12").join(touched, GROUP, "left_semi")
        totals = counting.decade_totals(unigrams)
        scores = score_pairs(complete_pairs(pair_decade_totals(
            bigrams, unigrams, totals, auto_hot_rows(self.spark))))
        top = ranking.top_pairs_per_decade(scores, self.k).select(*RESULT_COLS)
        announce = touched.select(*GROUP, *[F.lit(None).cast(t).alias(c) for c, t in
                                            [("rank", "int"), ("w1", "string"), ("w2", "string"),
                                             ("c12", "bigint"), ("c1", "bigint"), ("c2", "bigint"),
                                             ("n", "bigint"), ("llr", "double")]])
        epochs.write_epoch(top.unionByName(announce), f"{self.out}/top", epoch_id)
        batch.unpersist()
        if self.compact_every and epoch_id > 0 and epoch_id % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Fold the count logs (sums) and the top log (current groups) into snapshots."""
        for name, schema, keys, value in (
                ("unigram_counts", UNIGRAM_SCHEMA, ["lang", "decade", "word"], "c"),
                ("bigram_counts", BIGRAM_SCHEMA, ["lang", "decade", "w1", "w2"], "c12")):
            log = f"{self.out}/{name}"
            epochs.compact(epochs.read_log(self.spark, log, schema), log,
                           lambda rows, keys=keys, value=value:
                           rows.groupBy(*keys).agg(F.sum(value).alias(value)))
        log = f"{self.out}/top"
        epochs.compact(epochs.read_log(self.spark, log, TOP_SCHEMA), log,
                       lambda rows: epochs.latest_groups(rows, GROUP, "rank"))

    def run(self) -> DataFrame:
        def rows(landing: str, arity: int) -> DataFrame:
            stream = _stream(self.spark, landing, COUNT_SCHEMA, self.files_per_batch)
            counted = counting.counting_rows(stream, arity)
            return counted.select(
                "lang", "decade", F.lit(arity).alias("arity"),
                F.col("tokens")[0].alias("w1"),
                (F.col("tokens")[1] if arity == 2 else F.lit(None).cast("string")).alias("w2"),
                "match_count")
        both = rows(self.onegram_landing, 1).unionByName(rows(self.twogram_landing, 2))
        _run(both.writeStream.foreachBatch(self._publish), f"{self.out}/_checkpoint")
        return self.current()

    def current(self) -> DataFrame:
        log = epochs.read_log(self.spark, f"{self.out}/top", TOP_SCHEMA)
        return epochs.latest_groups(log, GROUP, "rank").select(*RESULT_COLS)
