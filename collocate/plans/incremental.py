"""Keeping stored results current as new count files land.

``PairCountStore`` folds newly landed 2-gram files into a stored table of
pair counts per decade.  Every merge appends the sums of its files and the
names of those files in one committed write, so a crash leaves either both
or neither; files already recorded are never applied twice.

``TopTableStore`` keeps the top pairs of every language and decade.  A
refresh finds the (lang, decade) groups that new files touch, re-ranks only
those from all rows landed so far, and publishes them as one atomic
group-replacement write; other groups keep their stored rows.

Both stores only add folders (epoch logs, see ``collocate.streaming.epochs``)
and never delete or overwrite anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.text import decade_of
from collocate.operators import counting
from collocate.plans.pipeline import RESULT_COLS, TOP_K, CollocationPipeline
from collocate.streaming import epochs

PAIR_KEY = ["lang", "decade", "w1", "w2"]
PAIR_COUNT_SCHEMA = "lang string, decade int, w1 string, w2 string, c12 bigint"
# A merge writes its pair sums (shard NULL) and one row per applied file
# (counts NULL) in the same write.
MERGE_SCHEMA = "lang string, decade int, w1 string, w2 string, c12 bigint, shard string"
TOP_SCHEMA = ("lang string, decade int, rank int, w1 string, w2 string, c12 bigint, "
              "c1 bigint, c2 bigint, n bigint, llr double")
GROUP = ["lang", "decade"]


def pending_files(counts: DataFrame, applied: DataFrame) -> list[str]:
    """Shards of ``counts`` not yet applied, ordered by first load time, then name.

    Only file names travel to the driver: one row per delivered file.
    """
    files = (counts.groupBy("shard").agg(F.min("loaded_at").alias("first_loaded"))
             .join(applied, "shard", "left_anti")
             .orderBy("first_loaded", "shard"))
    return [r.shard for r in files.select("shard").collect()]


class PairCountStore:
    """A stored (lang, decade, w1, w2, c12) table merged file by file.

    The table is kept as an additive log: each merge appends only the sums of
    its files (work in proportion to the new files, not to the table), in
    one write together with the names of the files it applied, so counts and
    ledger commit atomically.  Reading sums the newest snapshot and the
    merges after it; every ``compact_every`` merges the log is folded into a
    new snapshot, which keeps reads short.
    """

    def __init__(self, spark: SparkSession, root: str, stop: DataFrame | None,
                 compact_every: int = 16):
        self.spark, self.root = spark, root.rstrip("/")
        self.stop = counting.prepare_stop_table(stop)
        self.log = f"{self.root}/merges"
        self.compact_every = compact_every

    def _rows(self) -> DataFrame:
        return epochs.read_log(self.spark, self.log, MERGE_SCHEMA)

    def current_version(self) -> int | None:
        versions = epochs.committed_epochs(self.spark, self.log)
        snapshot = epochs.latest_snapshot(self.spark, self.log)
        if snapshot is not None:
            versions = versions + [snapshot[0]]
        return max(versions) if versions else None

    def applied(self) -> DataFrame:
        """Files whose counts are in the table."""
        return self._rows().where(F.col("shard").isNotNull()).select("shard").distinct()

    def table(self) -> DataFrame:
        counts = self._rows().where(F.col("shard").isNull())
        return counts.groupBy(*PAIR_KEY).agg(F.sum("c12").alias("c12"))

    def merge(self, twograms: DataFrame, shards: Sequence[str]) -> None:
        """Append the summed counting rows of files ``shards`` (one new version)."""
        version = (self.current_version() or 0) + 1
        batch = twograms.where(F.col("shard").isin(list(shards)))
        sums = counting.bigram_counts(batch, self.stop).withColumn(
            "shard", F.lit(None).cast("string"))
        files = self.spark.createDataFrame(
            [(None, None, None, None, None, s) for s in shards], MERGE_SCHEMA)
        epochs.write_epoch(sums.unionByName(files), self.log, version)
        if self.compact_every and version % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Fold all merges so far into one snapshot (sums plus applied files)."""
        def fold(rows: DataFrame) -> DataFrame:
            sums = (rows.where(F.col("shard").isNull()).groupBy(*PAIR_KEY)
                    .agg(F.sum("c12").alias("c12"))
                    .withColumn("shard", F.lit(None).cast("string")))
            files = rows.where(F.col("shard").isNotNull()).select(
                *[F.lit(None).cast(t).alias(c) for c, t in
                  [("lang", "string"), ("decade", "int"), ("w1", "string"), ("w2", "string"),
                   ("c12", "bigint")]], "shard").distinct()
            return sums.unionByName(files)
        epochs.compact(self._rows(), self.log, fold)

    def apply_pending(self, twograms: DataFrame, files_per_merge: int | None = None) -> DataFrame:
        """Merge every file not yet applied and return the table.

        All pending files are read in one scan.  With ``files_per_merge`` they are merged
        in steps of so many files, in load order, each of which scans the rows again.
        """
        todo = pending_files(twograms, self.applied())
        step = files_per_merge or max(len(todo), 1)
        for start in range(0, len(todo), step):
            self.merge(twograms, todo[start:start + step])
        return self.table()


class TopTableStore:
    """A stored top-k table per (lang, decade), refreshed group by group."""

    def __init__(self, spark: SparkSession, root: str, k: int = TOP_K,
                 compact_every: int = 16):
        self.spark, self.root, self.k = spark, root.rstrip("/"), k
        self.log = f"{self.root}/groups"
        self.compact_every = compact_every

    def _next_epoch(self) -> int:
        snapshot = epochs.latest_snapshot(self.spark, self.log)
        done = epochs.committed_epochs(self.spark, self.log) + ([snapshot[0]] if snapshot else [])
        return 1 + max(done or [0])

    def compact(self) -> None:
        """Fold all replacements so far into one snapshot of the current groups."""
        epochs.compact(epochs.read_log(self.spark, self.log, TOP_SCHEMA), self.log,
                       lambda rows: epochs.latest_groups(rows, GROUP, "rank"))

    def table(self) -> DataFrame:
        rows = epochs.read_log(self.spark, self.log, TOP_SCHEMA)
        return epochs.latest_groups(rows, GROUP, "rank").select(*RESULT_COLS)

    def refresh(self, onegrams: DataFrame, twograms: DataFrame, stop: DataFrame | None,
                new_shards: Sequence[str] | None = None) -> DataFrame:
        """Re-rank the groups touched by ``new_shards`` (all groups when None).

        ``onegrams`` and ``twograms`` hold every row landed so far.  A group
        is touched when a new file holds a counting row of it in either
        table.  Returns the stored table after the refresh.
        """
        def touched_by(counts: DataFrame, arity: int) -> DataFrame:
            rows = counts if new_shards is None else counts.where(
                F.col("shard").isin(list(new_shards)))
            return counting.counting_rows(rows, arity).select(*GROUP)
        touched = touched_by(onegrams, 1).union(touched_by(twograms, 2)).distinct()
        # Groups are (language, decade) pairs: few enough to broadcast.
        marks = F.broadcast(touched)

        def only_touched(counts: DataFrame) -> DataFrame:
            with_decade = counts.withColumn("_decade", decade_of("year"))
            return (with_decade.join(marks.withColumnRenamed("decade", "_decade"),
                                     ["lang", "_decade"], "left_semi").drop("_decade"))
        pipe = CollocationPipeline(only_touched(onegrams), only_touched(twograms), stop)
        top = pipe.top(self.k)
        announce = touched.select(*GROUP, *[F.lit(None).cast(t).alias(c) for c, t in
                                            [("rank", "int"), ("w1", "string"), ("w2", "string"),
                                             ("c12", "bigint"), ("c1", "bigint"),
                                             ("c2", "bigint"), ("n", "bigint"),
                                             ("llr", "double")]])
        epoch = self._next_epoch()
        epochs.write_epoch(top.unionByName(announce), self.log, epoch)
        if self.compact_every and epoch % self.compact_every == 0:
            self.compact()
        return self.table()
