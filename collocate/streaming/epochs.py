"""Append-only epoch logs: the exactly-once sink of the streaming jobs.

Every micro-batch writes its rows into a fresh attempt folder below
``<log>/epoch=<id>/``.  Spark writes ``_SUCCESS`` only when the write has
committed, so a reader uses, per epoch, the first attempt with that marker
and ignores partial ones.  A micro-batch that is replayed after a crash finds
its epoch already committed and writes nothing, so no row is counted twice
and nothing is ever deleted or overwritten.

``compact`` folds every committed epoch up to the newest into one snapshot
(``<log>/snapshot=<id>/``); readers then start from the newest committed
snapshot and read only the epochs after it, so a long-running log does not
make every read slower.  Older epochs stay in place, untouched.

Two views turn a log into a table:

* ``latest_per_key`` – the value from the newest epoch of each key (for
  running aggregates published in update mode);
* ``latest_groups`` – the rows of each group from the newest epoch that
  replaced that group (for replacing whole groups, such as the top list of a
  decade; a replacement with no rows clears the group).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_attempt(spark: SparkSession, epoch_dir: str) -> str | None:
    fs, epath = _fs(spark, epoch_dir)
    if not fs.exists(epath):
        return None
    for attempt in sorted(s.getPath().toString() for s in fs.listStatus(epath)
                          if s.isDirectory()):
        mfs, marker = _fs(spark, f"{attempt}/_SUCCESS")
        if mfs.exists(marker):
            return attempt
    return None


def _epoch_dir(log: str, epoch_id: int) -> str:
    return f"{log.rstrip('/')}/epoch={epoch_id:012d}"


def _numbered(spark: SparkSession, log: str, prefix: str) -> list[tuple[int, str]]:
    fs, root = _fs(spark, log)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            attempt = _committed_attempt(spark, status.getPath().toString())
            if attempt is not None:
                found.append((int(name[len(prefix):]), attempt))
    return sorted(found)


def latest_snapshot(spark: SparkSession, log: str) -> tuple[int, str] | None:
    """(epoch, folder) of the newest committed snapshot of ``log``, if any."""
    snapshots = _numbered(spark, log, "snapshot=")
    return snapshots[-1] if snapshots else None


def committed_epochs(spark: SparkSession, log: str) -> list[int]:
    """Numbers of the committed epochs of ``log``, ascending."""
    return [epoch for epoch, _ in _numbered(spark, log, "epoch=")]


def committed_attempt(spark: SparkSession, log: str, epoch_id: int) -> str | None:
    """The committed attempt folder of one epoch, or None."""
    return _committed_attempt(spark, _epoch_dir(log, epoch_id))


def committed_attempts(spark: SparkSession, log: str) -> list[str]:
    """The committed attempt folder of every epoch of ``log`` (one per epoch)."""
    return [attempt for _, attempt in _numbered(spark, log, "epoch=")]


def epoch_committed(spark: SparkSession, log: str, epoch_id: int) -> bool:
    if _committed_attempt(spark, _epoch_dir(log, epoch_id)) is not None:
        return True
    snapshot = latest_snapshot(spark, log)
    return snapshot is not None and snapshot[0] >= epoch_id


def write_epoch(df: DataFrame, log: str, epoch_id: int) -> bool:
    """Write ``df`` as epoch ``epoch_id`` of ``log`` unless that epoch is committed.

    Returns True when rows were written by this call.
    """
    spark = df.sparkSession
    if epoch_committed(spark, log, epoch_id):
        return False
    attempt = (f"{_epoch_dir(log, epoch_id)}/"
               f"attempt-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(attempt)
    return True


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All committed rows of ``log`` with their ``epoch`` number.

    Starts from the newest snapshot (its rows carry the snapshot's epoch)
    and adds the epochs written after it.
    """
    parts = _numbered(spark, log, "epoch=")
    snapshot = latest_snapshot(spark, log)
    if snapshot is not None:
        parts = [snapshot] + [(e, a) for e, a in parts if e > snapshot[0]]
    if not parts:
        return spark.createDataFrame([], schema + ", epoch bigint")
    frames = None
    for epoch, attempt in parts:
        one = (spark.read.schema(schema).parquet(attempt)
               .withColumn("epoch", F.lit(epoch).cast("bigint")))
        frames = one if frames is None else frames.unionByName(one)
    return frames


def compact(log_rows: DataFrame, log: str, fold) -> int | None:
    """Write ``fold(log_rows)`` as a snapshot at the newest epoch of ``log_rows``.

    ``fold`` turns the rows (with ``epoch``) into the rows that stand for all
    of them (without ``epoch``): the newest value per key, the sum per key,
    or the current groups.  Returns the snapshot's epoch, or None when the
    log is empty or already compacted to its newest epoch.
    """
    spark = log_rows.sparkSession
    newest = log_rows.agg(F.max("epoch")).first()[0]
    if newest is None:
        return None
    current = latest_snapshot(spark, log)
    if current is not None and current[0] >= newest:
        return None
    folder = (f"{log.rstrip('/')}/snapshot={int(newest):012d}/"
              f"attempt-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}")
    fold(log_rows).write.parquet(folder)
    return int(newest)


def latest_per_key(log_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, its row from the newest epoch (the epoch column is dropped)."""
    values = [c for c in log_rows.columns if c not in keys and c != "epoch"]
    newest = log_rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_groups(log_rows: DataFrame, groups: Sequence[str], marker: str) -> DataFrame:
    """Rows of each group from the newest epoch that replaced it.

    Every replacement writes one announcement row per group, with ``marker``
    NULL, beside its data rows (``marker`` set).  The announcement makes a
    replacement without data rows clear the group.
    """
    newest = Window.partitionBy(*groups)
    ranked = log_rows.withColumn("_newest", F.max("epoch").over(newest))
    return (ranked.where((F.col("epoch") == F.col("_newest")) & F.col(marker).isNotNull())
            .drop("_newest", "epoch"))
