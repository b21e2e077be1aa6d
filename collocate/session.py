"""Session defaults and the shared work folder.

Jobs that cut lineage or save stage tables write below the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that folder is shared storage
(HDFS, S3, ...), so a lost executor never takes a stage output with it.  When
it is unset the session's warehouse folder (``spark.sql.warehouse.dir``, the
cluster's shared table storage) is used instead; the library never picks a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE re-plans joins from measured sizes,
# splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "collocate",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage tables.

    Read from the SparkContext (set by ``spark.checkpoint.dir`` or
    ``setCheckpointDir``).  Only when neither is set does it fall back to a
    folder inside the session's warehouse and register it as the checkpoint
    folder, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            configured = f"{warehouse}/_collocate_checkpoints"
        sc.setCheckpointDir(configured)
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/collocate-work/{job}-{uuid.uuid4().hex}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_work_dir`` named and the same job run has filled."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
