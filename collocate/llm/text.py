"""Small helpers the corpus operators share: tables, tokenizer files, result batches."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``; a NULL text counts as the empty text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR).

    It is read once where the job is planned and travels to the tasks with it,
    so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


#: What tasks keep in their Python worker for the next ones, by name.
_kept: dict[tuple, object] = {}


def kept(name: tuple, make):
    """``make()``, called once for all tasks of a Python worker.  The value is freed when the
    worker turns to other texts without ``keep``, as it would hold memory for nothing."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def slices(batches, max_bytes: int = 16 << 20, keep: bool = False):
    """Split Arrow batches so that a slice holds about ``max_bytes`` or one row.

    Memory that is no longer used goes back to the system at the end, since the worker
    stays; without ``keep``, so does what earlier tasks have ``kept``."""
    if not keep:
        _kept.clear()
    yield from _slices(batches, max_bytes)
    pa.default_memory_pool().release_unused()


def _slices(batches, max_bytes: int):
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, int(rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def record_batch(columns: dict, types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], type=kind) for name, kind in types.items()],
        names=list(types))
