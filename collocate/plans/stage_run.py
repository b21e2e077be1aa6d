"""The staged collocation run: every intermediate table saved, restartable.

Each stage reads the saved outputs of earlier stages and saves its own as
Parquet below the run folder:

    <run>/<stage>/attempt-<time>-<id>/part-*.parquet + _SUCCESS

Spark writes ``_SUCCESS`` only after the whole output has been committed, so
an attempt folder with that marker is a complete stage table and one without
it is a partial write.  A rerun reuses complete stages, never appends to or
reads a partial attempt, and recomputes the missing stages into fresh attempt
folders, so every stage table ends equal to that of a clean run.  Nothing is
deleted: partial attempts are simply ignored.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from collocate.operators import counting, joins, ranking, scoring
from collocate.plans.pipeline import RESULT_COLS, TOP_K, auto_hot_rows

STAGE_NAMES = [
    "unigram_decade_counts",
    "bigram_decade_counts",
    "decade_token_totals",
    "pair_first_word_counts",
    "pair_second_word_counts",
    "pair_decade_totals",
    "pair_llr_scores",
    "top_collocations_by_decade",
]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The first complete attempt folder of a stage, or None."""
    fs, hpath = _fs(spark, stage_dir)
    if not fs.exists(hpath):
        return None
    attempts = sorted(status.getPath().toString() for status in fs.listStatus(hpath)
                      if status.isDirectory() and status.getPath().getName().startswith("attempt-"))
    for attempt in attempts:
        marker_fs, marker = _fs(spark, f"{attempt}/_SUCCESS")
        if marker_fs.exists(marker):
            return attempt
    return None


def new_attempt(stage_dir: str) -> str:
    return f"{stage_dir}/attempt-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"


class StageRun:
    """Runs or resumes the eight-stage collocation job in folder ``run_dir``.

    ``onegrams``, ``twograms`` and ``stop`` are as for the pipeline.  Call
    ``run()`` for the final table; ``completed`` lists the stages that were
    reused, ``computed`` those written by this call.
    """

    def __init__(self, onegrams: DataFrame, twograms: DataFrame, stop: DataFrame | None,
                 run_dir: str, k: int = TOP_K, stop_after: str | None = None):
        self.spark = onegrams.sparkSession
        self.onegrams, self.twograms = onegrams, twograms
        self.stop = counting.prepare_stop_table(stop)
        self.run_dir = run_dir.rstrip("/")
        self.k = k
        self.stop_after = stop_after
        self.completed: list[str] = []
        self.computed: list[str] = []
        self._saved: dict[str, DataFrame] = {}

    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        t = self.table
        hot = auto_hot_rows(self.spark)
        return {
            "unigram_decade_counts": lambda: counting.unigram_counts(self.onegrams, self.stop),
            "bigram_decade_counts": lambda: counting.bigram_counts(self.twograms, self.stop),
            "decade_token_totals": lambda: counting.decade_totals(t("unigram_decade_counts")),
            "pair_first_word_counts": lambda: joins.attach_first_word_count(
                t("bigram_decade_counts"), t("unigram_decade_counts"), hot),
            "pair_second_word_counts": lambda: joins.attach_second_word_count(
                t("pair_first_word_counts"), t("unigram_decade_counts"), hot),
            # The totals are a saved table here, so counting them is cheap.
            "pair_decade_totals": lambda: joins.attach_decade_total(
                t("pair_second_word_counts"), t("decade_token_totals"),
                checked=True).select(*joins.STAT_COLS),
            "pair_llr_scores": lambda: scoring.score_pairs(
                joins.complete_pairs(t("pair_decade_totals"))),
            "top_collocations_by_decade": lambda: ranking.top_pairs_per_decade(
                t("pair_llr_scores"), self.k).select(*RESULT_COLS),
        }

    def stage_dir(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}"

    def table(self, stage: str) -> DataFrame:
        """The saved table of ``stage``, computing and saving it first if needed."""
        if stage in self._saved:
            return self._saved[stage]
        found = complete_attempt(self.spark, self.stage_dir(stage))
        if found is not None:
            self.completed.append(stage)
        else:
            found = new_attempt(self.stage_dir(stage))
            self._builders()[stage]().write.parquet(found)
            self.computed.append(stage)
        saved = self.spark.read.parquet(found)
        self._saved[stage] = saved
        return saved

    def run(self) -> DataFrame:
        """Make sure every stage is saved (up to ``stop_after``) and return the last one."""
        last = None
        for stage in STAGE_NAMES:
            last = self.table(stage)
            if stage == self.stop_after:
                break
        return last
