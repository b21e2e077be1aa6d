"""Jobs about how count files are delivered: clean counts, late files and handed-over runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import counting, joins, quality, ranking, scoring
from collocate.plans.pipeline import (
    RESULT_COLS, RESULT_SCHEMA, TOP_K, CollocationPipeline, auto_hot_rows)
from collocate.session import new_work_dir
from collocate.sources import tables
from collocate.sources.stage_tsv import read_stage_tsv, write_stage_tsv
from collocate.sources.stopwords import clean_stop_list
from collocate.sources.tables_out import save_partitioned

#: Files loaded from this time on are late.
CUTOFF = "2026-03-01 00:00:00+00:00"


def clean_yearly_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One yearly count table of both count tables.

    Repeated deliveries count once and spacing is repaired.  The counts are saved in
    the folder ``counts`` of ``out``, rows that cannot be used in ``quarantine``.
    """
    rows = quality.with_reason(quality.tagged(tables.read_onegrams(spark, base),
                                              tables.read_twograms(spark, base)))
    folder = out or new_work_dir(spark, "clean_yearly_counts")
    rows.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/quarantine")
    clean = quality.clean_counts(rows.where(F.col("reason").isNull()))
    clean.write.parquet(f"{folder}/counts")
    return spark.read.schema(clean.schema).parquet(f"{folder}/counts")


def top_collocation_revisions(spark: SparkSession, base: str, cutoff: str = CUTOFF) -> DataFrame:
    """What files loaded from ``cutoff`` on changed in the top-100 lists: pairs that
    entered, left or moved, with their old and new ranks and scores."""
    stop = clean_stop_list(tables.read_stop_words(spark, base))
    counts = tables.read_onegrams(spark, base), tables.read_twograms(spark, base)
    early = [df.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp")) for df in counts]

    def top(sources, age: str) -> DataFrame:
        return CollocationPipeline(*sources, stop).top().select(
            "lang", "decade", "w1", "w2", F.col("rank").alias(f"{age}_rank"),
            F.col("llr").alias(f"{age}_llr"))

    change = (F.when(F.col("old_rank").isNull(), "entered").when(F.col("new_rank").isNull(), "left")
              .when(F.col("old_rank") != F.col("new_rank"), "moved"))
    return (top(early, "old").join(top(counts, "new"), ["lang", "decade", "w1", "w2"], "full")
            .withColumn("change", change).where(F.col("change").isNotNull())
            .select("lang", "decade", "w1", "w2", "change", "old_rank", "new_rank",
                    "old_llr", "new_llr"))


def finish_run(spark: SparkSession, files: dict[str, dict[str, list[str]]],
               out: str | None = None, k: int = TOP_K) -> DataFrame:
    """Take over a run from its plain text files of word and pair counts.

    ``files`` gives, for each language, the paths of the stages ``unigrams`` and
    ``bigrams``.  The remaining stages are saved in the same text layout in ``out``,
    each made from the files of the one before, and the ``k`` best pairs of every
    language and decade as a table in its folder ``top``.
    """
    folder, hot = out or new_work_dir(spark, "finished_run"), auto_hot_rows(spark)

    def given(stage: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [read_stage_tsv(spark, paths[stage], stage, lang)
                                              for lang, paths in files.items()])

    def saved(df: DataFrame, stage: str) -> DataFrame:
        write_stage_tsv(df, f"{folder}/{stage}", stage)
        return read_stage_tsv(spark, f"{folder}/{stage}", stage)

    words = given("unigrams")
    totals = saved(counting.decade_totals(words), "totals")
    pairs = saved(joins.attach_first_word_count(given("bigrams"), words, hot), "pairs_c1")
    pairs = saved(joins.attach_second_word_count(pairs, words, hot), "pairs_c2")
    stats = saved(joins.complete_pairs(joins.attach_decade_total(pairs, totals, checked=True)), "stats")
    scores = scoring.score_pairs(stats)
    write_stage_tsv(scores, f"{folder}/scores", "scores")
    top = ranking.top_pairs_per_decade(scores, k).select(*RESULT_COLS)
    return save_partitioned(top, f"{folder}/top", ["lang"], RESULT_SCHEMA)
