"""The collocation pipeline as one lazy chain of DataFrames.

``CollocationPipeline`` wires counting, joins, scoring and ranking together
once, so every job that needs an intermediate table (pair statistics, full
rankings, ...) shares the same definitions.  Nothing runs until a job asks
for a result; Catalyst then plans the whole chain at once and reuses the
shuffle of a table that several branches read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import counting, joins, ranking, scoring
from collocate.operators.sizing import HOT_KEY_MIN_ROWS
from collocate.session import checkpoint_dir
from collocate.sources import tables
from collocate.sources.stopwords import clean_stop_list

RESULT_COLS = ["lang", "decade", "rank", "w1", "w2", "c12", "c1", "c2", "n", "llr"]
RESULT_SCHEMA = ("lang string, decade int, rank int, w1 string, w2 string, c12 bigint, "
                 "c1 bigint, c2 bigint, n bigint, llr double")
TOP_K = 100


def _adaptive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"


def auto_hot_rows(spark: SparkSession) -> int | None:
    """From how many pairs on word keys are salted: never, if skewed joins are split at run time."""
    skew = spark.conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    return None if _adaptive(spark) and skew else HOT_KEY_MIN_ROWS


def pooled(counts: DataFrame) -> DataFrame:
    """Count rows with one time bucket: every dated row falls in decade 0."""
    return counts.withColumn("year", F.when(F.col("year").isNotNull(), F.lit(0)))


class CollocationPipeline:
    """Lazily built stages of the collocation job over one corpus.

    ``onegrams`` and ``twograms`` have the count-table columns (lang, gram,
    year, match_count, ...); ``stop`` is a cleaned (lang, word) stop table or
    None.  Sources that count words and pairs themselves (documents) pass
    ``unigram_counts`` (lang, decade, word, c) and ``bigram_counts`` (lang,
    decade, w1, w2, c12) instead, stop words already removed.

    ``hot_min_rows`` turns on explicit salting of word keys that carry at
    least that many pairs (None turns it off).  By default ("auto") salting
    is used only when the session has adaptive skew-join handling switched
    off; with it on, oversized join partitions are split at run time, which
    costs no extra pass over the pairs.
    ``materialize_unigrams`` checkpoints the word counts, which three later
    stages read.
    """

    def __init__(self, onegrams: DataFrame | None, twograms: DataFrame | None,
                 stop: DataFrame | None,
                 hot_min_rows: int | str | None = "auto",
                 materialize_unigrams: bool = False,
                 unigram_counts: DataFrame | None = None,
                 bigram_counts: DataFrame | None = None):
        self.onegrams = onegrams
        self.twograms = twograms
        self.stop = counting.prepare_stop_table(stop)
        self._memo: dict = {}
        self._unigram_counts = unigram_counts
        self._bigram_counts = bigram_counts
        self.hot_min_rows = (auto_hot_rows(self.spark) if hot_min_rows == "auto"
                             else hot_min_rows)
        # Without adaptive execution nothing measures the decade totals at run
        # time, so the word counts are saved and the totals counted before
        # they are broadcast; a shuffle join on (lang, decade) would send a
        # whole decade of pairs to one task.
        self.check_totals = not _adaptive(self.spark)
        self.materialize_unigrams = materialize_unigrams or self.check_totals

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str, **kwargs) -> "CollocationPipeline":
        return cls(tables.read_onegrams(spark, base), tables.read_twograms(spark, base),
                   clean_stop_list(tables.read_stop_words(spark, base)), **kwargs)

    @property
    def spark(self) -> SparkSession:
        source = self.onegrams if self.onegrams is not None else self._unigram_counts
        return source.sparkSession

    @cached_property
    def unigram_rows(self) -> DataFrame:
        """Counting 1-gram rows (lang, decade, word, match_count), stop words removed."""
        return counting.unigram_rows(self.onegrams, self.stop)

    @cached_property
    def bigram_rows(self) -> DataFrame:
        """Counting 2-gram rows (lang, decade, w1, w2, match_count), stop pairs removed."""
        return counting.bigram_rows(self.twograms, self.stop)

    @cached_property
    def unigrams(self) -> DataFrame:
        if self._unigram_counts is not None:
            counts = self._unigram_counts
        else:
            counts = counting.sum_words(self.unigram_rows)
        if not self.materialize_unigrams:
            return counts
        checkpoint_dir(counts.sparkSession)
        return counts.checkpoint(eager=True)

    @cached_property
    def bigrams(self) -> DataFrame:
        if self._bigram_counts is not None:
            return self._bigram_counts
        return counting.sum_pairs(self.bigram_rows)

    @cached_property
    def totals(self) -> DataFrame:
        return counting.decade_totals(self.unigrams)

    @cached_property
    def with_c1(self) -> DataFrame:
        return joins.attach_first_word_count(self.bigrams, self.unigrams, self.hot_min_rows)

    @cached_property
    def with_c2(self) -> DataFrame:
        return joins.attach_second_word_count(self.with_c1, self.unigrams, self.hot_min_rows,
                                              hot_source=self.bigrams)

    @cached_property
    def stats(self) -> DataFrame:
        """Every pair with c1, c2, n attached (NULL where missing)."""
        return joins.attach_decade_total(self.with_c2, self.totals,
                                         checked=self.check_totals).select(*joins.STAT_COLS)

    @cached_property
    def complete(self) -> DataFrame:
        return joins.complete_pairs(self.stats)

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.score_pairs(self.complete)

    def top(self, k: int = TOP_K) -> DataFrame:
        return ranking.top_pairs_per_decade(self.scores, k).select(*RESULT_COLS)

    def ranked(self) -> DataFrame:
        """Every scored pair with its rank (computed once per pipeline)."""
        key = "ranked"
        if key not in self._memo:
            self._memo[key] = ranking.rank_pairs(self.scores)
        return self._memo[key]

    def top_from_ranked(self, k: int = TOP_K) -> DataFrame:
        """The top list cut from the saved full ranking (no second pipeline run)."""
        return self.ranked().where(F.col("rank") <= k).select(*RESULT_COLS)
