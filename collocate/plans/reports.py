"""Report and analysis jobs over a folder of corpus tables.

Each function takes ``(spark, base)`` and returns one DataFrame.  They reuse
the collocation pipeline's stages (see ``collocate.plans.pipeline``) so word
and pair counts follow the same rules as the ranking itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import analytics, graph, measures, quality, significance, sketches
from collocate.operators.counting import bigram_rows, prepare_stop_table, sum_pairs, unigram_rows
from collocate.operators.sizing import broadcast_if_small
from collocate.plans.pipeline import CollocationPipeline, pooled
from collocate.sources import tables
from collocate.sources.stopwords import clean_stop_list


def _pipe(spark: SparkSession, base: str) -> CollocationPipeline:
    return CollocationPipeline.from_folder(spark, base)


def collocation_rank_history(spark: SparkSession, base: str) -> DataFrame:
    """For each pair that reaches any decade's top 100: its score and rank in
    every decade where it is scored."""
    pipe = _pipe(spark, base)
    return analytics.rank_history(pipe.top_from_ranked(), pipe.ranked())


def new_collocations_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Top-100 pairs of each decade that were not in the previous decade's top 100."""
    pipe = _pipe(spark, base)
    return analytics.new_entries(pipe.top_from_ranked(), pipe.ranked())


def collocation_persistence(spark: SparkSession, base: str) -> DataFrame:
    """How many decades each top pair stays in the top 100, first and last, best rank."""
    return analytics.persistence(_pipe(spark, base).top())


def word_partner_top10(spark: SparkSession, base: str) -> DataFrame:
    """For every first word in every decade, its ten best-scoring following words."""
    return analytics.partner_top(_pipe(spark, base).scores, 10)


def vocabulary_size_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Exact vocabulary size, pair types and token total per language and decade."""
    pipe = _pipe(spark, base)
    return analytics.vocabulary_sizes(pipe.unigrams, pipe.bigrams, pipe.totals)


def stop_word_share_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Share of 1-gram occurrences that the stop list removes."""
    stop = clean_stop_list(tables.read_stop_words(spark, base))
    rows = unigram_rows(tables.read_onegrams(spark, base), None)
    return analytics.stop_word_share(rows, stop)


def top_words_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent non-stop words of each language and decade."""
    return analytics.top_words(_pipe(spark, base).unigrams, 100)


def top_frequent_pairs_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent stop-free pairs of each language and decade."""
    return analytics.top_frequent_pairs(_pipe(spark, base).bigrams, 100)


def relative_word_frequency_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Each word's frequency per million non-stop tokens."""
    # The saved word counts make the totals cheap to count, so that they can be broadcast.
    pipe = CollocationPipeline.from_folder(spark, base, materialize_unigrams=True)
    return analytics.relative_frequency(pipe.unigrams, broadcast_if_small(pipe.totals))


def zipf_fit_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Slope and intercept of ln(count) against ln(rank) per language and decade."""
    return analytics.zipf_fit(_pipe(spark, base).unigrams)


def sorted_unigram_listing(spark: SparkSession, base: str) -> DataFrame:
    """Unigram decade counts with their position in (lang, decade, word) order."""
    return analytics.sorted_listing(_pipe(spark, base).unigrams)


def judged_pair_majority_labels(spark: SparkSession, base: str) -> DataFrame:
    """One agreed label per judged pair from the annotators' votes."""
    return analytics.majority_labels(tables.read_judgments(spark, base))


def judged_pair_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score and rank of every judged pair in every decade where it is scored."""
    labels = analytics.majority_labels(tables.read_judgments(spark, base))
    return analytics.judged_scores(labels, _pipe(spark, base).ranked())


def ranking_precision_against_judgments(spark: SparkSession, base: str) -> DataFrame:
    """Precision of each decade's top 100 against the majority labels."""
    labels = analytics.majority_labels(tables.read_judgments(spark, base))
    return analytics.precision_against_labels(_pipe(spark, base).top(), labels)


def association_measure_comparison(spark: SparkSession, base: str) -> DataFrame:
    """How well the score and other association measures, from the counts of all years,
    tell judged collocations from free combinations."""
    pairs = ["lang", "w1", "w2"]
    labels = broadcast_if_small(analytics.majority_labels(tables.read_judgments(spark, base))
                                .where("label is not null").select(*pairs, "label"))
    stop = prepare_stop_table(clean_stop_list(tables.read_stop_words(spark, base)))
    judged = bigram_rows(pooled(tables.read_twograms(spark, base)), stop).join(labels, pairs, "left_semi")
    pipe = CollocationPipeline(pooled(tables.read_onegrams(spark, base)), None, stop,
                               bigram_counts=sum_pairs(judged))
    return measures.separation(measures.association_measures(pipe.scores).join(labels, pairs))


def year_coverage_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, occurrences and distinct grams per table, language and year."""
    return quality.year_coverage(tables.read_onegrams(spark, base),
                                 tables.read_twograms(spark, base))


def ingest_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: rows the jobs cannot use or may count twice."""
    return quality.ingest_quality(tables.read_onegrams(spark, base),
                                  tables.read_twograms(spark, base))


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Count rows delivered more than once, within a file or in later files."""
    return quality.duplicate_rows(tables.read_onegrams(spark, base),
                                  tables.read_twograms(spark, base))


def local_aggregation_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows and bytes before and after summing within each delivered file."""
    stop = clean_stop_list(tables.read_stop_words(spark, base))
    return quality.local_aggregation(tables.read_onegrams(spark, base),
                                     tables.read_twograms(spark, base), stop)


def approx_vocabulary_size_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-stop words per language and decade."""
    rows = _pipe(spark, base).unigram_rows
    return sketches.approx_distinct(rows, F.col("word"), "words_est")


def approx_distinct_pairs_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct stop-free pairs per language and decade."""
    rows = _pipe(spark, base).bigram_rows
    # Words hold no whitespace, so 'w1 w2' identifies the ordered pair.
    return sketches.approx_distinct(rows, F.concat_ws(" ", "w1", "w2"), "pairs_est")


def approx_frequent_pairs_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter pairs (at least 0.1% of their decade's pair weight) from
    Misra-Gries summaries, in one pass with bounded memory per task."""
    return sketches.frequent_pairs(_pipe(spark, base).bigram_rows)


def approx_llr_quantiles_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 50/90/99/99.9% quantiles of the pair scores per decade."""
    return sketches.score_quantiles(_pipe(spark, base).scores)


def collocation_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected clusters of words linked by each decade's top collocations."""
    return graph.connected_components(_pipe(spark, base).top())


def collocation_graph_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Centrality of words in each decade's top-collocation graph."""
    return graph.pagerank(_pipe(spark, base).top())


def approx_top_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Each decade's top 100 pairs from pair-count summaries and exact counts
    of the candidate words only, for corpora too large to count exactly."""
    pipe = _pipe(spark, base)
    return sketches.approx_top_pairs(pipe.unigram_rows, pipe.bigram_rows)


def pair_significance_after_correction(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of each decade significant at a 0.1% false discovery rate
    (Benjamini-Hochberg), with p-values and the Bonferroni verdict."""
    return significance.corrected_significance(_pipe(spark, base).ranked(), 0.001)


def collocation_trend_by_word(spark: SparkSession, base: str) -> DataFrame:
    """Per word: in which decades it forms scored pairs, its strongest decade,
    and the trend (least-squares slope) of its best score across decades."""
    return analytics.word_trends(_pipe(spark, base).scores)


def collocation_context_shift(spark: SparkSession, base: str) -> DataFrame:
    """Per first word and decade: overlap of its ten best partners with the
    previous decade's (Jaccard), to find words whose neighbours change."""
    partners = analytics.partner_top(_pipe(spark, base).scores, 10)
    return analytics.context_shift(partners)


def collocation_burst_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """The 100 pairs per language and decade whose share of the text rises
    most strongly over the previous decade (G² of the two decades' counts)."""
    return analytics.bursts(_pipe(spark, base).bigrams, 100)


def collocation_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Per top pair: the decade it first scores, enters the top 100, peaks,
    last reaches the top 100 and last scores."""
    pipe = _pipe(spark, base)
    return analytics.lifecycle(analytics.rank_history(pipe.top_from_ranked(), pipe.ranked()))
