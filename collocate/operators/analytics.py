"""Analyses of the rankings and counts: histories, vocabularies and judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.score import ranking_score
from collocate.operators.ranking import rank_all, top_k
from collocate.operators.sizing import broadcast_if_small

GROUP = ["lang", "decade"]
PAIR = ["lang", "w1", "w2"]


def rank_history(top: DataFrame, ranked: DataFrame) -> DataFrame:
    """Score and rank, in every decade where it is scored, of each pair that
    reaches some decade's top list.

    The distinct top pairs number at most k per (lang, decade); adaptive
    execution broadcasts them once measured, to filter the full ranking.
    """
    pairs = top.select(*PAIR).distinct()
    return (ranked.join(pairs, PAIR, "left_semi")
            .select(*PAIR, "decade", "llr", "rank",
                    (F.col("rank") <= 100).alias("in_top")))


def new_entries(top: DataFrame, ranked: DataFrame) -> DataFrame:
    """Top rows of decade d whose pair was not in the top of decade d - 1,
    with the pair's full-ranking rank in d - 1 (NULL if not scored there)."""
    previous_top = top.select(*PAIR, (F.col("decade") + 1).alias("decade"),
                              F.lit(True).alias("_was_top"))
    fresh = (top.join(previous_top, [*PAIR, "decade"], "left")
             .where(F.col("_was_top").isNull()).drop("_was_top"))
    wanted = fresh.select(*PAIR, (F.col("decade") - 1).alias("decade"))
    before = (ranked.join(wanted, [*PAIR, "decade"], "left_semi")
              .select(*PAIR, (F.col("decade") + 1).alias("decade"),
                      F.col("rank").alias("prev_rank")))
    return (fresh.join(before, [*PAIR, "decade"], "left")
            .select("lang", "decade", "rank", "w1", "w2", "llr", "prev_rank"))


def persistence(top: DataFrame) -> DataFrame:
    """Per top pair: decades in the top list, first and last such decade, best rank."""
    return (top.groupBy(*PAIR)
            .agg(F.count(F.lit(1)).cast("int").alias("decades"),
                 F.min("decade").alias("first_decade"),
                 F.max("decade").alias("last_decade"),
                 F.min("rank").alias("best_rank")))


def partner_top(scores: DataFrame, k: int = 10) -> DataFrame:
    """For every first word and decade, its ``k`` best-scoring following words.

    WindowGroupLimit keeps at most k rows per first word in every map task, so
    a first word with millions of partners never reaches one task whole.
    """
    ranked = top_k(scores, ["lang", "decade", "w1"],
                   [ranking_score().desc(), F.col("w2").asc()], k, "partner_rank")
    return ranked.select("lang", "decade", "w1", "partner_rank", "w2", "llr")


def vocabulary_sizes(unigrams: DataFrame, bigrams: DataFrame, totals: DataFrame) -> DataFrame:
    """Exact words, pair types and n per language and decade."""
    words = unigrams.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("words"))
    pairs = bigrams.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("pairs"))
    out = (words.join(pairs, GROUP, "full")
           .join(totals, GROUP, "left"))
    return out.select(*GROUP, F.coalesce("words", F.lit(0)).alias("words"),
                      F.coalesce("pairs", F.lit(0)).alias("pairs"),
                      F.coalesce("n", F.lit(0)).alias("n"))


def stop_word_share(unigram_rows_all: DataFrame, stop: DataFrame) -> DataFrame:
    """Share of 1-gram occurrences per language and decade that are stop words.

    ``unigram_rows_all`` holds counting 1-gram rows before stop-word removal.
    """
    marks = broadcast_if_small(stop.select("lang", "word", F.lit(True).alias("_stop")))
    flagged = unigram_rows_all.join(marks, ["lang", "word"], "left")
    return (flagged.groupBy(*GROUP)
            .agg(F.sum("match_count").alias("total"),
                 F.coalesce(F.sum(F.when(F.col("_stop"), F.col("match_count"))),
                            F.lit(0)).cast("bigint").alias("stop"))
            .withColumn("share", F.try_divide(F.col("stop").cast("double"),
                                              F.col("total").cast("double"))))


def top_words(unigrams: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words per language and decade."""
    return (top_k(unigrams, GROUP, [F.col("c").desc(), F.col("word").asc()], k)
            .select("lang", "decade", "rank", "word", "c"))


def top_frequent_pairs(bigrams: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent pairs per language and decade by raw pair count."""
    return (top_k(bigrams, GROUP, [F.col("c12").desc(), F.col("w1").asc(), F.col("w2").asc()], k)
            .select("lang", "decade", "rank", "w1", "w2", "c12"))


def relative_frequency(unigrams: DataFrame, totals: DataFrame) -> DataFrame:
    """Each word's frequency per million non-stop tokens of its language and decade."""
    return (unigrams.join(totals, GROUP, "inner")
            .select("lang", "decade", "word", "c", "n",
                    (F.col("c").cast("double") * F.lit(1_000_000.0)
                     / F.col("n").cast("double")).alias("per_million")))


def zipf_fit(unigrams: DataFrame) -> DataFrame:
    """Least-squares line of ln(count) on ln(rank) per language and decade.

    Ranks come from ``rank_all`` (range partitioning, no per-decade window);
    the fit is an ordinary aggregate of the points.
    """
    ranked = rank_all(unigrams, GROUP, [F.col("c").desc(), F.col("word").asc()], "r")
    points = ranked.select(*GROUP, F.log(F.col("r").cast("double")).alias("x"),
                           F.log(F.col("c").cast("double")).alias("y"))
    return (points.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("words"),
                 F.regr_slope("y", "x").alias("slope"),
                 F.regr_intercept("y", "x").alias("intercept"))
            .where(F.col("words") >= 2))


def sorted_listing(unigrams: DataFrame) -> DataFrame:
    """Unigram counts with their 1-based position by lang, decade, then word."""
    return (rank_all(unigrams, [], ["lang", "decade", "word"], "pos")
            .withColumn("pos", F.col("pos").cast("bigint"))
            .select("lang", "decade", "word", "c", "pos"))


def majority_labels(judgments: DataFrame) -> DataFrame:
    """One label per judged pair: 1 or 0 by majority vote, NULL on a tie."""
    votes = (judgments.groupBy(*PAIR)
             .agg(F.count(F.when(F.col("is_collocation") == 1, 1)).cast("int").alias("votes_yes"),
                  F.count(F.when(F.col("is_collocation") == 0, 1)).cast("int").alias("votes_no")))
    label = (F.when(F.col("votes_yes") > F.col("votes_no"), F.lit(1))
             .when(F.col("votes_no") > F.col("votes_yes"), F.lit(0)))
    return votes.withColumn("label", label.cast("int"))


def judged_scores(labels: DataFrame, ranked: DataFrame) -> DataFrame:
    """Every judged pair's score and rank in each decade where it is scored;
    one row with NULL decade, llr and rank when it is scored nowhere."""
    judged = labels.select(*PAIR, "label")
    keys = broadcast_if_small(judged.select(*PAIR))
    scored = ranked.join(keys, PAIR, "left_semi").select(*PAIR, "decade", "llr", "rank")
    return (judged.join(scored, PAIR, "left")
            .select(*PAIR, "decade", "llr", "rank", "label"))


def precision_against_labels(top: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (lang, decade) of the top list: judged rows, positives and precision."""
    known = broadcast_if_small(labels.where(F.col("label").isNotNull())
                               .select(*PAIR, "label"))
    joined = top.join(known, PAIR, "left")
    return (joined.groupBy(*GROUP)
            .agg(F.count("label").alias("judged"),
                 F.count(F.when(F.col("label") == 1, 1)).alias("positive"))
            .withColumn("precision", F.try_divide(F.col("positive").cast("double"),
                                                  F.col("judged").cast("double"))))



def word_trends(scores: DataFrame) -> DataFrame:
    """How each word's best collocation score moves across decades.

    Per (lang, word): the decades in which it is part of a scored pair (as
    first or second word), the first and last of them, the decade of its
    highest best score (earliest on ties) with that score, and the
    least-squares slope of the per-decade best score on the decade (NULL with
    fewer than two decades).  Both aggregations have a map-side phase, so a
    word in millions of pairs is reduced in every task first.
    """
    sides = (scores.select("lang", "decade", F.col("w1").alias("word"), "llr")
             .unionByName(scores.select("lang", "decade", F.col("w2").alias("word"), "llr")))
    best = sides.groupBy("lang", "word", "decade").agg(F.max("llr").alias("best"))
    return (best.groupBy("lang", "word")
            .agg(F.count(F.lit(1)).cast("int").alias("decades"),
                 F.min("decade").alias("first_decade"),
                 F.max("decade").alias("last_decade"),
                 F.max_by("decade", F.struct(F.col("best"), -F.col("decade"))).alias("best_decade"),
                 F.max("best").alias("best_llr"),
                 F.regr_slope("best", "decade").alias("slope")))


def context_shift(partners: DataFrame) -> DataFrame:
    """How much a first word's best partners change from one decade to the next.

    ``partners`` holds (lang, decade, w1, w2) rows of each word's top partner
    list (see ``partner_top``).  One row per (lang, w1, decade d) whose word
    has a list in d and in d - 1: list sizes, shared partners and their
    Jaccard overlap.  The lists are bounded (k per word and decade), so the
    joins only ever match small groups.
    """
    lists = partners.select("lang", "decade", "w1", "w2")
    sizes = lists.groupBy("lang", "decade", "w1").agg(F.count(F.lit(1)).cast("int").alias("partners"))
    before = sizes.select("lang", (F.col("decade") + 1).alias("decade"), "w1",
                          F.col("partners").alias("prev_partners"))
    shared = (lists.join(lists.select("lang", (F.col("decade") + 1).alias("decade"), "w1", "w2"),
                         ["lang", "decade", "w1", "w2"])
              .groupBy("lang", "decade", "w1").agg(F.count(F.lit(1)).cast("int").alias("shared")))
    both = (sizes.join(before, ["lang", "decade", "w1"])
            .join(shared, ["lang", "decade", "w1"], "left")
            .withColumn("shared", F.coalesce("shared", F.lit(0))))
    union = F.col("partners") + F.col("prev_partners") - F.col("shared")
    return both.select("lang", "w1", "decade", "prev_partners", "partners", "shared",
                       (F.col("shared").cast("double") / union.cast("double")).alias("jaccard"))


def bursts(bigrams: DataFrame, k: int = 100) -> DataFrame:
    """Pairs whose share of a decade's pair tokens jumps against the decade before.

    For a pair with count a in decade d and b in d - 1 (0 when absent), and
    pair-token totals P_d and P_(d-1), the jump is scored with the same G²
    test as collocations, on the table (a, b; P_d - a, P_(d-1) - b): does
    the pair take a larger share of the text in d than in d - 1?  Only
    rising pairs of decades whose previous decade has pairs are scored; the
    ``k`` strongest per (lang, decade) are kept, ordered like collocations.
    """
    from collocate.functions.score import llr_score, valid_table

    totals = bigrams.groupBy(*GROUP).agg(F.sum("c12").alias("pairs"))
    previous = bigrams.select("lang", (F.col("decade") + 1).alias("decade"), "w1", "w2",
                              F.col("c12").alias("prev_c12"))
    prev_totals = totals.select("lang", (F.col("decade") + 1).alias("decade"),
                                F.col("pairs").alias("prev_pairs"))
    table = (bigrams.join(previous, [*GROUP, "w1", "w2"], "left")
             .withColumn("prev_c12", F.coalesce("prev_c12", F.lit(0)).cast("bigint"))
             .join(totals, GROUP).join(prev_totals, GROUP))
    rising = table.where(F.col("c12").cast("double") * F.col("prev_pairs").cast("double")
                         > F.col("prev_c12").cast("double") * F.col("pairs").cast("double"))
    cells = rising.select(
        "lang", "decade", "w1", "w2", "c12", "prev_c12", "pairs", "prev_pairs",
        F.col("c12").alias("k_c12"), (F.col("c12") + F.col("prev_c12")).alias("k_c1"),
        F.col("pairs").alias("k_c2"), (F.col("pairs") + F.col("prev_pairs")).alias("k_n"))
    scored = (cells.where(valid_table("k_c12", "k_c1", "k_c2", "k_n"))
              .withColumn("burst", llr_score("k_c12", "k_c1", "k_c2", "k_n")))
    ranked = top_k(scored, GROUP, [ranking_score("burst").desc(), F.col("w1"), F.col("w2")], k)
    return ranked.select("lang", "decade", "rank", "w1", "w2", "c12", "prev_c12", "pairs",
                         "prev_pairs", "burst")


def lifecycle(history: DataFrame) -> DataFrame:
    """When each top pair first scores, enters the top list, peaks and fades.

    ``history`` is ``rank_history`` output (every scored decade of each pair
    that reaches some top list, with ``in_top``).  One row per pair: first
    and last scored decade, first and last decade in the top list, and the
    decade of its best score (rounded to 6 places; earliest on ties).
    """
    top_decade = F.when(F.col("in_top"), F.col("decade"))
    return (history.groupBy(*PAIR)
            .agg(F.min("decade").alias("first_scored"),
                 F.min(top_decade).alias("first_top"),
                 F.max_by("decade", F.struct(ranking_score(), -F.col("decade"))).alias("peak_decade"),
                 F.max("llr").alias("peak_llr"),
                 F.max(top_decade).alias("last_top"),
                 F.max("decade").alias("last_scored")))
