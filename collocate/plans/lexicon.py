"""Reference works made from the counts and the books: a dictionary of collocations with
quotations, a thesaurus, recurring phrases, pairs with a gap, periods of use and next-word probabilities."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.score import ranking_score
from collocate.functions.text import decade_of
from collocate.operators import counting, joins, quality, ranking, recurrence, scoring
from collocate.operators.periods import best_periods
from collocate.operators.similarity import similar_words
from collocate.operators.sizing import broadcast_if_small
from collocate.operators.smoothing import kneser_ney
from collocate.plans.books import dated_books, top_of_books
from collocate.plans.pipeline import CollocationPipeline, auto_hot_rows, pooled
from collocate.session import new_work_dir
from collocate.sources import tables
from collocate.sources.documents import SEGMENT_BREAK, segment_token_arrays, segment_tokens
from collocate.sources.stopwords import clean_stop_list

#: Partners of a headword on each side.
PARTNERS = 10
#: Most words between the two of a pair with a gap.
WIDEST_GAP = 4


def _saved(df: DataFrame, job: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attracted() -> F.Column:
    """Whether a pair is more frequent than chance, from exact integers."""
    c12, c1, c2, n = (F.col(c).cast("decimal(19, 0)") for c in ("c12", "c1", "c2", "n"))
    return c12 * n > c1 * c2


def book_pairs(books: DataFrame, *keep: str) -> DataFrame:
    """(keep..., segment, w1, w2): neighbouring words of every segment of the books."""
    words = segment_tokens(F.col("part"))
    pairs = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.struct(
        F.get(F.col("words"), i).alias("w1"), F.get(F.col("words"), i + 1).alias("w2")))
    return (books.select(*keep, F.posexplode(F.split("text", SEGMENT_BREAK)).alias("segment", "part"))
            .select(*keep, "segment", words.alias("words")).where(F.size("words") > 1)
            .select(*keep, "segment", F.inline(pairs)))


def _all_years(spark: SparkSession, base: str) -> CollocationPipeline:
    return CollocationPipeline(pooled(tables.read_onegrams(spark, base)), pooled(tables.read_twograms(spark, base)),
                               clean_stop_list(tables.read_stop_words(spark, base)))


def thesaurus_from_collocations(spark: SparkSession, base: str) -> DataFrame:
    """For every word the ten words of its language that combine with the most similar
    partners over all years; a partner weighs the more, the less chance explains the pair."""
    pairs = _all_years(spark, base).scores.where((F.col("llr") >= scoring.SIGNIFICANCE_0_1_PERCENT) & attracted())
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "n"))
    sides = F.array(F.struct(F.col("w1").alias("word"), F.xxhash64(F.lit("before"), "w2").alias("feature")),
                    F.struct(F.col("w2").alias("word"), F.xxhash64(F.lit("after"), "w1").alias("feature")))
    features = pairs.withColumn("weight", F.log(c12 * n / (c1 * c2))).select("lang", "weight", F.inline(sides))
    return similar_words(_saved(features, "thesaurus"))


def collocation_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """For every word its ten best partners before and after it over all years, each
    with its earliest quotation from the books of the language."""
    pairs = _all_years(spark, base).scores.where(attracted()).select("lang", "w1", "w2", "llr")
    sides = pairs.select("*", F.inline(F.array(
        F.struct(F.col("w1").alias("headword"), F.lit("after").alias("side"), F.col("w2").alias("partner")),
        F.struct(F.col("w2").alias("headword"), F.lit("before").alias("side"), F.col("w1").alias("partner")))))
    entries = _saved(ranking.top_k(sides, ["lang", "headword", "side"],
                                   [ranking_score().desc(), F.col("partner").asc()], PARTNERS), "dictionary")

    # Only where a pair stands is looked up first; the words of the chosen segments follow.
    books = tables.read_books(spark, base).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    wanted = entries.select("lang", "w1", "w2").distinct()
    earliest = F.struct(F.col("pub_year").isNull().alias("undated"), "pub_year", "book_id", "segment")
    places = (book_pairs(books, "lang", "book_id", "pub_year")
              .join(broadcast_if_small(wanted), ["lang", "w1", "w2"], "left_semi")
              .groupBy("lang", "w1", "w2", "book_id", "pub_year").agg(F.min("segment").alias("segment"))
              .groupBy("lang", "w1", "w2").agg(F.count("*").alias("books"), F.min(earliest).alias("first"))
              .select("lang", "w1", "w2", "books", "first.book_id", "first.pub_year", "first.segment"))
    places = _saved(places, "quotations")
    segments = (books.select("book_id", F.posexplode(F.split("text", SEGMENT_BREAK)).alias("segment", "part"))
                .join(places.select("book_id", "segment").distinct(), ["book_id", "segment"])
                .select("book_id", "segment", F.array_join(segment_tokens(F.col("part")), " ").alias("quotation")))
    return (entries.join(places.join(segments, ["book_id", "segment"]), ["lang", "w1", "w2"], "left")
            .select("lang", "headword", "side", "rank", "partner", "llr",
                    F.coalesce("books", F.lit(0)).cast("bigint").alias("books"), "book_id", "pub_year", "quotation"))


def recurring_phrases_from_books(spark: SparkSession, base: str) -> DataFrame:
    """Every wording of three or more words that stands in different books of a language."""
    return recurrence.recurring_phrases(tables.read_books(spark, base))


def gapped_collocations_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """The 100 best pairs of each language and decade with one to four words between them."""
    stop = counting.prepare_stop_table(clean_stop_list(tables.read_all_stop_words(spark, base)))
    segments = (segment_token_arrays(dated_books(spark, base), year=F.col("pub_year"))
                .where(F.size("tokens") > 2)
                .select("lang", decade_of("year").alias("decade"), "tokens",
                        F.posexplode("tokens").alias("place", "w1")))
    gaps = F.transform(F.sequence(F.lit(1), F.lit(WIDEST_GAP)), lambda gap: F.struct(
        gap.alias("gap"), F.get(F.col("tokens"), F.col("place") + gap + 1).alias("w2")))
    places = counting.drop_stop_words(
        segments.select("lang", "decade", "w1", F.inline(gaps)).where(F.col("w2").isNotNull()), stop, "w1", "w2")
    gaps_of_pair = F.array(*[F.count(F.when(F.col("gap") == gap, 1)) for gap in range(1, WIDEST_GAP + 1)])
    saved = _saved(places.groupBy("lang", "decade", "w1", "w2").agg(gaps_of_pair.alias("gap_counts")), "gapped")
    c12 = sum((F.col("gap_counts")[i] for i in range(1, WIDEST_GAP)), F.col("gap_counts")[0])
    pairs = saved.select("lang", "decade", "w1", "w2", c12.alias("c12"))

    c, none = F.col("c12"), F.lit(0).cast("bigint")
    sides = F.array(F.struct(F.col("w1").alias("word"), c.alias("first"), none.alias("second")),
                    F.struct(F.col("w2").alias("word"), none.alias("first"), c.alias("second")))
    words = _saved(pairs.select("lang", "decade", F.inline(sides)).groupBy("lang", "decade", "word")
                   .agg(F.sum("first").alias("first"), F.sum("second").alias("second")), "gapped-words")

    def places_of(side: str) -> DataFrame:
        return broadcast_if_small(words.where(F.col(side) > 0).select("lang", "decade", "word", F.col(side).alias("c")))

    first, hot = places_of("first"), auto_hot_rows(spark)
    stats = joins.attach_first_word_count(pairs, first, hot)
    stats = joins.attach_second_word_count(stats, places_of("second"), hot, hot_source=pairs)
    stats = joins.attach_decade_total(stats, counting.decade_totals(first), checked=True)
    top = ranking.top_pairs_per_decade(scoring.score_pairs(joins.complete_pairs(stats)))
    # At most 100 pairs of each language and decade still need their gaps.
    return (saved.join(F.broadcast(top), ["lang", "decade", "w1", "w2"])
            .select("lang", "decade", "rank", "w1", "w2", "c12", "c1", "c2", "n", "llr", "gap_counts"))


def collocation_use_periods(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which a steady share of the books of its language uses a pair, for
    every pair that is a top collocation of some decade."""
    books = dated_books(spark, base)
    top = top_of_books(spark, base).select("lang", "w1", "w2").distinct()
    # A language has at most a few hundred years with books.
    years = (books.groupBy("lang", "pub_year").agg(F.count("*").alias("books")).groupBy("lang")
             .agg(F.sort_array(F.collect_list(F.struct("pub_year", "books"))).alias("years")))
    used = (book_pairs(books, "lang", "book_id", "pub_year")
            .join(broadcast_if_small(top), ["lang", "w1", "w2"], "left_semi")
            .select("lang", "w1", "w2", "book_id", "pub_year").distinct()
            .groupBy("lang", "w1", "w2", "pub_year").agg(F.count("*").alias("having"))
            .groupBy("lang", "w1", "w2")
            .agg(F.map_from_entries(F.collect_list(F.struct("pub_year", "having"))).alias("having")))
    histories = (used.join(years, "lang").select(
        "lang", "w1", "w2", F.col("years.pub_year").alias("years"), F.col("years.books").alias("books"),
        F.transform("years.pub_year", lambda y: F.coalesce(F.try_element_at("having", y), F.lit(0))).alias("having")))

    types = {"lang": pa.string(), "w1": pa.string(), "w2": pa.string(), "period": pa.int32(), "first_year": pa.int32(),
             "last_year": pa.int32(), "books": pa.int64(), "books_with_pair": pa.int64(), "share": pa.float64()}

    def periods(batches):
        for batch in batches:
            rows = []
            for _, same in groupby(batch.to_pylist(), lambda row: row["lang"]):
                same = list(same)
                for at in range(0, len(same), 256):
                    part = same[at:at + 256]
                    total, held = np.array(part[0]["books"]), np.array([row["having"] for row in part])
                    for row, of_year, begins in zip(part, held, best_periods(total, held, np.log(total.sum()))):
                        for i, (a, b) in enumerate(zip(begins, [*begins[1:], len(total)]), 1):
                            n, having = int(total[a:b].sum()), int(of_year[a:b].sum())
                            rows.append((row["lang"], row["w1"], row["w2"], i, row["years"][a], row["years"][b - 1],
                                         n, having, having / n))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind)
                                              for i, kind in enumerate(types.values())], names=list(types))

    return histories.mapInArrow(periods, "lang string, w1 string, w2 string, period int, first_year int, "
                                         "last_year int, books bigint, books_with_pair bigint, share double")


def next_word_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """How likely each word follows another, smoothed so that pairs never seen get a
    probability too: the first word's backoff times the second one's continuation."""
    rows = tables.read_twograms(spark, base).withColumn("arity", F.lit(2))
    counts = quality.clean_counts(quality.with_reason(rows).where(F.col("reason").isNull()))
    words = F.split("gram", " ")
    pairs = (counts.groupBy("lang", "gram").agg(F.sum("occurrences").alias("c12")).where("c12 > 0")
             .select("lang", words[0].alias("w1"), words[1].alias("w2"), "c12"))
    return kneser_ney(_saved(pairs, "next-words"))
