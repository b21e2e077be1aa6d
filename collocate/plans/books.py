"""Collocations of dated books: their top lists, shared borrowings and concordances.

Books without a language, year or text do not count.  Words and pairs are counted
as in other documents (see ``collocate.sources.documents``), by the decade in which
a book was published, and stop words of both stop-word tables go after pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.text import decade_of
from collocate.operators.sizing import broadcast_if_small
from collocate.plans.collocations import top_collocations
from collocate.plans.pipeline import CollocationPipeline
from collocate.sources import tables
from collocate.sources.documents import SEGMENT_BREAK, decade_counts_from_documents, segment_tokens
from collocate.sources.stopwords import clean_stop_list

#: Words shown before and after a place in a concordance.
CONTEXT = 5


def dated_books(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_books(spark, base).dropna(subset=["lang", "pub_year", "text"])


def top_of_books(spark: SparkSession, base: str) -> DataFrame:
    """The 100 best pairs of every language and decade of the books, saved."""
    stop = clean_stop_list(tables.read_all_stop_words(spark, base))
    words, pairs = decade_counts_from_documents(dated_books(spark, base), stop,
                                                year=F.col("pub_year"))
    return top_collocations(CollocationPipeline(None, None, stop, unigram_counts=words,
                                                bigram_counts=pairs))


def collocation_cross_language_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Shared borrowings: pairs spelled alike that are top collocations of two
    languages in the same decade, with their rank and score in both."""
    top = top_of_books(spark, base).select("decade", "w1", "w2", "lang", "rank", "llr")

    def side(name: str) -> DataFrame:
        return top.withColumnsRenamed({c: f"{c}_{name}" for c in ("lang", "rank", "llr")})

    return (side("a").join(side("b"), ["decade", "w1", "w2"]).where("lang_a < lang_b")
            .select("decade", "w1", "w2", "lang_a", "lang_b", "rank_a", "rank_b", "llr_a", "llr_b"))


def word_places(books: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Every place of a book where a word has a next one in the same segment.

    ``books`` has book_id, lang, pub_year and text.  ``pos`` is the word's place among
    all words of the book, from 1; up to ``context`` words of the segment before
    and after the two are joined by spaces.  No book leaves its task.
    """
    def places(segment):
        words = segment_tokens(segment)

        def place(word, i):
            return F.struct(
                word.alias("w1"), F.get(words, i + 1).alias("w2"),
                F.array_join(F.slice(words, F.greatest(i - context + 1, F.lit(1)),
                                     F.least(i, F.lit(context))), " ").alias("left_context"),
                F.array_join(F.slice(words, i + 3, F.lit(context)), " ").alias("right_context"))
        return F.transform(words, place)

    words = F.flatten(F.transform(F.split("text", SEGMENT_BREAK), places))
    return (books.select("book_id", "lang", decade_of("pub_year").alias("decade"),
                         F.posexplode(words).alias("pos", "place"))
            .select("book_id", (F.col("pos") + 1).alias("pos"), "lang", "decade", "place.*")
            .where(F.col("w2").isNotNull()))


def collocation_concordance(spark: SparkSession, base: str) -> DataFrame:
    """Every place where a top collocation of a decade occurs in that decade's
    books, with up to five words before and after it."""
    top = top_of_books(spark, base).select("lang", "decade", "rank", "w1", "w2")
    return (word_places(dated_books(spark, base))
            .join(broadcast_if_small(top), ["lang", "decade", "w1", "w2"])
            .select("book_id", "pos", "lang", "decade", "rank", "w1", "w2",
                    "left_context", "right_context"))
