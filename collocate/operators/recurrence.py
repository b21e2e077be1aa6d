"""Find every wording that recurs in different books, whatever its length.

Two books that share a phrase share all of its runs of three words.  Runs that stand
in a single book are therefore left out first, by their hashes.  What begins with one
of the others is a suffix: the words from there on, as long as the runs recur.  All
suffixes with the same first three words meet in one task in alphabetical order.
Neighbours then show by their common beginnings where phrases end, so each is
found without comparing any two books.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.session import new_work_dir
from collocate.sources.documents import SEGMENT_BREAK, segment_tokens

#: Words of the shortest phrases.
LEAST_WORDS = 3

PHRASE_SCHEMA = ("lang string, phrase string, length int, occurrences bigint, books bigint, "
                 "first_year int, last_year int")
_PHRASE_TYPES = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
_SUFFIX_TYPES = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.string())]


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)],
                                      names=names)


@dataclass
class _Phrase:
    """A phrase of ``length`` words and what is known of its places so far.

    ``before`` holds the word that stands before all of them, or nothing if there is
    none or they differ."""

    length: int
    before: str | None
    occurrences: int = 0
    books: set[int] = field(default_factory=set)
    years: tuple[int, int] | None = None

    def add(self, other: _Phrase) -> None:
        if other.before != self.before:
            self.before = None
        self.occurrences += other.occurrences
        if len(other.books) > len(self.books):
            self.books, other.books = other.books, self.books
        self.books |= other.books
        if other.years:
            low, high = self.years or other.years
            self.years = min(low, other.years[0]), max(high, other.years[1])


def phrases_of_sorted(suffixes):
    """Phrases of at least two books from (lang, book_id, pub_year, before, words) in order.

    A phrase is left out if all its places go on with the same word or follow the same
    word: the longer phrase has as many.  The first cannot be where suffixes part or end.
    """
    path: list[_Phrase] = []  # each is the beginning of the next one
    lang, words = None, []

    def closed(length: int):
        while path and path[-1].length > length:
            done = path.pop()
            if done.length >= LEAST_WORDS and len(done.books) > 1 and done.before is None:
                yield (lang, " ".join(words[:done.length]), done.length, done.occurrences, len(done.books),
                       *(done.years or (None, None)))
            if path and path[-1].length >= length:
                path[-1].add(done)
            elif length:
                done.length = length
                path.append(done)

    for now, book_id, year, before, new in suffixes:
        shared = 0
        if now == lang:
            while shared < min(len(words), len(new)) and words[shared] == new[shared]:
                shared += 1
        yield from closed(shared)
        lang, words = now, new
        place = _Phrase(len(new), before, 1, {book_id}, None if year is None else (year, year))
        if path and path[-1].length == len(new):
            path[-1].add(place)
        else:
            path.append(place)
    yield from closed(0)


def recurring_phrases(books: DataFrame) -> DataFrame:
    """Phrases of three or more words that at least two books of a language hold.

    ``books`` has book_id, lang, pub_year and text.  A phrase lies within a segment of
    text.  One that a longer phrase covers in all its places is left out.
    """
    spark, path = books.sparkSession, new_work_dir(books.sparkSession, "segments")
    (books.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
     .select("lang", "book_id", "pub_year", F.posexplode(F.split("text", SEGMENT_BREAK)).alias("segment", "text"))
     .select("lang", "book_id", "pub_year", "segment", segment_tokens(F.col("text")).alias("words"))
     .where(F.size("words") >= LEAST_WORDS).write.parquet(path))
    segments = spark.read.parquet(path)
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - LEAST_WORDS + 1),
                       lambda i: F.xxhash64("lang", F.slice("words", i, LEAST_WORDS)))
    places = segments.select("book_id", "segment", F.posexplode(runs).alias("place", "run"))
    shared = (places.groupBy("run").agg(F.min("book_id").alias("one"), F.max("book_id").alias("other"))
              .where("one < other").select("run"))
    hits = (places.join(shared, "run").groupBy("book_id", "segment")
            .agg(F.sort_array(F.collect_list("place")).alias("places")))

    def suffixes(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words, end, later = row["words"], 0, None
                for place in reversed(row["places"]):
                    if place + 1 != later:
                        end = place + LEAST_WORDS
                    later = place
                    rows.append((row["lang"], row["book_id"], row["pub_year"], words[place - 1] if place else None,
                                 words[place:end]))
                if len(rows) > 10_000:
                    yield _batch(rows, _SUFFIX_TYPES, ["lang", "book_id", "pub_year", "before", "words"])
                    rows = []
            yield _batch(rows, _SUFFIX_TYPES, ["lang", "book_id", "pub_year", "before", "words"])

    def phrases(batches):
        names = [column.split()[0] for column in PHRASE_SCHEMA.split(", ")]
        rows = []
        ordered = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for phrase in phrases_of_sorted(ordered):
            rows.append(phrase)
            if len(rows) == 10_000:
                yield _batch(rows, _PHRASE_TYPES, names)
                rows = []
        yield _batch(rows, _PHRASE_TYPES, names)

    return (segments.join(hits, ["book_id", "segment"])
            .mapInArrow(suffixes, "lang string, book_id bigint, pub_year int, before string, words array<string>")
            .repartition("lang", F.slice("words", 1, LEAST_WORDS)).sortWithinPartitions("lang", "words")
            .mapInArrow(phrases, PHRASE_SCHEMA))
