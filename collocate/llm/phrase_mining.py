"""Mine fixed phrases from depth-truncated suffix trees, built in independent groups.

The counts of all phrases of up to five words are the node totals of a suffix tree
that is cut off at that depth.  Such a tree is too large for one machine, and most of
its branches are rare.  Vertical partitioning solves both: scans of the texts count
the shortest prefixes first, and only frequent ones are extended.  What follows a
frequent prefix is a suffix of the tree.  Neighbouring prefixes are put into groups
that fit the memory budget, and each group's subtree is built by itself, from its
sorted suffixes.  A node's count is the total of the leaves below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.llm.arrays import (SYMBOLS, byte_class, find_words, mix, powers, range_hashes, running_sums,
                                  text_bytes)
from collocate.llm.repeats import in_filter, key_filter
from collocate.llm.text import read_table, record_batch, slices
from collocate.session import new_work_dir

#: Words of the longest phrases, the least count of a phrase, and the phrases reported per language.
DEPTH, LEAST, TOP = 5, 100, 2_000
#: A phrase that a longer one covers in this percentage of its places is left out.
COVERED = 100
#: Suffixes whose subtrees are built together.
GROUP_SUFFIXES = 500_000
#: Texts without a language.
UNKNOWN = "und"
#: Phrases do not span these marks and line breaks; blanks separate words.
MARKS = byte_class([(10, 13), *((ord(c), ord(c)) for c in ".,;:!?")])
WORD_BYTES = ~(MARKS | byte_class([(9, 9), (32, 32)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 2 << 20


class Words:
    """The words of a slice of texts, with hashes of all runs of words."""

    def __init__(self, part: pa.RecordBatch):
        data, texts = text_bytes(part["text"])
        data = LOWER[data]
        starts, ends, before = find_words(data, texts, WORD_BYTES)
        self.text = np.repeat(np.arange(len(texts) - 1), np.diff(before))
        marks = np.append(0, np.cumsum(MARKS[data]))
        piece = marks[starts] + self.text  # words of a piece have the same number, others not
        last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else piece
        self.left = last[np.searchsorted(last, np.arange(len(piece)))] - np.arange(len(piece)) + 1
        langs = part["lang"].dictionary_encode()
        self.langs, self.lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()[self.text]
        self.salt = mix(np.array([hash_of(name) for name in self.langs], np.uint64))[self.lang]
        self.sums = running_sums(range_hashes(running_sums(SYMBOLS[data]), starts, ends))
        self.inverse = powers(len(self.sums))[1]
        # The words again, with one space after each.
        self.size = ends - starts
        self.place = np.cumsum(self.size + 1) - self.size - 1
        spaced = np.full(int((self.size + 1).sum()), 32, np.uint8)
        spaced[np.arange(self.size.sum()) + np.repeat(np.arange(len(starts)), self.size)] = data[WORD_BYTES[data]]
        self.spaced = spaced.tobytes()

    def hashes(self, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """The hash of so many words from each place on, and their language."""
        return mix((self.sums[at + size] - self.sums[at]) * self.inverse[at] + self.salt[at])

    def phrases(self, at: np.ndarray, size: np.ndarray) -> list[bytes]:
        last = at + size - 1
        return [self.spaced[a:b] for a, b in zip(self.place[at].tolist(),
                                                 (self.place[last] + self.size[last]).tolist())]


def hash_of(name: str) -> int:
    data = np.frombuffer(name.encode(), np.uint8)
    return int(range_hashes(running_sums(SYMBOLS[data]), np.zeros(1, np.int64), np.array([len(data)]))[0])


def _by_language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _frequent_prefixes(texts: DataFrame, size: int, shorter, least: int) -> tuple[np.ndarray, int]:
    """A filter that has all frequent prefixes of ``size`` words, and their total count.
    Only prefixes whose words are all in the filter ``shorter`` are counted."""
    def count(batches):
        for part in slices(batches, SLICE_BYTES):
            words = Words(part)
            at = np.flatnonzero(words.left >= size)
            for i in range(size if shorter else 0):
                at = at[in_filter(shorter.value, words.hashes(at + i, 1))]
            keys, n = np.unique(words.hashes(at, size), return_counts=True)
            yield record_batch({"key": keys.view(np.int64), "n": n}, {"key": pa.int64(), "n": pa.int64()})

    path = new_work_dir(texts.sparkSession, f"frequent-{size}")
    (texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
     .where(F.col("n") >= least).write.parquet(path))
    keys = texts.sparkSession.read.schema("key long, n long").parquet(path)
    return key_filter(keys), keys.agg(F.sum("n")).first()[0] or 0


def phrase_counts(docs: DataFrame, least: int = LEAST, depth: int = DEPTH) -> DataFrame:
    """lang, phrase and n, the number of its places, of all phrases of up to ``depth``
    words that occur ``least`` times in their language.  The empty phrase has the
    number of all words."""
    texts, context = _by_language(docs), docs.sparkSession.sparkContext
    words = context.broadcast(_frequent_prefixes(texts, 1, None, least)[0])  # filters have a fixed size
    pairs, total = _frequent_prefixes(texts, 2, words, least)
    pairs = context.broadcast(pairs)

    def suffixes(batches):
        for part in slices(batches, SLICE_BYTES):
            found = Words(part)
            every = np.arange(len(found.left))
            size = in_filter(words.value, found.hashes(every, 1)).astype(np.int64)
            going = every[(size > 0) & (found.left > 1)]
            for length in range(2, depth + 1):  # a suffix goes on while its pairs are frequent
                going = going[found.left[going] >= length]
                going = going[in_filter(pairs.value, found.hashes(going + length - 2, 2))]
                size[going] = length
            kept = np.flatnonzero(size)
            _, first, n = np.unique(found.hashes(kept, size[kept]), return_index=True, return_counts=True)
            kept = kept[first]
            rare = np.bincount(found.lang[size == 0], minlength=len(found.langs))
            yield record_batch(
                {"lang": [*map(found.langs.__getitem__, found.lang[kept].tolist()), *found.langs],
                 "phrase": pa.array([*found.phrases(kept, size[kept]), *[b""] * len(rare)],
                                    pa.binary()).cast(pa.string()),
                 "n": np.append(n, rare)}, {"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()})

    def subtree(batches):
        """Sorted suffixes in, nodes out.  The path to the latest suffix is open: its
        nodes still gather leaves.  The first and the last path of a group may go on in
        the groups beside it, so their nodes are sent with whatever count they have."""
        path, counts, edge, out = [], [0], [True], []  # path: language, then words

        def close(length: int, at_end: bool = False) -> None:
            while len(path) > length:
                n, on_edge = counts.pop(), edge.pop()
                counts[-1] += n if len(path) > 1 else 0
                if n >= least or on_edge or at_end or len(path) == 1:
                    out.append((path[0], " ".join(path[1:]), n))
                path.pop()

        def sent():
            batch = record_batch({name: [row[i] for row in out] for i, name in enumerate(("lang", "phrase", "n"))},
                                 {"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()})
            out.clear()
            return batch

        first = True
        for batch in batches:
            for lang, words, n in zip(*(batch[c].to_pylist() for c in ("lang", "words", "n"))):
                now, same = [lang, *words], 0
                while same < min(len(path), len(now)) and path[same] == now[same]:
                    same += 1
                close(same)
                for word in now[same:]:
                    path.append(word)
                    counts.append(0)
                    edge.append(first)
                counts[-1] += n
                first = False
            yield sent()
        close(0, at_end=True)
        yield sent()

    groups = max(1, -(-total // GROUP_SUFFIXES))
    tree = (texts.mapInArrow(suffixes, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .select("lang", F.when(F.col("phrase") == "", F.array().cast("array<string>"))
                    .otherwise(F.split("phrase", " ")).alias("words"), "n")
            .repartitionByRange(groups, "lang", "words").sortWithinPartitions("lang", "words")
            .mapInArrow(subtree, "lang string, phrase string, n long"))
    return (tree.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def fixed_phrases(docs: DataFrame, least: int = LEAST, depth: int = DEPTH, top: int = TOP,
                  covered: int = COVERED) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Words are what blanks separate, and phrases do not span ``.,;:!?`` or line breaks;
    letters A-Z match in either case.  A phrase of 2 to ``depth`` words that occurs
    ``least`` times is cut in two at each place; with a, l and r the counts of the
    phrase and of both parts, and n all words of the language, its score is the lowest
    floor(1000 * a * n / (l * r)), by the first of equal cuts.  Phrases go that lie in a
    longer one in ``covered`` percent of their places.  The ``top`` best of each language stay:
    lang, rank, phrase, a, l, r, n and score, ordered by score and a (descending) and the
    phrase.  Texts without a language count as ``und``; NULL and empty texts have no
    words, repeated rows count each time, and columns other than lang and text are not read.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "phrase-counts")
    phrase_counts(docs, least, depth).write.parquet(path)
    counts = spark.read.schema("lang string, phrase string, n long").parquet(path)
    words = F.split("phrase", " ")
    phrases = (counts.where(F.instr("phrase", " ") > 0)
               .select("lang", "phrase", F.col("n").alias("a"), words.alias("words")))

    def joined(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    # A phrase that is covered by a longer one is so by one with a single word more.
    size = F.size("words")
    longer = (phrases.where(size > 2)
              .select("lang", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"),
                      F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))))
    cuts = (kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"),
                    joined(F.col("k") + 1, size - F.col("k")).alias("right")))
    whole = counts.where("phrase = ''").select("lang", "n")

    def part(side, name):
        return counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))

    score = F.expr("(1000 * (cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)))) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .join(whole, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of every part of a language first, so that no task has to rank a whole one.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    best = (scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= top))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The fixed phrases of every language of the documents."""
    return fixed_phrases(read_table(spark, base, "documents"))
