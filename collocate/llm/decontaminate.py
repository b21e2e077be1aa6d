"""Find benchmark passages in training documents with suffix arrays.

Each task takes its documents in shards of a few megabytes.  A shard's words
become numbers: the places of words in the benchmark's vocabulary, or zero.  Its
suffix array holds, in sorted order, the suffixes that can start a match at all,
which are those with enough vocabulary words in a row.  Every suffix of every
benchmark item is looked up by binary search, which gives all places where its
window occurs verbatim; matches that continue each other are joined into the
longest ones.  Documents never leave their task.

The benchmark travels to the tasks in blocks of bounded size; a benchmark of
several blocks takes one pass over the documents for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.arrays import (SYMBOLS, byte_class, find_words, range_hashes, running_sums,
                                  text_bytes)
from collocate.llm.text import id_and_text, read_table, record_batch, slices

#: Words are runs of digits, lower-case letters and non-ASCII characters.
WORD_BYTES = byte_class([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])
#: Consecutive words that make a match; an item with fewer words is matched whole.
WINDOW = 10
#: Text of the benchmark that is sent to the tasks at once.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and the number of words before each text."""
    data, texts = text_bytes(column)
    data = LOWER[data]
    starts, ends, before = find_words(data, texts, WORD_BYTES)
    return range_hashes(running_sums(SYMBOLS[data]), starts, ends), before


@dataclass
class TestSuffixes:
    """The suffixes of a block of benchmark items, cut to the window."""

    vocabulary: np.ndarray  # sorted hashes of the words
    ids: list[str]          # item ids
    item: np.ndarray        # for each suffix, its item's place in ids
    offset: np.ndarray      # the word at which it starts
    size: np.ndarray        # words to match: the window, or a short item's length
    words: np.ndarray       # the numbers of those words, padded with zeros

    @classmethod
    def of(cls, rows, window: int) -> TestSuffixes:
        hashes, before = word_numbers(pa.array([r["text"] or "" for r in rows], pa.string()))
        vocabulary = np.unique(hashes)
        numbers = np.append(np.searchsorted(vocabulary, hashes) + 1, np.zeros(window, np.int64))
        counts = np.diff(before)
        sizes = np.minimum(counts, window)
        n = np.where(counts > 0, counts - sizes + 1, 0)
        item = np.repeat(np.arange(len(rows)), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        words = numbers[(before[item] + offset)[:, None] + np.arange(window)]
        words = np.where(np.arange(window) < sizes[item][:, None], words, 0)
        return cls(vocabulary, [str(r["item_id"]) for r in rows], item, offset, sizes[item], words)


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * words.shape[1]}").ravel()


def find_matches(column: pa.Array, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """The longest verbatim matches in a shard, as rows (place of the text, first
    word in it, words, place of the item, first word in the item), and the
    number of words of each text."""
    hashes, before = word_numbers(column)
    n_words, none = np.diff(before), np.zeros((0, 5), np.int64)
    if not len(tests.item) or not len(hashes):
        return none, n_words
    window = tests.words.shape[1]
    place = np.searchsorted(tests.vocabulary, hashes).clip(max=len(tests.vocabulary) - 1)
    numbers = np.where(tests.vocabulary[place] == hashes, place + 1, 0)
    # Vocabulary words in a row from each word on, within its text.
    stops = np.unique(np.concatenate([np.flatnonzero(numbers == 0), before[1:]]))
    at = np.arange(len(numbers))
    row = np.minimum(stops[np.searchsorted(stops, at)] - at, window)
    suffixes = np.flatnonzero(row >= tests.size.min())
    if not len(suffixes):
        return none, n_words
    padded = np.append(numbers, np.zeros(window, np.int64))
    words = padded[suffixes[:, None] + np.arange(window)]
    words[np.arange(window) >= row[suffixes][:, None]] = 0
    keys = _keys(words)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]

    # All suffixes that start with the words of a test suffix stand together.
    following = tests.words.copy()
    following[np.arange(len(following)), tests.size - 1] += 1
    low, high = np.searchsorted(keys, _keys(tests.words)), np.searchsorted(keys, _keys(following))
    n = high - low
    test = np.repeat(np.arange(len(n)), n)
    found = suffixes[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[test]]
    if not len(found):
        return none, n_words
    item, offset = tests.item[test], tests.offset[test]
    order = np.lexsort((found, found - offset, item))
    item, offset, found, size = item[order], offset[order], found[order], tests.size[test][order]
    text = np.searchsorted(before, found, side="right") - 1
    # Windows that continue each other, in the same item and text, are one match.
    first = np.ones(len(found), bool)
    first[1:] = ((item[1:] != item[:-1]) | (text[1:] != text[:-1])
                 | (found[1:] - offset[1:] != found[:-1] - offset[:-1])
                 | (found[1:] != found[:-1] + 1))
    start = np.flatnonzero(first)
    last = np.append(start[1:], len(found)) - 1
    return np.stack([text[start], found[start] - before[text[start]],
                     found[last] + size[last] - found[start], item[start], offset[start]],
                    axis=1), n_words


def _blocks(items: DataFrame, block_bytes: int):
    """The benchmark's rows in lists of about ``block_bytes`` of text."""
    rows, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        rows.append(row)
        size += len(row["text"] or "")
        if size >= block_bytes:
            yield rows
            rows, size = [], 0
    yield rows


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with the longest passages it shares verbatim with benchmark items.

    Returns a row per row of ``docs`` and block of the benchmark (one block, as a
    rule): doc_id, n_words, and matches, an array of (start, n_words, item_id,
    item_start) counted in words.  Letters A-Z match in either case; all that is
    not a word is ignored.  NULL and empty texts have no words and no matches,
    and items without words match nothing.  Equal items each have their matches.
    """
    found = None
    for rows in _blocks(items, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(TestSuffixes.of(rows, window))

        def run(batches, shared=shared):
            tests = shared.value
            for part in slices(batches, SHARD_BYTES):
                matches, n_words = find_matches(part["text"], tests)
                by_text: list[list] = [[] for _ in range(part.num_rows)]
                for text, start, n, item, offset in matches.tolist():
                    by_text[text].append({"start": start, "n_words": n,
                                          "item_id": tests.ids[item], "item_start": offset})
                yield record_batch({"doc_id": part["doc_id"], "n_words": n_words,
                                    "matches": by_text},
                                   {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": MATCHES})

        each = id_and_text(docs).mapInArrow(
            run, "doc_id long, n_words long, matches array<struct<start: long, n_words: long, "
                 "item_id: string, item_start: long>>")
        found = each if found is None else found.union(each)
    return found


MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64()),
                              ("item_id", pa.string()), ("item_start", pa.int64())]))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per doc_id: n_words, n_hit (words inside a match), n_items and the item_ids
    that match (sorted as strings), and contaminated (n_hit > 0).

    Rows that share a doc_id are counted as one document with the words of the
    longest and the matches of all.
    """
    merged = (benchmark_matches(docs, items, window, block_bytes)
              .groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                     F.flatten(F.collect_list("matches")).alias("matches")))
    # Words covered by matches in order of their start: those past the furthest end so far.
    covered = F.aggregate(
        F.array_sort("matches"), F.struct(F.lit(0).cast("long").alias("end"),
                                          F.lit(0).cast("long").alias("n")),
        lambda done, m: F.struct(
            F.greatest(done["end"], m["start"] + m["n_words"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0).cast("long"), m["start"] + m["n_words"]
                                    - F.greatest(done["end"], m["start"]))).alias("n")),
        lambda done: done["n"])
    return (merged.withColumn("n_hit", covered)
            .withColumn("item_ids", F.array_sort(F.array_distinct("matches.item_id")))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    "item_ids", (F.col("n_hit") > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, with all columns, that share no window with the benchmark."""
    for rows in _blocks(items, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(TestSuffixes.of(rows, window))

        def run(batches, shared=shared):
            for part in slices(batches, SHARD_BYTES):
                matches, n_words = find_matches(part["text"].fill_null(""), shared.value)
                clean = np.ones(len(n_words), bool)
                clean[matches[:, 0]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """What every document shares with the benchmark, with a digest of the item ids."""
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        "contaminated")
