"""Find the places where long strings can repeat, without comparing documents.

A *window* is a string of fixed length; a text has one at nearly every place.
Among the shorter strings inside a window, the one with the lowest hash is the
window's *anchor*.  Equal windows have equal anchors at the same place, so only
windows around an anchor that occurs more than once can repeat.  Neighbouring
windows mostly share their anchor: such a run of windows is a *segment*.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.llm.arrays import (SYMBOLS, find_words, mix, powers, range_hashes, running_sums,
                                  text_bytes)
from collocate.llm.text import id_and_text, record_batch, slices
from collocate.session import new_work_dir

INDEX_BITS = 28  # symbols that are looked at together: up to 2**28


@dataclass
class Segments:
    """Runs of windows with a common anchor, each as an entry of every array."""

    start: np.ndarray    # the first symbol
    windows: np.ndarray  # consecutive windows; the first one begins at ``start``
    anchor: np.ndarray   # the place of the anchor
    key: np.ndarray      # the anchor's hash
    content: np.ndarray  # the hash of all symbols of the segment

    def __getitem__(self, which: np.ndarray) -> Segments:
        return Segments(*(getattr(self, f)[which] for f in self.__dataclass_fields__))


def find_segments(symbols: np.ndarray, texts: np.ndarray, window: int, anchor: int) -> Segments:
    """Cut texts, one after another in ``symbols``, into segments.

    ``texts`` has the start of each text and the end of the last.  Every window
    of ``window`` symbols within a text belongs to exactly one segment.
    """
    n, width = len(symbols), window - anchor + 1
    if n < window:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none.view(np.uint64), none.view(np.uint64))
    sums = running_sums(symbols)
    grams = mix((sums[anchor:] - sums[:-anchor]) * powers(len(sums))[1, :len(sums) - anchor])
    index = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64((1 << INDEX_BITS) - 1)
    least = (grams & ~low) | index  # among equals, the first counts
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < width:
        least = np.minimum(least[:len(least) - (width - step)], least[width - step:])
    least = (least & low).astype(np.int64)

    whole = np.ones(len(least) + 1, bool)  # windows that lie within one text
    cuts = texts[(texts > 0) & (texts < n)]
    if len(cuts):
        crossing = np.zeros(len(least) + 1, np.int64)
        np.add.at(crossing, np.maximum(cuts - window + 1, 0).clip(max=len(least)), 1)
        np.add.at(crossing, cuts.clip(max=len(least)), -1)
        whole = np.cumsum(crossing) == 0
    whole[-1] = False
    begins = whole[:-1].copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~whole[:-2]
    start = np.flatnonzero(begins)
    stops = np.flatnonzero(~whole)
    end = np.minimum(np.append(start[1:], len(least)), stops[np.searchsorted(stops, start)])
    place = least[start]
    return Segments(start, end - start, place, grams[place],
                    range_hashes(sums, start, end - 1 + window))


#: Bits of the filter that says which anchors occur more than once: 32 MB, whatever the
#: corpus.  A corpus that fills it only has more segments compared than necessary.
FILTER_BITS = 28
#: An anchor is hot from this many occurrences on, or from this part of all of them, so
#: that at most 100,000 can be hot.
HOT_ROWS, HOT_SHARE = 4_000, 1e-5
#: Windows that segments around hot anchors are cut into.
PIECE = 8
SLICE_BYTES = 1 << 20
#: Bytes of segments that are compared at once.
SHARD_BYTES = 4 << 20


@dataclass
class Unit:
    """What texts are made of: their bytes, or words of the given bytes."""

    window: int
    anchor: int
    word_bytes: np.ndarray | None = None

    def split(self, column: pa.Array):
        """The bytes, a number for each symbol, the place of each text's first
        symbol, and where symbols start and end in the bytes."""
        data, texts = text_bytes(column)
        if self.word_bytes is None:
            place = np.arange(len(data) + 1)
            return data, SYMBOLS[data], texts, place[:-1], place[1:]
        starts, ends, before = find_words(data, texts, self.word_bytes)
        return data, range_hashes(running_sums(SYMBOLS[data]), starts, ends), before, starts, ends

    def symbols(self, text: bytes) -> int:
        """The number of symbols in a stretch of text."""
        return len(text) if self.word_bytes is None else len(
            find_words(np.frombuffer(text, np.uint8), np.zeros(1, np.int64), self.word_bytes)[0])


def _cut(found: Segments, symbols: np.ndarray, window: int) -> Segments:
    """Cut segments into pieces of at most PIECE windows, at fixed distances from the
    anchor.  A piece's key is the hash of what all its possible windows share, so
    that texts which differ close to a frequent passage get different keys."""
    last = (found.anchor - found.start) // PIECE
    first = (found.anchor - found.start - found.windows + 1) // PIECE
    n = last - first + 1
    of = np.repeat(np.arange(len(n)), n)
    near = found.anchor[of] - PIECE * (first[of] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    start = np.maximum(found.start[of], near - PIECE + 1)
    end = np.minimum(found.start[of] + found.windows[of], near + 1)
    sums = running_sums(symbols)
    return Segments(start, end - start, near, range_hashes(sums, near, near - PIECE + 1 + window),
                    range_hashes(sums, start, end - 1 + window))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each slot of the filter that has one of the keys."""
    slot = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (keys.select(F.shiftright(slot, 6).alias("word"),
                         slot.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)  # as many rows as the filter has words, at most
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may have each key; it has all that were put in."""
    slot = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)) > 0


def _repeated_anchors(docs: DataFrame, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """A bit for each slot of the filter that a repeated anchor has, and the sorted
    keys of hot anchors with many different surroundings."""

    def count(batches):
        for part in slices(batches, SLICE_BYTES):
            _, symbols, texts, _, _ = unit.split(part["text"])
            found = find_segments(symbols, texts, unit.window, unit.anchor)
            keys, place, n = np.unique(found.key, return_inverse=True, return_counts=True)
            around = np.zeros(len(keys), np.uint64)
            np.bitwise_or.at(around, place, np.uint64(1) << (found.content & np.uint64(63)))
            yield record_batch({"key": keys.view(np.int64), "n": n, "around": around.view(np.int64)},
                               {"key": pa.int64(), "n": pa.int64(), "around": pa.int64()})

    path = new_work_dir(docs.sparkSession, "repeated-anchors")
    (docs.mapInArrow(count, "key long, n long, around long").groupBy("key")
     .agg(F.sum("n").alias("n"), F.bit_or("around").alias("around")).where("n > 1")
     .write.parquet(path))
    keys = docs.sparkSession.read.parquet(path)
    total = keys.agg(F.sum("n")).first()[0] or 0
    hot = (keys.where((F.col("n") >= max(HOT_ROWS, int(total * HOT_SHARE)))
                      & (F.bit_count("around") >= 48)).select("key").toArrow())
    return key_filter(keys), np.sort(hot["key"].to_numpy().view(np.uint64))


def repeated_spans(docs: DataFrame, unit: Unit, compare) -> DataFrame:
    """Where texts are covered by windows that also start elsewhere.

    ``docs`` has _row and text.  ``compare`` gets lists of segments with related
    keys (their bytes, and whether each occurs more than once) and returns, for
    each, the pairs (first symbol, end) that repeated windows cover.  Returns
    _row and spans, unordered and overlapping, for rows that have any.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(_repeated_anchors(docs, unit))

    def segments(batches):
        repeated, hot = shared.value
        seen: dict[int, int] = {}
        for part in slices(batches, SLICE_BYTES):
            data, symbols, texts, starts, ends = unit.split(part["text"])
            found = find_segments(symbols, texts, unit.window, unit.anchor)
            found = found[in_filter(repeated, found.key)]
            is_hot = np.isin(found.key, hot)
            groups = [found[~is_hot]]
            if is_hot.any():
                groups.append(_cut(found[is_hot], symbols, unit.window))
            for s in groups:
                # A task sends the bytes of a segment once, and one more row to tell that it repeats.
                copies = []
                for content in s.content.tolist():
                    copies.append(n := seen.get(content, 0))
                    if n < 2:
                        seen[content] = n + 1
                text = np.searchsorted(texts, s.start, side="right") - 1
                a, b = starts[s.start], ends[s.start + s.windows + unit.window - 2]
                yield record_batch(
                    {"_row": part["_row"].take(pa.array(text)), "start": s.start - texts[text],
                     "key": s.key.view(np.int64), "content": s.content.view(np.int64),
                     "copies": copies,
                     "bytes": [data[i:j].tobytes() if not n else None
                               for i, j, n in zip(a.tolist(), b.tolist(), copies)]},
                    {"_row": pa.int64(), "start": pa.int64(), "key": pa.int64(),
                     "content": pa.int64(), "copies": pa.int32(), "bytes": pa.binary()})

    path = new_work_dir(spark, "segments")
    (docs.mapInArrow(segments, "_row long, start long, key long, content long, copies int, bytes binary")
     .write.option("compression", "zstd").parquet(path))
    places = spark.read.parquet(path)

    def shards(batches):
        size, pending = 0, []  # (key, content, bytes, repeated)
        for batch in batches:
            for key, content, text in zip(*(batch[c].to_pylist() for c in ("key", "content", "bytes"))):
                if pending and pending[-1][:2] == [key, content]:
                    pending[-1][2] = pending[-1][2] or text
                    pending[-1][3] = True
                    continue
                if size >= SHARD_BYTES and pending[-1][0] != key:
                    yield compared(pending)
                    size, pending = 0, []
                pending.append([key, content, text, False])
                size += len(text or b"")
        if pending:
            yield compared(pending)

    def compared(pending):
        # Segments of a key that has no other one repeat as a whole or not at all.
        several = Counter(p[0] for p in pending)
        alone = [p for p in pending if several[p[0]] == 1]
        pending = [p for p in pending if several[p[0]] > 1]
        rows = [(p[0], p[1], [(0, unit.symbols(p[2]))]) for p in alone if p[3]]
        if pending:
            spans = compare([p[2] for p in pending], [p[3] for p in pending])
            rows += [(p[0], p[1], s) for p, s in zip(pending, spans) if len(s)]
        return record_batch({"key": [r[0] for r in rows], "content": [r[1] for r in rows],
                             "spans": [[{"a": a, "b": b} for a, b in r[2]] for r in rows]},
                            {"key": pa.int64(), "content": pa.int64(), "spans": SPANS})

    spans = (places.where("copies < 2").select("key", "content", "bytes")
             .repartition("key").sortWithinPartitions("key", "content")
             .mapInArrow(shards, "key long, content long, spans array<struct<a: long, b: long>>"))
    return (places.select("_row", "start", "key", "content").join(spans, ["key", "content"])
            .select("_row", F.transform("spans", lambda s: F.struct(
                (s["a"] + F.col("start")).alias("a"), (s["b"] + F.col("start")).alias("b")))
                .alias("spans"))
            .groupBy("_row").agg(F.flatten(F.collect_list("spans")).alias("spans")))


SPANS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def numbered(docs: DataFrame) -> DataFrame:
    """doc_id, text and a number for each row; reading the same table gives the same numbers."""
    return id_and_text(docs).withColumn("_row", F.monotonically_increasing_id())


def covered(spans: pa.Array, place: int, n: int) -> tuple[np.ndarray, int]:
    """Which of ``n`` symbols the spans of a row cover, and the number of maximal runs."""
    row = spans[place].values
    steps = np.zeros(n + 1, np.int64)
    if row is not None and len(row):
        np.add.at(steps, row.field("a").to_numpy(), 1)
        np.add.at(steps, row.field("b").to_numpy(), -1)
    inside = np.cumsum(steps[:-1]) > 0
    return inside, int(np.count_nonzero(inside[1:] & ~inside[:-1]) + inside[:1].sum())


def runs_of(hit: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The stretches of symbols that the marked windows cover, one per run of windows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [(a, b - 1 + window) for a, b in edges.reshape(-1, 2).tolist()]
