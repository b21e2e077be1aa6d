"""Exact similarity join of documents by the Jaccard distance of their word shingles.

The distance is a metric, so pivots can divide a region into the neighbourhoods of
its pivots.  A document near a border is copied to every neighbourhood that may
hold a partner, which the triangle inequality tells; each part is joined in turn.

Documents without a common shingle are all equally far apart, and pivots cannot
tell them from each other.  The first regions are therefore made by signatures:
the shingles of a document are dealt into slightly more parts than two linked
documents can have differences, so that linked ones agree in some whole parts.
Documents that agree in a part get into one region.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.arrays import (SYMBOLS, byte_class, find_words, mix, powers, range_hashes,
                                  running_sums, text_bytes)
from collocate.llm.components import connected_components
from collocate.llm.repeats import in_filter, key_filter
from collocate.llm.text import id_and_text, read_table, record_batch, slices
from collocate.session import new_work_dir

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE, PERCENT = 4, 85
WORD_BYTES = byte_class([(0, 8), (14, 31), (33, 255)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Parts in which linked documents agree at least.  Many share a frequent shingle or two,
#: which can be all that a part has; few of those agree in several parts.
AGREEING = 4
#: Documents of a region that are joined at once; a larger region is joined by pairs of
#: such blocks.
REGION = 4_000
#: Documents that are compared without further pivots, and pivots of a region.
SMALL, PIVOTS = 24, 4
SLICE_BYTES = 1 << 20
#: Bits of the keys that the filter of repeated ones is made from, the keys that a task
#: gathers before it sends them, and those that are to be counted together.
KEY_BITS, SENT_KEYS, COUNTED_KEYS = 44, 2 << 20, 1 << 20
#: A key has a slot of the filter for each of these shifts.  A document has so many keys that
#: with a single slot, most documents would seem to share one.
SLOTS = (0, 8, 16)
PREFIX = np.uint64(0xFFFFFFFFFFFF0000)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted hashes of the distinct shingles of each text; a text with fewer
    words has all of them as its only one."""
    data, texts = text_bytes(column)
    data = LOWER[data]
    starts, ends, before = find_words(data, texts, WORD_BYTES)
    sums = running_sums(range_hashes(running_sums(SYMBOLS[data]), starts, ends))
    inverse = powers(len(sums))[1]
    # Six bytes of a hash tell the shingles of two documents apart and save room.
    hashes = PREFIX & mix((sums[size:] - sums[:-size]) * inverse[:max(len(sums) - size, 0)])
    short = PREFIX & mix((sums[before[1:]] - sums[before[:-1]]) * inverse[before[:-1]])
    return [np.unique(hashes[a:b - size + 1]) if b - a >= size else short[i:i + (b > a)]
            for i, (a, b) in enumerate(zip(before.tolist(), before[1:].tolist()))]


def packed(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def size_classes(percent: int, limit: int = 1 << 40) -> np.ndarray:
    """The least set size of each class; linked sets are in the same or adjacent classes."""
    bounds = [1]
    while bounds[-1] < limit:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 100 // percent + 1))
    return np.array(bounds)


def signatures(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked sets, if they differ, have AGREEING in common.

    A set is dealt into parts once with the sets of the class below and once with
    those of the class above.  Each difference spoils one part.  There are so many parts
    more than differences, and some for parts that are empty; should more be
    empty, those count as keys too.
    """
    level = int(np.searchsorted(bounds, len(shingles), side="right")) - 1
    keys = []
    for now in (level, level + 1):
        differences = 2 * (int(bounds[now + 1]) - 1) * (100 - percent) // (100 + percent)
        if not differences:
            continue  # only equal sets are linked
        spare = 1 + differences // 8
        parts = differences + AGREEING + spare
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        own = np.add.reduceat(mix(shingles), first)
        salt = np.uint64(now << 40)
        keys.append(mix(own + mix(part[first] + salt)))
        if parts - len(first) > spare:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
            keys.append(mix(mix(empty + salt)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


class Region:
    """Sets that are compared with each other, and the groups found so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.radius = percent, 1 - percent / 100
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        distinct, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)
        self.group = np.arange(len(sets))

    def compare(self, one: int, others: np.ndarray) -> np.ndarray:
        """The distances of a set to others; linked ones join its group."""
        own = self.items[self.starts[one]:self.starts[one] + self.sizes[one]]
        self.marked[own] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1]) + np.repeat(self.starts[others] - ends + sizes, sizes)
        shared = np.add.reduceat(self.marked[self.items[place]], ends - sizes, dtype=np.int64)
        self.marked[own] = False
        union = sizes + self.sizes[one] - shared
        linked = self.group[others[100 * shared >= self.percent * union]]
        if len(linked):
            joined = np.append(linked, self.group[one])
            self.group[np.isin(self.group, joined)] = joined.min()
        return 1 - shared / union

    def join(self) -> np.ndarray:
        """The smallest member of each set's group."""
        regions = [np.arange(len(self.sizes))]
        while regions:
            members = regions.pop()
            if len(np.unique(self.group[members])) < 2:
                continue
            pivots, distances = [members[0]], []
            for _ in range(PIVOTS if len(members) > SMALL else 1):
                distances.append(self.compare(pivots[-1], members))
                pivots.append(members[np.min(distances, axis=0).argmax()])
            far = np.array(distances)
            # A partner of a set lies at most twice the radius further from the pivot next to it.
            near = far <= far.min(0) + 2 * self.radius + 1e-9
            if len(members) > SMALL and near.sum(1).max() < 0.8 * len(members):
                regions += [members[part] for part in near if part.sum() > 1]
                continue
            for i, one in enumerate(members.tolist()):  # too close together for pivots
                later = np.arange(i + 1, len(members))
                later = later[(np.abs(far[:, i + 1:] - far[:, i:i + 1]) <= self.radius + 1e-9).all(0)
                              & (self.group[members[later]] != self.group[one])]
                if len(later):
                    self.compare(one, members[later])
        return self.group


def copy_key() -> Column:
    """A hash of doc_id and text: rows that agree in both are the same document."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def repeated_keys(texts: DataFrame, keys_of) -> DataFrame:
    """The keys (column key) that ``keys_of`` gives more than once for the batches of
    ``texts``.  Most occur once: they travel packed, by their first bits, four bytes each."""
    expected = texts.count() * 200
    first = min(max(expected // COUNTED_KEYS, 1 << KEY_BITS - 33).bit_length(), KEY_BITS - 12)
    low = np.uint64(KEY_BITS - first)

    def packed_keys(pending: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *pending]))
        group, start = np.unique(keys >> low, return_index=True)
        parts = np.split((keys & np.uint64((1 << int(low)) - 1)).astype("<u4" if low <= 32 else "<u8"), start[1:])
        return record_batch({"first": group.astype(np.int64), "rest": [p.tobytes() for p in parts[:len(group)]]},
                            {"first": pa.int64(), "rest": pa.binary()})

    def send(batches):
        pending, n = [], 0
        for keys in keys_of(batches):
            pending.append(keys)
            n += len(keys)
            if n > SENT_KEYS:
                yield packed_keys(pending)
                pending, n = [], 0
        yield packed_keys(pending)

    def count(batches):
        latest, pending = None, []

        def twice():
            keys = np.sort(np.frombuffer(b"".join(pending), "<u4" if low <= 32 else "<u8")).astype(np.uint64)
            keys = np.unique(keys[1:][keys[1:] == keys[:-1]]) | np.uint64(latest) << low
            return record_batch({"key": keys.astype(np.int64)}, {"key": pa.int64()})

        for batch in batches:
            for group, rest in zip(batch["first"].to_pylist(), batch["rest"].to_pylist()):
                if group != latest and pending:
                    yield twice()
                    pending = []
                latest = group
                pending.append(rest)
        if pending:
            yield twice()

    return (texts.mapInArrow(send, "first long, rest binary").repartition("first").sortWithinPartitions("first")
            .mapInArrow(count, "key long"))


def linked_rows(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """doc_id, copy (its ``copy_key``), n_shingles and group of every row of ``docs``.

    Rows that links lead to have the same group; it is NULL for texts without words.
    """
    spark, bounds = docs.sparkSession, size_classes(percent)

    def fingerprint(shingles: np.ndarray) -> int:
        return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True)
                       + np.uint64(len(shingles))).view(np.int64)[0])

    texts = id_and_text(docs)

    def short_key(keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(64 - KEY_BITS)  # enough for the filter

    def all_keys(batches):
        seen = set()  # equal sets have equal keys
        for part in slices(batches, SLICE_BYTES):
            for shingles in shingle_sets(part["text"], size):
                if len(shingles) and (own := fingerprint(shingles)) not in seen:
                    seen.add(own)
                    yield short_key(signatures(shingles, bounds, percent))

    slots = repeated_keys(texts, all_keys).select(
        F.explode(F.array(*[F.shiftright("key", shift) for shift in SLOTS])).alias("key"))
    repeated = spark.sparkContext.broadcast(key_filter(slots))

    def may_repeat(keys: np.ndarray) -> np.ndarray:
        return np.all([in_filter(repeated.value, short_key(keys) >> np.uint64(shift)) for shift in SLOTS], axis=0)

    def candidates(batches):
        seen = set()
        for part in slices(batches, SLICE_BYTES):
            sizes, sets, kept = [], [], []
            for shingles in shingle_sets(part["text"], size):
                sizes.append(len(shingles))
                sets.append(fingerprint(shingles) if len(shingles) else None)
                kept.append(None)
                if len(shingles) and sets[-1] not in seen:
                    seen.add(sets[-1])
                    keys = signatures(shingles, bounds, percent)
                    if may_repeat(keys).sum() >= AGREEING:
                        kept[-1] = packed(shingles)
            yield record_batch({"doc_id": part["doc_id"], "copy": part["copy"], "n_shingles": sizes,
                                "content": sets, "shingles": kept},
                               {"doc_id": pa.int64(), "copy": pa.int64(), "n_shingles": pa.int64(),
                                "content": pa.int64(), "shingles": pa.binary()})

    path = new_work_dir(spark, "shingle-sets")
    (texts.withColumn("copy", copy_key())
     .mapInArrow(candidates, "doc_id long, copy long, n_shingles long, content long, shingles binary")
     .write.parquet(path))
    rows = spark.read.parquet(path)

    def keyed(batches):
        for batch in batches:
            for content, shingles in zip(batch["content"].to_pylist(), batch["shingles"].to_pylist()):
                keys = signatures(unpacked(shingles), bounds, percent)
                keys = keys[may_repeat(keys)]
                yield record_batch({"key": keys.view(np.int64), "content": [content] * len(keys)},
                                   {"key": pa.int64(), "content": pa.int64()})

    def regions(batches):
        # Sets that agree in a part form a region, named by its smallest member.  They
        # arrive in order, so only the latest key and its first member are kept.
        latest = None
        for batch in batches:
            keys, contents = batch["key"].to_numpy(), batch["content"].to_numpy()
            if latest:
                keys, contents = np.append(latest[0], keys), np.append(latest[1], contents)
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            region = np.repeat(contents[first], np.diff(np.append(first, len(keys))))
            latest = keys[-1], region[-1]
            pairs = np.stack([region, contents], axis=1)[region != contents]
            pairs = np.unique(np.concatenate([pairs, pairs[:, [0, 0]]]), axis=0)
            yield record_batch({"region": pairs[:, 0], "content": pairs[:, 1]},
                               {"region": pa.int64(), "content": pa.int64()})

    sets = rows.where("shingles is not null").select("content", "shingles")
    members = (sets.mapInArrow(keyed, "key long, content long")
               .repartition("key").sortWithinPartitions("key", "content")
               .mapInArrow(regions, "region long, content long").distinct())
    members.write.parquet(f"{path}-regions")
    members = spark.read.parquet(f"{path}-regions")
    blocks = (members.groupBy("region").count()
              .select("region", F.ceil(F.col("count") / REGION).cast("int").alias("blocks")))
    cells = (members.join(blocks, "region")
             .withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("region", F.least("block", "other").alias("a"),
                     F.greatest("block", "other").alias("b"), "content"))
    def links(batches):
        cell, contents, found = None, [], []

        def joined():
            group = Region(found, percent).join()
            pairs = [(contents[i], contents[g]) for i, g in enumerate(group.tolist()) if g != i]
            return record_batch({"a": [p[0] for p in pairs], "b": [p[1] for p in pairs]},
                                {"a": pa.int64(), "b": pa.int64()})

        for batch in batches:
            for *now, content, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if now != cell:
                    if len(found) > 1:
                        yield joined()
                    cell, contents, found = now, [], []
                if not contents or contents[-1] != content:  # tasks may have sent the same set
                    contents.append(content)
                    found.append(unpacked(shingles))
        if len(found) > 1:
            yield joined()

    edges = (cells.join(sets, "content").select("region", "a", "b", "content", "shingles")
             .repartition("region", "a", "b").sortWithinPartitions("region", "a", "b", "content")
             .mapInArrow(links, "a long, b long"))
    groups = connected_components(edges)  # node, component
    return (rows.select("doc_id", "copy", "n_shingles", "content")
            .join(groups.withColumnRenamed("node", "content"), "content", "left")
            .select("doc_id", "copy", "n_shingles", F.coalesce("component", "content").alias("group")))


def similarity_groups(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """Link documents whose shingle sets share ``percent`` of their union, and group them.

    A shingle is ``size`` consecutive words.  Returns a row per row of ``docs``:
    doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    Texts that are NULL or have no words have an empty set and are linked with
    nothing.  Rows with equal sets are linked.  Letters A-Z match in either case;
    columns other than doc_id and text are not read.
    """
    named = linked_rows(docs, percent, size)
    smallest = (named.where("group is not null").groupBy("group")
                .agg(F.min("doc_id").alias("component_id")))
    return (named.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT,
                         size: int = SHINGLE) -> DataFrame:
    """The rows of ``docs``, with all columns, without all but one row of each group.

    The document with the smallest doc_id stays; one without a doc_id stays only
    if no other of its group has one.  Of a document that comes several times, one
    row stays.  Texts without words are in no group and all stay.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "other-copies")
    rows = linked_rows(docs, percent, size).where("group is not null")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy")
    kept = (rows.groupBy("group").agg(F.min(order).alias("least"), F.count("*").alias("n"))
            .where("n > 1").select("group", F.col("least.copy").alias("kept")))
    # Documents that go, and those of which only one row stays.
    (rows.join(kept, "group").groupBy("copy")
     .agg(F.max(F.col("copy") == F.col("kept")).alias("stays"), F.count("*").alias("n"))
     .where("n > 1 or not stays").select("copy", "stays").write.parquet(path))
    others = spark.read.parquet(path)

    # A filter of fixed size passes most documents at once; only those that it may hold are
    # moved to be compared with the list.
    listed = spark.sparkContext.broadcast(key_filter(others.withColumnRenamed("copy", "key")))

    @F.arrow_udf("boolean")
    def may_go(copies: pa.Array) -> pa.Array:
        return pa.array(in_filter(listed.value, copies.to_numpy().view(np.uint64)))

    marked = (docs.select(copy_key().alias("copy"), F.struct("*").alias("row"))
              .withColumn("may_go", may_go("copy")))

    # Rows that are not listed get a number each, so that only listed ones are merged.
    compared = (marked.where("may_go").join(others, "copy", "left").where("stays is null or stays")
                .withColumn("single", F.when(F.col("stays").isNull(), F.monotonically_increasing_id()))
                .groupBy("copy", "single").agg(F.first("row").alias("row")))
    return marked.where("not may_go").select("row.*").union(compared.select("row.*"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similarity_groups(read_table(spark, base, "documents"))
