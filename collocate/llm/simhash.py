"""Near-duplicates by SimHash fingerprints and a hierarchical index in Gray order.

Similar texts have fingerprints that differ in few of their 64 bits.  Two that
differ in at most four agree in one of five blocks of bits; those that agree in a
block meet in one bucket.  A large bucket is divided once more by what is left of
the fingerprints.

In a bucket, the fingerprints are sorted by their rank in the Gray code, so that
neighbours have most bits in common.  The bits that a run of neighbours shares move
up into a node above them, and what several such nodes share into one above those.
A search goes down from the top and adds up the differences to the shared bits; a
node that has too many already is left out with all that lies below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.components import connected_components
from collocate.llm.text import id_and_text, read_table, record_batch, slices
from collocate.session import new_work_dir

#: Words in a shingle, the seed of its hash, and the most bits in which linked texts differ.
SHINGLE, SEED, DIFFERENCES = 4, 42, 4
BITS = 64
#: Shingles whose bits are counted at once.
CHUNK = 1 << 18
#: Fingerprints in a bucket above which it is divided again.
BUCKET = 4_000
#: Children of a node of the index.
FAN = 8
#: Pairs of a fingerprint and a node that are looked at together.
FRONTIER = 1 << 20
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, size: int = SHINGLE) -> int:
    """The SimHash of a text: a bit is set if it is set in over half the hashes of the
    text's shingles, repeated ones included.  It is 0 for a text without words."""
    words = text.encode().lower().split()  # both as ASCII has it
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(size, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), ends[last:].tolist()
    set_bits, hashed = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Distinct fingerprints in Gray order, and above them levels of nodes.

    ``levels[0]`` are the fingerprints.  Every node has the bits that all below it
    share and that no node above has: ``masks`` says which, ``patterns`` has their
    values.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        patterns, shared = [self.codes], [np.full(len(codes), ALL)]
        while len(patterns[-1]) > FAN:
            first = np.arange(0, len(patterns[-1]), FAN)
            ones = np.bitwise_and.reduceat(patterns[-1], first)
            zeros = np.bitwise_and.reduceat(~patterns[-1] & shared[-1], first)
            shared.append(ones | zeros)
            patterns.append(ones)
        self.patterns, self.shared = patterns, shared
        self.masks = [own & ~above[np.arange(len(own)) // FAN] for own, above in zip(shared, shared[1:])]
        self.masks.append(shared[-1])
        self.group = np.arange(len(codes))

    def _common_groups(self) -> list[np.ndarray]:
        """For each node the group that all fingerprints below it are in, or -1."""
        levels = [self.group]
        for _ in self.patterns[1:]:
            first = np.arange(0, len(levels[-1]), FAN)
            low, high = np.minimum.reduceat(levels[-1], first), np.maximum.reduceat(levels[-1], first)
            levels.append(np.where(low == high, low, -1))
        return levels

    def _merge(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of fingerprints that links (a, b) connect; the smallest place names them."""
        while True:
            one, other = self.group[a], self.group[b]
            if (one == other).all():
                return
            np.minimum.at(self.group, np.maximum(one, other), np.minimum(one, other))
            while (self.group[self.group] != self.group).any():
                self.group = self.group[self.group]

    def join(self, differences: int = DIFFERENCES) -> np.ndarray:
        """The group of each fingerprint; those that differ in few enough bits are in one.

        What is in the same group already is not compared again, so that a crowd of
        similar fingerprints costs little more than as many unlike ones.
        """
        start, step = 0, 16
        while start < len(self.codes):
            # Few at first: what they find spares the others most of the comparisons.
            stop = min(start + step, len(self.codes))
            self._search(np.arange(start, stop), differences)
            start, step = stop, min(2 * step, 4_096)
        return self.group

    def _search(self, asked: np.ndarray, differences: int) -> None:
        known, top = self._common_groups(), len(self.patterns) - 1
        n = len(self.patterns[top])
        waiting = [(top, np.repeat(asked, n), np.tile(np.arange(n), len(asked)),
                    np.zeros(n * len(asked), np.uint8))]
        while waiting:
            level, query, node, found = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(level, query[:half], node[:half], found[:half]),
                            (level, query[half:], node[half:], found[half:])]
                continue
            found = found + np.bitwise_count((self.codes[query] ^ self.patterns[level][node])
                                             & self.masks[level][node])
            keep = (found <= differences) & (known[level][node] != self.group[query])
            keep &= (node + 1) * FAN ** level > query  # earlier ones have been asked themselves
            query, node, found = query[keep], node[keep], found[keep]
            if not level:
                self._merge(query, node)
                continue
            query, found = np.repeat(query, FAN), np.repeat(found, FAN)
            node = (node[:, None] * FAN + np.arange(FAN)).ravel()
            inside = node < len(self.patterns[level - 1])
            waiting.append((level - 1, query[inside], node[inside], found[inside]))


def _masks(free: list[int], parts: int, most: int = BITS) -> list[int]:
    """Deal the ``free`` bits into ``parts`` blocks: a mask for the first ``most`` bits of
    each, as a signed number."""
    masks = [sum(1 << bit for bit in free[i::parts][:most]) for i in range(parts)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def similar_fingerprints(codes: DataFrame, differences: int = DIFFERENCES) -> DataFrame:
    """Links (a, b) that connect all fingerprints which differ in at most so many bits.

    ``codes`` has one column, code: distinct 64-bit fingerprints.  Not every pair has a
    link of its own, but links lead from each to all others that it is similar to.
    """
    spark, parts, bits = codes.sparkSession, differences + 1, list(range(BITS))

    def agreeing(masks: Column) -> Column:
        return F.transform(masks, lambda mask: mask.bitwiseAND(F.col("code")))

    members = codes.select("code", F.posexplode(agreeing(F.lit(_masks(bits, parts)))).alias("block", "value"))
    # A large bucket is dealt out again by so many of the other bits that its parts get
    # about the right size.  A block has few bits, so there are few buckets to list.
    within = spark.createDataFrame(
        [(i, n, _masks([b for b in bits if b % parts != i], parts, n)) for i in range(parts)
         for n in range(1, BITS // parts + 1)], "block int, n int, masks array<long>")
    large = (members.groupBy("block", "value").count().where(F.col("count") > BUCKET)
             .withColumn("n", F.least(F.ceil(F.log2(4 * F.col("count") / BUCKET)), F.lit(BITS // parts)).cast("int"))
             .join(F.broadcast(within), ["block", "n"]).select("block", "value", "masks"))
    keyed = (members.join(F.broadcast(large), ["block", "value"], "left")
             .select("code", "block", "value", F.posexplode(F.coalesce(
                 agreeing(F.col("masks")), F.array(F.lit(0).cast("long")))).alias("part", "rest"))
             .select(F.xxhash64("block", "value", "part", "rest").alias("key"), "code"))

    def links(batches):
        latest, pending = None, []

        def joined():
            found = np.unique(np.concatenate(pending))
            index = GrayIndex(found)
            group = index.join(differences)
            a = np.flatnonzero(group != np.arange(len(group)))
            return record_batch({"a": index.codes[a].view(np.int64), "b": index.codes[group[a]].view(np.int64)},
                                {"a": pa.int64(), "b": pa.int64()})

        for batch in batches:  # buckets arrive one after another
            keys, values = batch["key"].to_numpy(), batch["code"].to_numpy().view(np.uint64)
            edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for key, part in zip(keys[np.append(0, edges)].tolist() if len(keys) else [], np.split(values, edges)):
                if key != latest:
                    if sum(map(len, pending)) > 1:
                        yield joined()
                    latest, pending = key, []
                pending.append(part)
        if sum(map(len, pending)) > 1:
            yield joined()

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a long, b long")


def fingerprint_groups(docs: DataFrame, differences: int = DIFFERENCES, size: int = SHINGLE) -> DataFrame:
    """The SimHash of every text, and the group of those that are nearly alike.

    Returns a row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that links lead to, where a link is between texts
    whose fingerprints differ in at most ``differences`` bits.  Texts that are NULL or
    have no words have the fingerprint 0 and are linked like any other.  Letters A-Z
    match in either case; columns other than doc_id and text are not read.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "fingerprints")

    def run(batches):
        for part in slices(batches):
            codes = np.array([fingerprint(text, size) for text in part["text"].to_pylist()], np.uint64)
            yield record_batch({"doc_id": part["doc_id"], "code": codes.view(np.int64)},
                               {"doc_id": pa.int64(), "code": pa.int64()})

    id_and_text(docs).mapInArrow(run, "doc_id long, code long").write.parquet(path)
    rows = spark.read.schema("doc_id long, code long").parquet(path)
    codes = rows.groupBy("code").agg(F.min("doc_id").alias("least"))
    groups = connected_components(similar_fingerprints(codes.select("code"), differences))
    named = (codes.join(groups.withColumnRenamed("node", "code"), "code", "left")
             .withColumn("component", F.coalesce("component", "code")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (rows.join(named.join(smallest, "component").select("code", "component_id"), "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates that it belongs to."""
    return fingerprint_groups(read_table(spark, base, "documents"))
