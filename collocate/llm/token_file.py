"""Token ids in a binary format with direct access to every token.

Ids are stored as directly addressable codes.  The lowest eight bits of every id
form the first level.  Ids that need more continue in the second level, and so
on; one bit per entry of a level says whether it continues.  The place of a
continuation is the number of set bits before it, which a directory of counts
every 512 bits gives in constant time.  So any token can be read by itself, and
common (low) ids take nine bits.

A file holds blocks.  A block is one row of a Parquet table: the documents in
it, their ends, and the codes.  Blocks follow each other in ascending doc_id
order, by file part and by number within the part.
"""

from __future__ import annotations

import json
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from collocate.llm.bpe import SLICE_BYTES, VOCABULARY, PieceTable, WordEncoder
from collocate.llm.text import id_and_text, kept, read_table, record_batch, slices, tokenizer_json
from collocate.session import new_work_dir

#: The id that ends every document.
END_ID = 2
#: A block is closed once it holds this many ids; a document is never cut.
BLOCK_IDS = 1 << 20
#: Bits of a continuation bitmap between two entries of its rank directory.
RANK_BITS = 512

BLOCK_TYPES = {"part": pa.int32(), "block": pa.int32(), "n_ids": pa.int64(),
               "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()),
               "codes": pa.binary()}
BLOCK_SCHEMA = ("part int, block int, n_ids long, doc_ids array<long>, ends array<long>, "
                "codes binary")


def pack(ids: np.ndarray) -> bytes:
    """The codes of unsigned 32-bit ids: the number of levels, the sizes of the
    levels, then for each level its bytes, its bitmap and its rank directory."""
    sizes, parts, rest = [], [], ids.astype("<u4", copy=False)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        counts = np.bitwise_count(bits.reshape(-1, RANK_BITS // 8)).sum(1, dtype="<u4")
        before = np.concatenate([np.zeros(1, "<u4"), np.cumsum(counts, dtype="<u4")])
        sizes.append(len(rest))
        parts += [rest.astype("u1").tobytes(), bits.tobytes(), before.tobytes()]
        if not more.any():
            return np.array([len(sizes), *sizes], "<u4").tobytes() + b"".join(parts)
        rest = rest[more] >> np.uint32(8)


class Codes:
    """Reads packed ids: ``codes[i]`` one token, ``codes.all()`` every token."""

    def __init__(self, data: bytes):
        levels = int(np.frombuffer(data, "<u4", 1)[0])
        sizes = np.frombuffer(data, "<u4", levels, 4).tolist()
        at, self.levels = 4 + 4 * levels, []
        for size in sizes:
            groups = -(-size // RANK_BITS)
            level = np.frombuffer(data, "u1", size, at)
            bits = np.frombuffer(data, "u1", groups * RANK_BITS // 8, at + size)
            at += size + len(bits)
            self.levels.append((level, bits, np.frombuffer(data, "<u4", groups + 1, at)))
            at += 4 * (groups + 1)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for shift, (level, bits, before) in enumerate(self.levels):
            value |= int(level[i]) << (8 * shift)
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                break
            group = i // RANK_BITS
            start = group * RANK_BITS // 8
            i = (int(before[group]) + int(np.bitwise_count(bits[start:byte]).sum())
                 + (int(bits[byte]) & (1 << bit) - 1).bit_count())
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(0, "<u4")
        for level, bits, _ in reversed(self.levels):
            upper, values = values, level.astype("<u4")
            if len(upper):
                more = np.unpackbits(bits, count=len(level), bitorder="little").view(bool)
                values[more] |= upper << np.uint32(8)
        return values


def library_words(spec: str, encoder: WordEncoder):
    """A function that encodes distinct normalized words with the tokenizers library.

    Many words are encoded as one text.  Every word ends with a token that is
    marked as a word's end, which tells where to cut.
    """
    # What is normalized once more can change: a lower-cased letter may bring a mark of its own.
    tokenizer = Tokenizer.from_str(json.dumps(json.loads(spec) | {"normalizer": None}))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ends = np.array([s.endswith("</w>") for s in encoder.strings])

    def encode(words: set[str], step: int = 1000) -> dict[str, bytes]:
        listed, out = list(words), {}
        groups = [listed[i:i + step] for i in range(0, len(listed), step)]
        for group, found in zip(groups, tokenizer.encode_batch_fast(
                [" ".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts = np.flatnonzero(ends[ids]) + 1
            if len(cuts) != len(group):  # a word that the library splits differently
                out |= {w: array("I", tokenizer.encode(w, add_special_tokens=False).ids).tobytes()
                        for w in group}
                continue
            data, start = ids.tobytes(), 0
            for word, cut in zip(group, (4 * cuts).tolist()):
                out[word] = data[start:cut]
                start = cut
        return out

    return encode


def library_table(spec: str) -> PieceTable:
    """Like ``piece_table``, with words that the tokenizers library encodes."""
    def make():
        encoder = WordEncoder(spec, matching=False)
        return PieceTable(encoder, library_words(spec, encoder))

    return kept(("library pieces", spec), make)


def write_token_file(docs: DataFrame, spec: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids, in ascending doc_id order, to ``path``.

    ``end_id`` follows the ids of each document, also of empty and NULL texts.
    Rows that share a doc_id stay separate documents, in the order of their
    texts; a NULL doc_id comes first.  Ranges of doc_ids are written by
    different tasks, each of which holds one block at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # one vocabulary file: a few MB

    def run(batches):
        table, part, number = library_table(shared.value), TaskContext.get().partitionId(), 0
        end, doc_ids, pieces, ends, size = np.array([end_id], "<u4"), [], [], [], 0

        def block():
            return record_batch({"part": [part], "block": [number], "n_ids": [size],
                                 "doc_ids": [doc_ids], "ends": [ends],
                                 "codes": [pack(np.concatenate(pieces))]}, BLOCK_TYPES)

        for rows in slices(batches, SLICE_BYTES, keep=True):
            for doc_id, ids in zip(rows["doc_id"].to_pylist(),
                                   table.encode(rows["text"])):
                doc_ids.append(doc_id)
                pieces += [ids, end]
                size += len(ids) + 1
                ends.append(size)
                if size >= BLOCK_IDS:
                    yield block()
                    number, doc_ids, pieces, ends, size = number + 1, [], [], [], 0
        if size:
            yield block()

    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start (ids of all documents
    before it), n_tokens and ids (binary: little-endian unsigned 32-bit)."""
    return _documents(spark, path, "ids binary", pa.binary(), lambda ids: ids.tobytes())


def _documents(spark: SparkSession, path: str, column: str, kind: pa.DataType,
               value) -> DataFrame:
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    name = column.split()[0]

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = Codes(row["codes"]).all(), row["ends"]
                starts = [0, *ends[:-1]]
                yield record_batch(
                    {"part": [row["part"]] * len(ends), "block": [row["block"]] * len(ends),
                     "doc_id": row["doc_ids"], "first": starts,
                     "n_tokens": [b - a for a, b in zip(starts, ends)],
                     name: [value(ids[a:b]) for a, b in zip(starts, ends)]},
                    {"part": pa.int32(), "block": pa.int32(), "doc_id": pa.int64(),
                     "first": pa.int64(), "n_tokens": pa.int64(), name: kind})

    # Ids before each part (a row per file part), and before each block of a part.
    earlier = (Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(
                 Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("_part")))
    places = (blocks.select("part", "block", "n_ids").join(parts, "part")
              .select("part", "block", (F.col("_part") + F.coalesce(F.sum("n_ids").over(
                  Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0))).alias("_start")))
    return (blocks.mapInArrow(run, f"part int, block int, doc_id long, first long, "
                                   f"n_tokens long, {column}")
            .join(places, ["part", "block"])
            .select("doc_id", (F.col("_start") + F.col("first")).alias("start"), "n_tokens", name))


def token_file_index(spark: SparkSession, base: str, tokenizers: str | None = None,
                     path: str | None = None) -> DataFrame:
    """Write the documents to a token file and list what it holds: per document
    its doc_id, the start and number of its ids, and their CRC-32."""
    path = path or new_work_dir(spark, "token-file")
    write_token_file(read_table(spark, base, "documents"),
                     tokenizer_json(VOCABULARY, tokenizers), path)
    return _documents(spark, path, "ids_crc32 long", pa.int64(), lambda ids: zlib.crc32(ids))
