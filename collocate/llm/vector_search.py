"""Exact top-k search by inner product with an impact-ordered index.

Vectors are indexed in blocks.  A block's components form posting segments by the
power of two of their size.  A search adds up the segments from the largest
components to the smallest, for many queries at once.  What the missing ones can
still change is bounded by the lengths of the missing parts, so after each
segment it is known which vectors can be among the best.  Only when that proves
all but a few to be out does the search stop early and score those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.llm.text import read_table, record_batch

#: Results for each query.
K = 5
#: Vectors in a block of the index, and queries that are searched together.
BLOCK, QUERIES = 8_192, 1_024
#: Possible members for each wanted one at which exact scoring is cheaper than going on.
FEW = 8
#: Components become whole numbers in units of 1 / SCALE.
SCALE = 256


def _blocks(vectors: DataFrame, size: int, prefix: str) -> DataFrame:
    """Rows of up to ``size`` vectors: their ids in ascending order and their components."""
    def pack(batches):
        ids, rows = [], []

        def block():
            order = np.argsort(ids, kind="stable")
            matrix = np.zeros((len(rows), max(map(len, rows))))
            for i, at in enumerate(order.tolist()):
                matrix[i, :len(rows[at])] = rows[at]
            return record_batch({f"{prefix}_ids": [np.array(ids, np.int64)[order].tobytes()],
                                 f"{prefix}_values": [matrix.tobytes()]},
                                {f"{prefix}_ids": pa.binary(), f"{prefix}_values": pa.binary()})

        for batch in batches:
            for vec_id, values in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
                ids.append(vec_id)
                rows.append(np.floor(SCALE * np.array(values, float)))
                if len(ids) == size:
                    yield block()
                    ids, rows = [], []
        if ids:
            yield block()

    return vectors.mapInArrow(pack, f"{prefix}_ids binary, {prefix}_values binary")


def top_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` vectors of a block for each query, as places of the query and of the
    vector, and scores.  ``ids`` ascend; a vector with the query's id is left out."""
    width = max(queries.shape[1], vectors.shape[1])  # missing components are zero
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    level = np.frexp(np.abs(vectors))[1]
    lengths = np.sqrt((queries ** 2).sum(1))[:, None]
    own_low, own_high = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right")
    out = (np.arange(len(ids)) >= own_low[:, None]) & (np.arange(len(ids)) < own_high[:, None])
    scores = np.zeros((len(queries), len(ids)))
    scores[out] = -np.inf
    rest, wanted = vectors.copy(), min(k, len(ids))
    for now in sorted(set(np.unique(level)) - {0}, reverse=True):
        segment = np.where(level == now, vectors, 0)
        scores += queries @ segment.T
        rest -= segment
        if not rest.any():
            break
        slack = lengths * np.sqrt((rest ** 2).sum(1)) + 1e-6
        sure = np.partition(scores - slack, -wanted, axis=1)[:, -wanted]
        possible = scores + slack >= sure[:, None]
        possible &= ~out
        if possible.sum() <= FEW * wanted * len(queries):
            query, vector = np.nonzero(possible)
            found = np.einsum("ij,ij->i", queries[query], vectors[vector])
            order = np.lexsort((vector, -found, query))
            query, vector, found = query[order], vector[order], found[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            return query[rank < k], vector[rank < k], found[rank < k]
    # All segments are in: the scores are exact.  Equal ones go by the smaller id.
    kth = np.partition(scores, -wanted, axis=1)[:, -wanted][:, None]
    better, equal = scores > kth, (scores == kth) & ~out
    best = better | equal & (np.cumsum(equal, axis=1) <= wanted - better.sum(1)[:, None])
    query, vector = np.nonzero(best & ~out)
    return query, vector, scores[query, vector]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs have vec_id and embedding.  A component x counts as
    floor(SCALE * x); vectors of unlike length are filled up with zeros.  Vectors
    that are NULL or hold NULL, NaN or infinite components, or have no vec_id,
    take no part.  A query is compared with every row but those of its own
    vec_id; a repeated vec_id is searched for once.  Returns query_id, rank (from
    1; ties go to the smaller vec_id), vec_id and score.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(
                    ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["v_ids"], np.int64)
                vectors = np.frombuffer(row["v_values"]).reshape(len(ids), -1)
                asked = np.frombuffer(row["q_ids"], np.int64)
                query, vector, score = top_of_block(
                    asked, np.frombuffer(row["q_values"]).reshape(len(asked), -1), ids, vectors, k)
                yield record_batch({"query_id": asked[query], "vec_id": ids[vector],
                                    "score": score.astype(np.int64)},
                                   {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})

    asked = usable(queries).dropDuplicates(["vec_id"])
    # The stated queries meet the index block by block: a pair of blocks is one row.
    found = (_blocks(usable(vectors), BLOCK, "v").crossJoin(_blocks(asked, QUERIES, "q"))
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, base, "embeddings")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))
