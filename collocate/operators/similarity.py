"""Words that combine with the same partners.

Each word has features with weights.  Two words are as similar as the weight of the
features that both have, divided by the weight of all features of both.  A frequent
feature belongs to very many words, so pairs are never listed by feature.  The words are
dealt into blocks of bounded size instead, a task compares two blocks, and only the best
few partners of each word leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.ranking import top_k

#: Features of all words of a block together (more only where one word has more).
BLOCK_FEATURES = 1 << 20
#: Pairs of words, and shared features, that a task looks at together.
AT_ONCE = 1 << 21
#: Features that two words must share to be compared.
LEAST_SHARED = 2

PAIR_SCHEMA = "lang string, word string, similar_word string, shared bigint, similarity double"
PAIR_TYPES = {"lang": pa.string(), "word": pa.string(), "similar_word": pa.string(),
              "shared": pa.int64(), "similarity": pa.float64()}


class Block:
    """The words of a block in code-point order, and their features (hashes) with weights."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("word").combine_chunks()
        self.words = np.array(table["word"].to_pylist(), object)
        lists = table["features"].combine_chunks()
        self.sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        entries = lists.flatten()
        self.features = entries.field("feature").to_numpy()
        self.weights = entries.field("weight").to_numpy()
        self.owner = np.repeat(np.arange(len(self.words)), self.sizes)
        self.totals = np.bincount(self.owner, self.weights, len(self.words))


def best_partners(ones: Block, others: Block, k: int, at_once: int):
    """Yields (one, other, shared, similarity) arrays: the ``k`` words of ``others`` that
    are most similar to each word of ``ones``."""
    order = np.argsort(others.features, kind="stable")
    features, owner, weights = others.features[order], others.owner[order], others.weights[order]
    low = np.searchsorted(features, ones.features, "left")
    having = np.searchsorted(features, ones.features, "right") - low
    ends, width = np.append(0, np.cumsum(ones.sizes)), len(others.words)
    step = max(1, at_once // width)
    for first in range(0, len(ones.words), step):
        last = min(first + step, len(ones.words))
        shared, common = np.zeros((last - first) * width, np.int64), np.zeros((last - first) * width)
        begin, end = ends[first], ends[last]
        # Cut the features so that each part has about that many shared ones.
        parts = np.cumsum(having[begin:end]) // at_once
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for rows in np.split(np.arange(begin, end), cuts):
            n = having[rows]
            mine = np.repeat(rows, n)
            theirs = np.arange(len(mine)) - np.repeat(np.cumsum(n) - n - low[rows], n)
            pair = (ones.owner[mine] - first) * width + owner[theirs]
            shared += np.bincount(pair, minlength=len(shared))
            common += np.bincount(pair, ones.weights[mine] + weights[theirs], len(shared))
        pairs = np.flatnonzero(shared >= LEAST_SHARED)
        one, other = pairs // width + first, pairs % width
        different = ones.words[one] != others.words[other]
        pairs, one, other = pairs[different], one[different], other[different]
        similarity = common[pairs] / (ones.totals[one] + others.totals[other])
        best = np.lexsort((other, -similarity.round(9), one))
        place = np.arange(len(best)) - np.searchsorted(one[best], one[best])
        best = best[place < k]
        yield one[best], other[best], shared[pairs[best]], similarity[best]


def similar_words(features: DataFrame, k: int = 10, block_features: int = BLOCK_FEATURES,
                  at_once: int = AT_ONCE) -> DataFrame:
    """The ``k`` most similar words of each word, with rank.

    ``features`` has a row per lang, word and feature (a 64-bit hash) with its weight, and is
    read twice.  Words that share fewer than two features are not compared.  Ties
    (after nine decimals) go to the smaller word.
    """
    blocks = (features.groupBy("lang").count()  # a row per language
              .select("lang", F.ceil(F.col("count") / block_features).cast("int").alias("blocks")))
    words = (features.groupBy("lang", "word")
             .agg(F.collect_list(F.struct("feature", "weight")).alias("features"))
             .where(F.size("features") >= LEAST_SHARED))
    cells = (words.join(F.broadcast(blocks), "lang")
             .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                     "block", "word", "features"))

    def compare(cell: pa.Table) -> pa.Table:
        lang, a, b = (cell[c][0].as_py() for c in ("lang", "a", "b"))
        in_a = np.equal(cell["block"].to_numpy(), a)
        sides = [Block(cell.filter(pa.array(side))) for side in ([in_a] if a == b else [in_a, ~in_a])]
        found = [pa.table({"lang": [], "word": [], "similar_word": [], "shared": [], "similarity": []},
                          pa.schema(PAIR_TYPES))]
        if all(len(side.words) for side in sides):
            for ones, others in {(sides[0], sides[-1]), (sides[-1], sides[0])}:
                for one, other, shared, similarity in best_partners(ones, others, k, at_once):
                    found.append(pa.table([pa.array([lang] * len(one), pa.string()),
                                           pa.array(ones.words[one], pa.string()),
                                           pa.array(others.words[other], pa.string()), shared, similarity],
                                          schema=pa.schema(PAIR_TYPES)))
        return pa.concat_tables(found)

    pairs = cells.groupBy("lang", "a", "b").applyInArrow(compare, PAIR_SCHEMA)
    return (top_k(pairs, ["lang", "word"], [F.round("similarity", 9).desc(), F.col("similar_word").asc()], k)
            .select("lang", "word", "rank", "similar_word", "shared", "similarity"))
