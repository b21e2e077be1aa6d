"""Whiten embeddings with shifted Cholesky QR.

The principal components of a table with very many rows follow from the triangular
factor R of its centred rows: R is as small as one vector squared, and its singular
vectors are the components.  Each pass over the rows sums up their Gram matrix, task
by task, and factorises the sum.  The first factor is rough, because forming the
matrix squares its condition; a small shift keeps it positive.  The next passes
divide the rows by the factors found so far, with triangular solves, and factorise
what is left, until the rows are orthogonal to working precision.  The product of
all factors is R.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.text import read_table, record_batch, slices

#: A component c counts as the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Components that rows are projected on.
COMPONENTS = 8
#: Passes that orthogonalise the rows: one with a shift and two that mend it.
PASSES = 3
#: Components with less than this part of the largest variance are rounding errors.
LEAST = 1e-12


@dataclass
class Whitening:
    """The mean of the rows, as n and the sums of each dimension, and the components
    (one in each row) with their variances, from the largest on."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows of whole numbers less their mean; only the last step rounds."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """For each row the exact sum of (n * x - sum) squared; NULL beyond 64 bits."""
        low, rest = self.sums // self.n, self.sums % self.n
        widest = self.n * (int(np.abs(x - low).max(initial=0)) + 1)
        if widest ** 2 * max(x.shape[1], 1) < 1 << 63:
            return ((self.n * (x - low) - rest) ** 2).sum(1).tolist()
        exact = ((self.n * (x - low).astype(object) - rest.astype(object)) ** 2).sum(1)
        return [d if d < 1 << 63 else None for d in exact.tolist()]

    def project(self, x: np.ndarray) -> np.ndarray:
        """The whitened rows: unit variance along each component."""
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector is complete and finite."""
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.forall("embedding", lambda c: F.coalesce(
                ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))))


def whole_numbers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of ``width`` whole numbers, and which of them are there;
    a vector that is too short counts as if zeros followed."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    there = np.arange(width) < lengths[:, None]
    x = np.full(there.shape, OFFSET, np.int64)
    x[there] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False)).astype(np.int64) + OFFSET
    return x, there


def _summed(vectors: DataFrame, width: int, of_rows) -> np.ndarray:
    """The sum of the matrices that ``of_rows`` makes of slices of the rows.

    Each task adds up its own, and their entries are summed where Spark groups them,
    so the driver gets a single matrix.
    """
    def run(batches):
        total = None
        for part in slices(batches):
            own = of_rows(whole_numbers(part["embedding"], width)[0])
            total = own if total is None else total + own
        if total is not None:
            place = np.indices(total.shape)
            yield record_batch({"i": place[0].ravel(), "j": place[1].ravel(), "value": total.ravel()},
                               {"i": pa.int32(), "j": pa.int32(), "value": pa.float64()})

    entries = (vectors.mapInArrow(run, "i int, j int, value double")
               .groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow())
    i, j = entries["i"].to_numpy(), entries["j"].to_numpy()
    matrix = np.zeros((i.max() + 1, j.max() + 1))
    matrix[i, j] = entries["value"].to_numpy()
    return matrix


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular R with R'R = ``gram``.  Where rows have no extent in some
    direction, rounding can make the matrix indefinite; then the shift grows."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The components of all complete and finite rows; None without any such row.

    There are fewer than ``components`` where the rows vary in fewer directions.
    Signs are chosen so that the largest entry of a component is positive.
    """
    vectors = finite_vectors(vectors)

    def sums(batches):
        for part in slices(batches):
            width = int(np.max(part["embedding"].value_lengths().to_numpy(zero_copy_only=False)))
            x, there = whole_numbers(part["embedding"], width)
            # The entry after the last dimension counts the rows.
            yield record_batch({"place": np.arange(-1, width), "n": [len(x), *there.sum(0).tolist()],
                                "total": [0, *np.where(there, x, 0).sum(0).tolist()]},
                               {"place": pa.int32(), "n": pa.int64(), "total": pa.int64()})

    found = (vectors.mapInArrow(sums, "place int, n long, total long").groupBy("place")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").toArrow())
    if not len(found):
        return None
    n, *there = found["n"].to_pylist()
    totals = np.array([t + (n - m) * OFFSET for t, m in zip(found["total"].to_pylist()[1:], there)], np.int64)
    width, model = len(totals), Whitening(n, totals, np.zeros((0, len(totals))), np.zeros(0), 0.0)
    if not width:
        return model

    whole = np.eye(width)
    for turn in range(PASSES):
        def gram(x, whole=whole):
            rows = np.linalg.solve(whole.T, model.centred(x).T)
            return rows @ rows.T

        matrix = _summed(vectors, width, gram)
        if not np.trace(matrix):
            return model  # all rows are equal
        shift = 11 * width * (n + width + 1) * np.finfo(float).eps / 2 * np.linalg.norm(matrix, 2)
        whole = _factor(matrix, shift if turn == 0 else 0.0) @ whole

    _, lengths, directions = np.linalg.svd(whole)
    variances = lengths ** 2 / n
    kept = min(components, int((variances > LEAST * variances[0]).sum()))
    directions = directions[:kept]
    largest = np.abs(directions).argmax(1)
    directions = directions * np.sign(directions[np.arange(kept), largest])[:, None]
    return Whitening(n, totals, directions, variances[:kept], float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest entry."""
    def moments(x):
        rows = np.hstack([model.project(x), np.ones((len(x), 1))])
        return rows.T @ rows

    matrix = _summed(finite_vectors(vectors), len(model.sums), moments) / model.n
    mean = matrix[-1, :-1]
    return float(np.abs(matrix[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def whitened_rows(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every complete and finite row, projected on the components of all of them.

    ``vectors`` has vec_id and embedding; other columns are not read.  Returns a row
    for each vector and component (numbered from 1 by falling variance): vec_id,
    component, n (vectors), deviation (see ``Whitening.deviations``), whitened,
    explained (the component's part of the variance) and identity_error.  Vectors of
    unlike length are filled up with zeros; repeated rows count and return each time.
    Without usable rows, or if all of them are equal, the result is empty.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(vectors, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, found = identity_error(vectors, model), len(model.variances)

    def run(batches):
        for part in slices(batches, 4 << 20):
            x, _ = whole_numbers(part["embedding"], len(model.sums))
            every = np.repeat(np.arange(len(x)), found)
            yield record_batch(
                {"vec_id": part["vec_id"].take(pa.array(every)),
                 "component": np.tile(np.arange(1, found + 1), len(x)), "n": np.full(len(every), model.n),
                 "deviation": pa.array(model.deviations(x), pa.int64()).take(pa.array(every)),
                 "whitened": model.project(x).ravel(),
                 "explained": np.tile(model.variances / model.total_variance, len(x)),
                 "identity_error": np.full(len(every), error)},
                {"vec_id": pa.int64(), "component": pa.int32(), "n": pa.int64(), "deviation": pa.int64(),
                 "whitened": pa.float64(), "explained": pa.float64(), "identity_error": pa.float64()})

    return finite_vectors(vectors).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings, whitened along their eight main components."""
    return whitened_rows(read_table(spark, base, "embeddings"))
