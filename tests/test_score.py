"""The G² score: fixed vectors, high-precision values and algebraic laws."""

import math
from decimal import Decimal, getcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from collocate.functions.score import llr_score, log_likelihoods, valid_table

# c12, c1, c2, n and the expected score (None: the counts form no 2x2 table).
VECTORS = [
    (10, 20, 30, 1000, 46.496606),
    (1, 10, 100, 1000, 0.0),
    (5, 10, 5, 10, 0.0),
    (1, 1, 1, 1000000, 29.631020),
    (20, 42, 20, 14307668, 521.093839),
    (60, 60, 60, 100000000, 1839.160306),
    (150, 1000, 200, 1000000, 1871.172896),
    (2, 3, 5, 100000000000, 91.991954),
    (3000000, 50000000, 4000000, 100000000000, 41291295.903788),
    (12, 10, 30, 1000, None),
    (1, 60, 60, 100, None),
]


def exact_llr(c12, c1, c2, n):
    """G² in 60-digit decimal arithmetic."""
    getcontext().prec = 60
    cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2),
              (n - c1 - c2 + c12, n - c1, n - c2)]
    total = Decimal(0)
    for k, row, col in cells:
        if k:
            total += Decimal(k) * (Decimal(k) * Decimal(n) / (Decimal(row) * Decimal(col))).ln()
    return float(max(Decimal(0), 2 * total))


def _scores(spark, rows):
    df = spark.createDataFrame(rows, "c12 long, c1 long, c2 long, n long")
    out = df.select(F.when(valid_table(), llr_score()).alias("llr"),
                    *[c.alias(name) for name, c in log_likelihoods().items()])
    return out.collect()


def test_fixed_vectors(spark):
    got = _scores(spark, [v[:4] for v in VECTORS])
    for vector, row in zip(VECTORS, got):
        expected = vector[4]
        if expected is None:
            assert row.llr is None
        else:
            assert row.llr == pytest.approx(expected, abs=1e-6)


def test_matches_high_precision(spark):
    rows = [v[:4] for v in VECTORS if v[4] is not None] + [
        (2_000_000_000, 4_000_000_000, 3_000_000_000, 9_000_000_000_000),
        (7, 3_000_000_000, 9, 5_000_000_000_000_000)]
    for row, got in zip(rows, _scores(spark, rows)):
        want = exact_llr(*row)
        assert got.llr == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_likelihood_difference_is_the_score(spark):
    rows = [v[:4] for v in VECTORS if v[4] is not None]
    for got in _scores(spark, rows):
        assert got.ll_indep <= 0 and got.ll_dep <= 1e-9
        assert -2 * (got.ll_indep - got.ll_dep) == pytest.approx(got.llr, rel=1e-4, abs=1e-4)


tables = st.tuples(st.integers(1, 10**6), st.integers(0, 10**6), st.integers(0, 10**6),
                   st.integers(0, 10**9)).map(
    lambda t: (t[0], t[0] + t[1], t[0] + t[2], t[0] + t[1] + t[2] + t[3]))


@settings(max_examples=40, deadline=None)
@given(st.lists(tables, min_size=1, max_size=20))
def test_laws(spark, rows):
    swapped = [(a, c, b, n) for a, b, c, n in rows]
    scaled = [(3 * a, 3 * b, 3 * c, 3 * n) for a, b, c, n in rows]
    base, sw, sc = _scores(spark, rows), _scores(spark, swapped), _scores(spark, scaled)
    for (a, b, c, n), x, y, z in zip(rows, base, sw, sc):
        assert math.isfinite(x.llr) and x.llr >= 0
        assert x.llr == y.llr
        assert z.llr == pytest.approx(3 * x.llr, rel=1e-7, abs=1e-6)
        if a * n == b * c:
            assert x.llr == pytest.approx(0.0, abs=1e-9)
        assert x.llr == pytest.approx(exact_llr(a, b, c, n), rel=1e-7, abs=1e-6)
