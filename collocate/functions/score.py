"""Dunning's log-likelihood ratio (G²) for a 2x2 contingency table.

For a pair (w1, w2) in one decade with pair count c12, word counts c1 and c2
and token total n, the table's cells are

    k11 = c12          k12 = c1 - c12
    k21 = c2 - c12     k22 = n - c1 - c2 + c12

and G² = 2 * sum(k * ln(k / e)) with e the expected count under independence.
Written with d = c12*n - c1*c2 each ratio k/e is 1 + (±d / product of
margins), so every term is ``k * log1p(...)``, which stays accurate when the
ratio is close to 1 and never forms huge powers that underflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def cell_counts(c12="c12", c1="c1", c2="c2", n="n") -> dict[str, Column]:
    """The four exact integer cells of the table."""
    a, b, c, t = (F.col(x) for x in (c12, c1, c2, n))
    return {"k11": a, "k12": b - a, "k21": c - a, "k22": t - b - c + a}


def _term(k: Column, ratio_minus_one: Column) -> Column:
    # A cell with no observations adds nothing, whatever its expectation.
    return F.when(k > 0, k * F.log1p(ratio_minus_one)).otherwise(F.lit(0.0))


def _exact_difference(c12: str, c1: str, c2: str, n: str) -> Column:
    """d = c12*n - c1*c2 from exact integers, rounded once to a double.

    64-bit arithmetic covers almost every row; when a product would overflow,
    the same difference is taken in 38-digit decimals, which hold any product
    of two 64-bit integers exactly.
    """
    a, b, c, t = (F.col(x) for x in (c12, c1, c2, n))
    fast = F.try_subtract(F.try_multiply(a, t), F.try_multiply(b, c))
    wide = [x.cast("decimal(19,0)") for x in (a, b, c, t)]
    slow = wide[0] * wide[3] - wide[1] * wide[2]
    return F.coalesce(fast.cast("double"), slow.cast("double"))


def llr_score(c12="c12", c1="c1", c2="c2", n="n") -> Column:
    """G² of a valid table (all cells >= 0, n > 0); finite and >= 0."""
    a, b, c, t = _d(c12), _d(c1), _d(c2), _d(n)
    d = _exact_difference(c12, c1, c2, n)
    t11 = _term(a, d / (b * c))
    t12 = _term(b - a, -d / (b * (t - c)))
    t21 = _term(c - a, -d / ((t - b) * c))
    t22 = _term(t - b - c + a, d / ((t - b) * (t - c)))
    # (t11 + t22) + (t12 + t21): swapping c1 and c2 swaps t12 and t21 only,
    # so the sum is bit-for-bit symmetric.
    return F.greatest(F.lit(0.0), F.lit(2.0) * ((t11 + t22) + (t12 + t21)))


def valid_table(c12="c12", c1="c1", c2="c2", n="n") -> Column:
    """True when the counts form a 2x2 table that can be scored."""
    cells = cell_counts(c12, c1, c2, n)
    cond = F.col(n) > 0
    for k in cells.values():
        cond = cond & (k >= 0)
    return cond


def pair_probabilities_cols(c12="c12", c1="c1", c2="c2", n="n") -> dict[str, Column]:
    """p = P(w2), p1 = P(w2 | w1), p2 = P(w2 | not w1); NULL on a zero denominator."""
    a, b, c, t = (F.col(x) for x in (c12, c1, c2, n))
    return {
        "p": F.try_divide(c.cast("double"), t.cast("double")),
        "p1": F.try_divide(a.cast("double"), b.cast("double")),
        "p2": F.try_divide((c - a).cast("double"), (t - b).cast("double")),
    }


def _binomial_ll(k: Column, m: Column, x: Column) -> Column:
    # k ln x + (m - k) ln(1 - x), a term with a zero coefficient counting 0.
    first = F.when(k == 0, F.lit(0.0)).otherwise(k * F.log(x))
    second = F.when(m - k == 0, F.lit(0.0)).otherwise((m - k) * F.log1p(-x))
    return first + second


def log_likelihoods(c12="c12", c1="c1", c2="c2", n="n") -> dict[str, Column]:
    """Binomial log-likelihoods under independence and under dependence."""
    a, b, c, t = _d(c12), _d(c1), _d(c2), _d(n)
    probs = pair_probabilities_cols(c12, c1, c2, n)
    p, p1, p2 = probs["p"], probs["p1"], probs["p2"]
    return {
        "ll_indep": _binomial_ll(a, b, p) + _binomial_ll(c - a, t - b, p),
        "ll_dep": _binomial_ll(a, b, p1) + _binomial_ll(c - a, t - b, p2),
    }


def ranking_score(llr: str = "llr") -> Column:
    """The score used for ordering: rounded to 6 places so float noise never splits ties."""
    return F.round(F.col(llr), 6)
