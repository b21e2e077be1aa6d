"""Divide histories into periods of steady use, by dynamic programming.

A period is worth the log-likelihood of its counts if one share holds throughout.
Every cut costs the same, so that only changes count that the data bear out.  The
best division up to a year is the best of all last periods, each with the best
division before it; all histories of a language are worked through together.
"""

from __future__ import annotations

import numpy as np


def _times_log(k: np.ndarray, share: np.ndarray) -> np.ndarray:
    return np.where(k > 0, k * np.log(np.where(k > 0, share, 1.0)), 0.0)


def best_periods(total: np.ndarray, having: np.ndarray, cost: float) -> list[list[int]]:
    """Where the periods of each history begin.

    ``total`` has the books of each year, all above 0, and every row of ``having``
    those of them that count in one history.
    """
    years = len(total)
    all_before = np.append(0, np.cumsum(total)).astype(float)
    before = np.hstack([np.zeros((len(having), 1)), np.cumsum(having, axis=1)])
    worth = np.full((len(having), years + 1), -np.inf)
    worth[:, 0] = cost  # the first period is no cut
    begin = np.zeros((len(having), years + 1), int)
    for end in range(1, years + 1):
        books, held = all_before[end] - all_before[:end], before[:, [end]] - before[:, :end]
        share = held / books
        value = worth[:, :end] - cost + _times_log(held, share) + _times_log(books - held, 1 - share)
        begin[:, end] = value.argmax(1)
        worth[:, end] = value.max(1)
    found = []
    for starts in begin.tolist():
        cuts, at = [], years
        while at:
            at = starts[at]
            cuts.append(at)
        found.append(cuts[::-1])
    return found
