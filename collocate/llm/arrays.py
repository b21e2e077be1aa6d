"""NumPy building blocks over the texts of an Arrow column: words and rolling hashes.

Hashes are polynomials over the bytes modulo 2**64.  From their running sums the
hash of any range follows in constant time, and equal ranges have equal hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # any odd number; the inverse exists modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
#: A fixed random number for each byte value, so that short texts differ in all bits.
SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without NULLs, one text after another,
    and where each text starts (with the end of the last one)."""
    ends = np.frombuffer(column.buffers()[1], np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table that says for each byte whether it lies in one of the ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def find_words(data: np.ndarray, texts: np.ndarray,
               in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, none across texts, and
    the number of words before each text (with the total at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    change = inside.copy()
    change[1:] ^= inside[:-1]
    edges = texts[(texts > 0) & (texts < len(data))]
    edges = edges[inside[edges] & inside[edges - 1]]  # a text starts inside a run
    starts = np.flatnonzero(change & inside)
    ends = np.flatnonzero(change & ~inside)
    if len(edges):
        edges = np.unique(edges)
        starts = np.sort(np.concatenate([starts, edges]))
        ends = np.sort(np.concatenate([ends, edges]))
    return starts, ends, np.searchsorted(starts, texts)


#: Powers that are kept for the next call: 16 bytes each.
KEPT_POWERS = 5 << 19
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers of the base (row 0) and of its inverse (row 1), for exponents below ``n``."""
    global _powers
    if _powers.shape[1] >= n:
        return _powers[:, :n]
    grown = np.empty((2, max(n, min(n + n // 4, KEPT_POWERS))), np.uint64)
    grown[:, 0], grown[0, 1:], grown[1, 1:] = 1, BASE, INVERSE
    np.multiply.accumulate(grown, axis=1, out=grown)
    if grown.shape[1] <= KEPT_POWERS:  # a single long text does not hold memory for good
        _powers = grown
    return grown[:, :n]


def running_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums of the polynomial's terms before each place; one more entry than symbols."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols) + 1)[0, :-1], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The mixed hash of each range; ranges with equal symbols have equal hashes."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1, starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of all bits over all bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values
