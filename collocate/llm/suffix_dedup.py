"""Remove long repeated strings with suffix arrays built by induced sorting.

Strings that may repeat meet in shards (see ``repeats``).  A shard's strings are
joined and their suffix array is built by induced sorting: suffixes are
classified by whether they are larger or smaller than the next one; the
substrings between leftmost-smaller suffixes are sorted, named and, while names
repeat, sorted recursively; all other suffixes follow from those by one sweep in
each direction.  Common prefixes of neighbours are computed in text order, where
most follow from the one before.  A window repeats if a neighbour shares it.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.repeats import Unit, covered, numbered, repeated_spans, runs_of
from collocate.llm.text import read_table, record_batch, slices

#: Bytes of a string that must not occur twice.
LENGTH = 200
#: Bytes of the anchors that bring repeated strings together.
ANCHOR = 73
#: Larger alphabets are written as two digits per letter.
ALPHABET = 1024


def _classify(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it.  The end is smaller than all."""
    n = len(s)
    change = np.flatnonzero(s[1:] != s[:-1])
    following = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, bool)
    inside = following < len(change)
    at = change[following[inside]]
    smaller[inside] = s[at] < s[at + 1]
    return smaller


def _induce(s: np.ndarray, smaller: np.ndarray, begin: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order.

    ``begin`` has the first place of each letter in the array, and its end.
    """
    out = np.empty(len(s), np.int32)
    head, tail, zero = begin[:-1].copy(), begin[1:].copy(), np.zeros(1, np.int64)

    def place(found: np.ndarray, of_smaller: bool) -> None:
        before = found - 1
        before = before[before >= 0]
        before = before[smaller[before] == of_smaller]
        if not len(before):
            return
        letter = s[before]
        order = letter.argsort(kind="stable")
        before, letter = before[order], letter[order]
        edges = np.concatenate((zero, (letter[1:] != letter[:-1]).nonzero()[0] + 1, [len(letter)]))
        first, n = edges[:-1], edges[1:] - edges[:-1]
        rank = np.arange(len(letter)) - first.repeat(n)
        if of_smaller:
            out[tail[letter] - 1 - rank] = before
            tail[letter[first]] -= n
        else:
            out[head[letter] + rank] = before
            head[letter[first]] += n

    bounds = np.searchsorted(s[lms], np.arange(len(begin)))
    place(np.array([len(s)]), False)
    for letter in np.flatnonzero(begin[1:] > begin[:-1]).tolist():
        low = begin[letter]
        while low < head[letter]:
            low, high = head[letter], low
            place(out[high:low], False)
        if bounds[letter] < bounds[letter + 1]:
            place(lms[bounds[letter]:bounds[letter + 1]], False)
    for letter in np.flatnonzero(begin[1:] > begin[:-1])[::-1].tolist():
        high = begin[letter + 1]
        while tail[letter] < high:
            low, high = high, tail[letter]
            place(out[high:low][::-1], True)
        place(out[begin[letter]:head[letter]][::-1], True)
    return out


def _names(s: np.ndarray, lms: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, int]:
    """A number for each leftmost-smaller substring, in text order: equal for equal
    ones and ascending with their order.  The last one ends the text and is unlike all."""
    size = np.zeros(len(s), np.int32)
    size[lms[:-1]] = np.diff(lms) + 1
    length = size[ordered]
    differs = length[1:] != length[:-1]
    differs |= length[1:] == 0
    open_pairs, at = np.flatnonzero(~differs), 0
    while len(open_pairs):
        unlike = s[ordered[open_pairs] + at] != s[ordered[open_pairs + 1] + at]
        differs[open_pairs[unlike]] = True
        at += 1
        open_pairs = open_pairs[~unlike]
        open_pairs = open_pairs[length[open_pairs] > at]
    number = np.concatenate([[0], np.cumsum(differs)])
    of = np.zeros(len(s), np.int32)
    of[ordered] = number
    return of[lms], int(number[-1]) + 1


def suffix_array(s: np.ndarray, alphabet: int) -> np.ndarray:
    """The starts of all suffixes of ``s`` (letters 0 to ``alphabet`` - 1) in order."""
    s = s.astype(np.int16 if alphabet < 1 << 15 else np.int32)
    smaller = _classify(s)
    begin = np.concatenate([[0], np.cumsum(np.bincount(s, minlength=alphabet))])
    lms = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(lms) < 2:
        return _induce(s, smaller, begin, lms)
    is_lms = np.zeros(len(s), bool)
    is_lms[lms] = True
    rough = _induce(s, smaller, begin, lms[np.argsort(s[lms], kind="stable")])
    names, n = _names(s, lms, rough[is_lms[rough]])
    if n == len(lms):
        order = np.empty(n, np.int32)
        order[names] = np.arange(n)
    elif n <= ALPHABET:
        order = suffix_array(names, n)
    else:  # two digits sort like the name; suffixes that begin with a second digit go
        base = math.isqrt(n - 1) + 1
        order = suffix_array(np.stack(np.divmod(names, base), axis=1).ravel(), base)
        order = order[order % 2 == 0] // 2
    return _induce(s, smaller, begin, lms[order])


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length that it shares with the one before it
    in the suffix array.

    Where the letters before both are equal, it is one less than for the suffix
    that starts one letter earlier.  The others are compared letter by letter.
    """
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (s[:-1] == s[before[1:] - 1]) & (before[:-1] >= 0)
    start = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    padded = np.concatenate([s, [-1]])
    active, at = start[before[start] >= 0], 0
    while len(active):
        other = before[active]
        inside = np.maximum(active, other) + at < n
        active, other = active[inside], other[inside]
        active = active[padded[active + at] == padded[other + at]]
        at += 1
        shared[active] = at
    ends = shared[start] + start
    return np.repeat(ends, np.diff(np.append(start, n))) - np.arange(n)


def repeated_windows(texts: list[bytes], repeated: list[bool], length: int) -> list[list]:
    """For each text, the stretches covered by strings of ``length`` bytes that start
    at another place too; a text marked as repeated occurs elsewhere as a whole."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    s = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    s[starts + sizes] = 0
    order = suffix_array(s, 257)
    shares = common_prefixes(s, order)[order] >= length
    shares[:-1] |= shares[1:]
    hit = np.zeros(len(s), bool)
    hit[order] = shares
    return [runs_of(np.ones(n - length + 1, bool) if again else hit[a:a + n - length + 1], length)
            for a, n, again in zip(starts.tolist(), sizes.tolist(), repeated)]


def _with_spans(docs: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """``rows`` (a table of ``docs`` with row numbers) with the repeated spans of each text."""
    spans = repeated_spans(numbered(docs), Unit(length, min(ANCHOR, length)),
                           lambda texts, repeated: repeated_windows(texts, repeated, length))
    return rows.join(spans, "_row", "left")


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text without its repeated strings.

    A byte of the UTF-8 text is removed if it lies in a string of ``length``
    bytes that also starts at any other place of the corpus.  Both are judged on
    the input.  Returns a row per row of ``docs`` (a repeated row is a repeated
    text): doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the rest.  NULL counts as the empty text; other columns are
    not read.
    """
    def run(batches):
        for part in slices(batches):
            out = {"doc_id": part["doc_id"], "n_bytes": [], "n_removed": [], "n_spans": [],
                   "kept_sha256": []}
            for i, text in enumerate(part["text"].cast(pa.binary()).to_pylist()):
                data = np.frombuffer(text, np.uint8)
                gone, runs = covered(part["spans"], i, len(data))
                for name, value in (("n_bytes", len(data)), ("n_removed", int(gone.sum())),
                                    ("n_spans", runs),
                                    ("kept_sha256", hashlib.sha256(data[~gone]).hexdigest())):
                    out[name].append(value)
            yield record_batch(out, {"doc_id": pa.int64(), "n_bytes": pa.int64(),
                                     "n_removed": pa.int64(), "n_spans": pa.int64(),
                                     "kept_sha256": pa.string()})

    return _with_spans(docs, numbered(docs), length).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts have lost their repeated strings.

    Characters go only as a whole.  An ``n_chars`` column is brought up to date.
    NULL texts stay NULL; a text that repeats altogether becomes empty.
    """
    schema = docs.schema

    def run(batches):
        for part in slices(batches):
            texts, row = [], part["row"]
            for i, text in enumerate(row.field("text").to_pylist()):
                gone, runs = covered(part["spans"], i, len((text or "").encode()))
                if runs:
                    data = np.frombuffer(text.encode(), np.uint8)
                    first = np.flatnonzero((data & 0xC0) != 0x80)  # where characters start
                    kept = ~np.logical_and.reduceat(gone, first)
                    text = data[np.repeat(kept, np.diff(np.append(first, len(data))))].tobytes().decode()
                texts.append(text)
            columns = {name: row.field(name) for name in schema.names} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts],
                                              row.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("_row"))
    return _with_spans(docs, rows, length).mapInArrow(run, schema)


def deduplicate_strings(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return repeated_strings(read_table(spark, base, "documents"))
