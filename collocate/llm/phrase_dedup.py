"""Remove recurring phrases with Aho-Corasick automata.

Stretches of text that may recur meet in shards (see ``repeats``).  In each shard
the windows of words that occur more than once are confirmed, joined into
recurring passages, and compiled into an automaton.  Streaming the shard's text
through it locates every occurrence of every passage at once.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from collocate.llm.arrays import byte_class, find_words, mix, powers, running_sums, text_bytes
from collocate.llm.repeats import Unit, covered, numbered, repeated_spans, runs_of
from collocate.llm.text import read_table, record_batch, slices

#: Consecutive words that must not occur twice.
LENGTH = 35
#: Words of the anchors that bring recurring phrases together.
ANCHOR = 12
#: Words are runs of anything but spaces and the control characters 9 to 13.
WORD_BYTES = byte_class([(0, 8), (14, 31), (33, 255)])
#: Code points that stand for words, without the surrogates.
FIRST_LETTER, SURROGATES = 1, (0xD800, 0xE000)


def _letter(number: int) -> str:
    code = number + FIRST_LETTER
    return chr(code if code < SURROGATES[0] else code + SURROGATES[1] - SURROGATES[0])


def recurring_phrases(texts: list[bytes], repeated: list[bool], length: int) -> list[list]:
    """For each text, the stretches of words covered by ``length`` words that start at
    another place too; a text marked as repeated occurs elsewhere as a whole."""
    words = [text.translate(_SPACES).split(b" ") for text in texts]
    words = [[w for w in of if w] for of in words]
    letters: dict[bytes, str] = {}
    for of in words:
        for word in of:
            if word not in letters:
                letters[word] = _letter(len(letters))
    spelled = ["".join(map(letters.__getitem__, of)) for of in words]

    # Confirm the windows that occur twice, and join neighbours into passages.
    sizes = np.array([len(s) for s in spelled])
    starts = np.cumsum(sizes) - sizes
    joined = np.frombuffer("".join(spelled).encode("utf-32-le"), "<u4").astype(np.uint64)
    sums = running_sums(mix(joined))
    hashes = mix((sums[length:] - sums[:-length]) * powers(len(sums))[1, :len(sums) - length])
    whole = np.zeros(len(joined) + 1, np.int64)
    np.add.at(whole, starts, 1)
    np.add.at(whole, starts + np.maximum(sizes - length + 1, 0), -1)
    at = np.flatnonzero(np.cumsum(whole[:-1]) > 0)  # windows within one text
    _, place, n = np.unique(hashes[at], return_inverse=True, return_counts=True)
    twice = np.zeros(len(joined), bool)
    twice[at] = n[place] > 1

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for text, a, again in zip(spelled, starts.tolist(), repeated):
        hits = np.ones(len(text) - length + 1, bool) if again else twice[a:a + len(text) - length + 1]
        for first, end in runs_of(hits, length):
            automaton.add_word(text[first:end])
    if not len(automaton):
        return [[] for _ in texts]
    automaton.make_automaton()

    found = []
    for text in spelled:
        hits = np.zeros(len(text), bool)
        for last, size in automaton.iter(text):
            hits[last + 1 - size:last + 2 - length] = True
        found.append(runs_of(hits, length))
    return found


_SPACES = bytes(b if WORD_BYTES[b] else 32 for b in range(256))


def recurring_words(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text without its recurring phrases.

    A word is removed if it lies in ``length`` consecutive words of a text that
    also start, in the same order, at any other place of the corpus.  Both are
    judged on the input.  Returns a row per row of ``docs`` (a repeated row is a
    repeated text): doc_id, n_words, n_removed and kept_sha256 of the other words,
    joined by single spaces.  NULL and empty texts have no words; other columns
    are not read.
    """
    rows = numbered(docs)
    spans = repeated_spans(rows, Unit(length, min(ANCHOR, length), WORD_BYTES),
                           lambda texts, repeated: recurring_phrases(texts, repeated, length))

    def run(batches):
        for part in slices(batches):
            out = {"doc_id": part["doc_id"], "n_words": [], "n_removed": [], "kept_sha256": []}
            for i in range(part.num_rows):
                data, texts = text_bytes(part["text"].slice(i, 1))
                starts, ends, _ = find_words(data, texts, WORD_BYTES)
                gone, _ = covered(part["spans"], i, len(starts))
                text, keep = data.tobytes(), ~gone
                kept = b" ".join([text[a:b] for a, b in zip(starts[keep].tolist(),
                                                            ends[keep].tolist())])
                out["n_words"].append(len(starts))
                out["n_removed"].append(int(gone.sum()))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            yield record_batch(out, {"doc_id": pa.int64(), "n_words": pa.int64(),
                                     "n_removed": pa.int64(), "kept_sha256": pa.string()})

    return rows.join(spans, "_row", "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def deduplicate_phrases(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document recur elsewhere, and a digest of the rest."""
    return recurring_words(read_table(spark, base, "documents"))
