"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has a useful property: the last token of the encoding of a
prefix is unique, and an encoding stays valid when a token is appended exactly
if the two tokens at the seam are *compatible*, that is, if no merge rule would
have joined material across the seam before both tokens were complete.  So one
pass over a word suffices: an automaton that knows the longest suffix read so
far which starts some token lists every token that may end here; the one that
is compatible with the last token of the prefix before it is stored.  Following
those entries back from the end of the word yields the ids.

Words are encoded once per batch and in sorted order, so that words with a
common beginning share the entries of its prefixes.
"""

from __future__ import annotations

import hashlib
import json
import math
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from collocate.llm.arrays import SYMBOLS, byte_class, find_words, range_hashes, running_sums, text_bytes
from collocate.llm.text import id_and_text, kept, read_table, record_batch, slices, tokenizer_json

VOCABULARY = "word_bpe_49k.json"
#: The last symbol of a word is another symbol than the same byte inside a word.
WORD_END = 0x1000
#: Entries kept of each lookup table of a task before it forgets some.
CACHE_ENTRIES = 1_000_000
#: Texts are cut into pieces at spaces and line feeds, and between bytes of the kinds 1 and 2.
PIECE_BYTES = ~byte_class([(10, 10), (32, 32)])
KIND = (byte_class([(48, 57), (65, 90), (97, 122)]) + 2 * byte_class([(ord(c), ord(c)) for c in ".,;:!?()-"])
        ).astype(np.uint8)
#: White space, and characters that count as such in some versions of Unicode.
BLANK = regex.compile(r"[\s\x00-\x20\x7f-\xa0\u180e\u200b-\u200f\u2060\ufeff]")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of text that are encoded at once.
SLICE_BYTES = 1 << 20


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    symbol = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbol[b] for b in range(256)]


class WordEncoder:
    """Encodes and decodes with a byte-level vocabulary whose tokens mark word ends.

    ``spec`` is the text of a tokenizer file with NFC, white-space and lower-case
    normalization, a pattern for words and a merge list.  Without ``matching`` it
    only normalizes, splits and decodes.
    """

    def __init__(self, spec: str, matching: bool = True):
        data = json.loads(spec)
        model = data["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.split_special = regex.compile(
            "(" + "|".join(regex.escape(s) for s in self.special) + ")") if self.special else None
        first = data["pre_tokenizer"]["pretokenizers"][0]
        self.pattern = regex.compile(first["pattern"]["Regex"])
        # Which letters there are depends on the version of Unicode, so the library itself
        # splits what is not ASCII.
        self.library = Tokenizer.from_str(json.dumps(data | {
            "added_tokens": [], "pre_tokenizer": first, "post_processor": None, "decoder": None,
            "truncation": None, "padding": None,
            "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.strings = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.strings[i] = token
        symbols = _byte_symbols()
        self.symbols = dict(enumerate(symbols))

        if matching:
            self._prepare_matching(model["merges"], vocab, suffix, symbols)

    def _prepare_matching(self, merges, vocab: dict[str, int], suffix: str,
                          symbols: list[str]) -> None:
        self.merge: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merge[a, b] = rank
            self.halves[whole] = a, b, rank
        spelled = {}
        for symbol in symbols:
            spelled[vocab[symbol]] = symbol
            spelled[vocab[symbol + suffix]] = chr(ord(symbol) + WORD_END)
        for whole, (a, b, _) in self.halves.items():  # in merge order: the halves come first
            spelled[whole] = spelled[a] + spelled[b]
        self.tokens = {text: i for i, text in spelled.items()}
        self.starts = {text[:n] for text in self.tokens for n in range(len(text) + 1)}
        self.steps: dict[str, tuple[str, tuple[tuple[int, int], ...]]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict[int, list], dict[int, list]] = {}, {}

    def _step(self, key: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """The automaton's state after ``key`` (a state and a symbol), and the
        tokens that end there as (id, length), longest first."""
        state = key
        while state not in self.starts:
            state = state[1:]
        ending = tuple((self.tokens[state[i:]], len(state) - i)
                       for i in range(len(state)) if state[i:] in self.tokens)
        if len(self.steps) >= CACHE_ENTRIES:
            self.steps.clear()
        self.steps[key] = state, ending
        return state, ending

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stood at one edge of a token while it was built, each
        with the rank of the merge that ended it."""
        known = self.edges[side].get(token)
        if known is None:
            known, piece = [(token, math.inf)], token
            while piece in self.halves:
                until = self.halves[piece][2]
                piece = self.halves[piece][side]
                known.append((piece, until))
            self.edges[side][token] = known
        return known

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge crosses the seam.  Of equal merges the left one goes first."""
        merge, edge = self.merge, self._edge(right, 0)
        good = not any((a, b) in merge and merge[a, b] < a_until and merge[a, b] <= b_until
                       for a, a_until in self._edge(left, 1) for b, b_until in edge)
        if len(self.pairs) >= CACHE_ENTRIES:
            self.pairs.clear()
        self.pairs[left, right] = good
        return good

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids (little-endian unsigned 32-bit) of normalized words, by word."""
        out: dict[str, bytes] = {}
        symbols, steps, pairs = self.symbols, self.steps, self.pairs
        before, states, last, length = "", [""], [-1], [0]
        for word in sorted(words):
            spelled = word if word.isascii() and word.isprintable() else (
                word.encode().decode("latin-1").translate(symbols))
            spelled = spelled[:-1] + chr(ord(spelled[-1]) + WORD_END)
            same, most = 0, min(len(spelled), len(before))
            while same < most and spelled[same] == before[same]:
                same += 1
            del states[same + 1:], last[same + 1:], length[same + 1:]
            state = states[-1]
            for j in range(same, len(spelled)):
                key = state + spelled[j]
                state, ending = steps.get(key) or self._step(key)
                for token, size in ending:
                    left = last[j + 1 - size]
                    if left < 0:
                        break
                    good = pairs.get((left, token))
                    if good or good is None and self._compatible(left, token):
                        break
                states.append(state)
                last.append(token)
                length.append(size)
            before, at, ids = spelled, len(spelled), array("I")
            while at:
                ids.append(last[at])
                at -= length[at]
            ids.reverse()
            out[word] = ids.tobytes()
        return out

    def split(self, text: str) -> list[str]:
        """The normalized words and the special tokens of a text, in order."""
        if self.split_special and "<" in text:
            pieces = self.split_special.split(text)
            if len(pieces) > 1:
                return [w for piece in pieces for w in
                        ([piece] if piece in self.special else self.split(piece))]
        if text.isascii():
            return self.pattern.findall(text.lower())
        text = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def split_all(self, pieces: list[str]) -> list[list[str]]:
        """``split`` for many short pieces: those without white space are split together."""
        out: list[list[str]] = [[]] * len(pieces)
        together = []
        for i, piece in enumerate(pieces):
            if piece.isascii():
                out[i] = [piece] if piece.isalpha() and piece.islower() else self.split(piece)
            elif "<" in piece or BLANK.search(piece):
                out[i] = self.split(piece)
            else:
                together.append(i)
        if together:
            text = self.library.normalizer.normalize_str(" ".join([pieces[i] for i in together]))
            place, end, words = iter(together), -1, []
            for word, (start, stop) in self.library.pre_tokenizer.pre_tokenize_str(text):
                if start != end:  # after a space the next piece begins
                    words = out[next(place)] = []
                words.append(word)
                end = stop
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return next(PieceTable(self, self.encode_words).encode(pa.array([text])))

    def special_words(self) -> dict[str, bytes]:
        """Ids of the special tokens, by token."""
        return {s: array("I", [i]).tobytes() for s, i in self.special.items()}

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, special ones included, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


class PieceTable:
    """Ids of whole texts from ids of their distinct pieces.

    No word spans a space or a line feed, nor a place where a letter or digit and a
    stop or bracket meet, so texts are cut there.  Pieces are known by their hashes.
    Each distinct one is split into words once, and ``encode_words`` gets those.
    When the table is full, the pieces that fewest slices of texts had are forgotten.
    """

    def __init__(self, encoder: WordEncoder, encode_words):
        self.encoder, self.encode_words = encoder, encode_words
        self.keys = np.zeros(0, np.uint64)  # sorted; the arrays below go with it
        self.start, self.size, self.used = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, "<u4")
        self.words: dict[str, bytes] = {}

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Add the ids of new pieces."""
        if len(self.words) > CACHE_ENTRIES // 4:
            self.words.clear()
        split = self.encoder.split_all(b"\n".join(pieces).decode().split("\n"))
        known = self.words
        known |= self.encoder.special_words()
        known |= self.encode_words(set(chain.from_iterable(split)).difference(known))
        found = [known[words[0]] if len(words) == 1 else b"".join([known[word] for word in words])
                 for words in split]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        start = np.cumsum(size) - size + len(self.ids)
        self.ids = np.append(self.ids, np.frombuffer(b"".join(found), "<u4"))
        order = np.argsort(joined := np.append(self.keys, keys), kind="stable")
        self.keys = joined[order]
        self.start, self.size = np.append(self.start, start)[order], np.append(self.size, size)[order]
        self.used = np.append(self.used, np.zeros(len(keys), np.int64))[order]

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.used, kind="stable")[:CACHE_ENTRIES // 2])
        self.ids = self.ids[places(self.start[kept], self.size[kept])]
        self.keys, self.size, self.used = self.keys[kept], self.size[kept], self.used[kept] // 2
        self.start = np.cumsum(self.size) - self.size

    def encode(self, column: pa.Array):
        """The ids of each text of a column without NULLs, in order."""
        if len(self.keys) > CACHE_ENTRIES:
            self._forget()
        data, texts = text_bytes(column)
        # The strings of special tokens count only as they are written.
        lower = data if b"<|" in data.tobytes() else LOWER[data]
        starts, ends, _ = find_words(data, texts, PIECE_BYTES)
        kind = KIND[data]
        cuts = np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1
        cuts = np.setdiff1d(cuts, texts, assume_unique=True)  # find_words has cut there
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        keys, first, piece = np.unique(range_hashes(running_sums(SYMBOLS[lower]), starts, ends),
                                       return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[at.clip(max=len(self.keys) - 1)] != keys if len(self.keys)
                             else np.ones(len(keys), bool))
        if len(new):
            text = lower.tobytes()
            self._learn(keys[new], [text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.keys, keys)
        self.used[at] += 1
        size = self.size[at][piece]
        ids = self.ids[places(self.start[at][piece], size)]
        until = np.append(0, np.cumsum(size))[np.searchsorted(starts, texts)].tolist()
        for a, b in zip(until, until[1:]):
            yield ids[a:b]


def places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def piece_table(spec: str) -> PieceTable:
    """One encoder and its tables for all encoding tasks of a Python worker."""
    def make():
        encoder = WordEncoder(spec)
        return PieceTable(encoder, encoder.encode_words)

    return kept(("matched pieces", spec), make)


def bpe_round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns doc_id, ids (binary: little-endian unsigned 32-bit) and decoded for
    every row of ``docs``; repeated rows give repeated results and columns other
    than doc_id and text are not read.  NULL and empty texts have no ids and
    decode to the empty text.  Texts are handled one by one within a task, so
    the memory needed is that of a slice of rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # one vocabulary file: a few MB

    def run(batches):
        table = piece_table(shared.value)
        decode = table.encoder.decode
        for part in slices(batches, SLICE_BYTES, keep=True):
            ids = list(table.encode(part["text"]))
            yield record_batch({"doc_id": part["doc_id"], "ids": [i.tobytes() for i in ids],
                                "decoded": [decode(i) for i in ids]},
                               {"doc_id": pa.int64(), "ids": pa.binary(), "decoded": pa.string()})

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids binary, decoded string")


def bpe_digests(docs: DataFrame, spec: str) -> DataFrame:
    """``bpe_round_trip`` reduced within its task to doc_id, n_tokens, ids_sha256
    and decoded_sha256, so that ids and texts need not leave the Python worker."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches):
        table = piece_table(shared.value)
        decode = table.encoder.decode
        for part in slices(batches, SLICE_BYTES, keep=True):
            counts, of_ids, of_text = [], [], []
            for ids in table.encode(part["text"]):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(decode(ids).encode()).hexdigest())
            yield record_batch({"doc_id": part["doc_id"], "n_tokens": counts,
                                "ids_sha256": of_ids, "decoded_sha256": of_text},
                               {"doc_id": pa.int64(), "n_tokens": pa.int64(),
                                "ids_sha256": pa.string(), "decoded_sha256": pa.string()})

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return bpe_digests(read_table(spark, base, "documents"), tokenizer_json(VOCABULARY, tokenizers))
