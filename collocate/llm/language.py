"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the n-grams that are typical of it.  The
filters are stored side by side: a slot is a mask with one bit per language, so
the masks at an n-gram's slots, combined with AND, name all languages that
contain it at once.  A text goes to the language with the most n-grams after the
hits that a filter gives by chance are taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.llm.arrays import mix
from collocate.llm.text import id_and_text, read_table, record_batch, slices

UNDETERMINED = "und"
#: Letters in an n-gram; a word's edge counts as one.
N = 4
#: Labelled texts per language that the filters are learnt from.  Up to 1,000, every task
#: sends only its own first ones.
TEXTS_PER_LANGUAGE = 1_000
#: N-grams per language in the filters, the most frequent ones first.
GRAMS_PER_LANGUAGE = 50_000
#: An n-gram is typical of a language where its share is at least this part of
#: its share in the language that uses it most.
TYPICAL = 0.25
#: Slots of the filters, and slots that an n-gram sets.
SLOTS, HASHES = 1 << 20, 2

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for what is no letter."""
    global _letters
    if _letters is None:
        table = np.zeros(0x110000, np.uint32)
        for i in range(0x110000):
            if chr(i).isalpha():
                table[i] = ord(chr(i).lower()[0])
        _letters = table
    return _letters


def letter_grams(texts: list[str], n: int = N) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts, the text of each, and each text's letters.

    An n-gram lies within a word and the gaps beside it; all gaps are alike.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    joined = "".join([f" {text} " for text in texts])
    codes = _letter_table()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    text = np.repeat(np.arange(len(texts)), sizes)
    letters = np.bincount(text[codes > 0], minlength=len(texts))
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0  # one gap after a word is enough
    keep[0] = True
    codes, text = codes[keep].astype(np.uint64), text[keep]
    if len(codes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), letters
    grams = codes[:len(codes) - n + 1].copy()
    whole = text[n - 1:] == text[:len(text) - n + 1]
    for i in range(1, n):
        part = codes[i:len(codes) - n + 1 + i]
        grams = grams * np.uint64(0x110000 | 1) + part
        if i < n - 1:
            whole &= part > 0
    return mix(grams[whole]), text[:len(whole)][whole], letters


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(20 * i)) & np.uint64(SLOTS - 1)).astype(np.int64)
            for i in range(HASHES)]


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray   # (slots, 64-bit words of the mask)
    chance: np.ndarray  # for each language, the share of foreign n-grams that it seems to contain

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        masks = np.zeros((SLOTS, max(1, -(-len(languages) // 64))), np.uint64)
        chance = np.zeros(len(languages))
        for i, language in enumerate(languages):
            bit = np.uint64(1) << np.uint64(i % 64)
            for slots in _slots(grams[language]):
                masks[slots, i // 64] |= bit
            chance[i] = np.mean((masks[:, i // 64] & bit) > 0) ** HASHES
        return cls(languages, masks, chance)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text, and its share of the n-grams that any language has."""
        grams, text, letters = letter_grams(texts)
        first, *rest = _slots(grams)
        masks = self.masks[first]
        for slots in rest:
            masks &= self.masks[slots]
        total = np.bincount(text, minlength=len(texts))
        counts = np.empty((len(self.languages), len(texts)))
        for i, by_chance in enumerate(self.chance):
            has = (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            hits = np.bincount(text, weights=has, minlength=len(texts))
            counts[i] = np.maximum(0, (hits - by_chance * total) / max(1 - by_chance, 1e-9))
        best = counts.argmax(0) if self.languages else np.zeros(len(texts), np.int64)
        top = counts.max(0, initial=0)
        share = np.divide(top, counts.sum(0), out=np.zeros(len(texts)), where=top > 0)
        known = (letters > 0) & bool(self.languages)
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                np.where(known, share, 0.0).tolist())


def learn_filters(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                  grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Filters from rows of doc_id, text and lang; rows without text or lang are left out.

    Uses at most ``texts_per_language`` rows of each language, chosen by a hash of
    doc_id, and keeps at most ``grams_per_language`` n-grams of each.
    """
    ids = (labelled.where("text is not null and lang is not null")
           .select("doc_id", "lang", F.xxhash64("doc_id").alias("_order")))
    chosen = (ids.withColumn("_n", F.row_number().over(
                  Window.partitionBy("lang").orderBy("_order", "doc_id")))
              .where(F.col("_n") <= texts_per_language).select("doc_id").distinct())

    def count(batches):
        for part in slices(batches):
            by_language: dict[str, list[str]] = {}
            for text, language in zip(part["text"].to_pylist(), part["lang"].to_pylist()):
                by_language.setdefault(language, []).append(text)
            for language, texts in by_language.items():
                grams, n = np.unique(letter_grams(texts)[0], return_counts=True)
                yield record_batch({"lang": [language] * len(grams), "gram": grams.view(np.int64),
                                    "n": n}, {"lang": pa.string(), "gram": pa.int64(),
                                              "n": pa.int64()})

    # At most texts_per_language rows of each language: small enough to broadcast.
    texts = (labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
             .join(F.broadcast(chosen), "doc_id", "left_semi"))
    counts = (texts.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # A language has a bounded number of texts here, so its n-grams fit a window.
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    typical = (counts.withColumn("share", share)
               .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
               .where(F.col("share") >= TYPICAL * F.col("most"))
               .withColumn("_n", F.row_number().over(
                   Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
               .where(F.col("_n") <= grams_per_language))
    found = typical.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilters.of({r["lang"]: np.array(r["grams"], np.int64).view(np.uint64)
                               for r in found})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row, from its whole text alone.

    Texts that are NULL or have no letters are ``und`` with score 0.  A text
    whose n-grams no language has gets the first language, also with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # SLOTS masks: 8 MB

    def run(batches):
        for part in slices(batches, 2 << 20):
            languages, scores = shared.value.predict(part["text"].to_pylist())
            yield record_batch({"doc_id": part["doc_id"], "lang_pred": languages, "score": scores},
                               {"doc_id": pa.int64(), "lang_pred": pa.string(),
                                "score": pa.float64()})

    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document.  A fifth of them, chosen by the CRC-32 of
    the doc_id, is held out from learning and marked as such."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    filters = learn_filters(docs.where(~held_out))
    return (identify_languages(docs, filters)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
