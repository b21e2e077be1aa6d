"""Toxicity with a chain of linear classifiers.

The categories are predicted one after another.  Each model sees the words of a
text and the probabilities that the models before it gave.  For training, those
probabilities come from models that did not see the text (out-of-fold), so that
a later model learns how far the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.arrays import (SYMBOLS, byte_class, find_words, range_hashes, running_sums,
                                  text_bytes)
from collocate.llm.text import id_and_text, read_table, record_batch, slices

#: The label columns in the order of the chain; the last one decides.
CATEGORIES = ("quality", "toxic")
#: Labelled texts that the models are fitted on, chosen by a hash of doc_id.
TRAINING_ROWS = 10_000
#: Words in fewer of those texts are not looked at.
FEWEST = 3
#: Words that a model weighs: those whose presence depends most on the label.
WORDS = 256
FOLDS = 3
#: The first bytes of a word, which stand for its stem.
STEM_BYTES = 5
#: Strength of the pull of the weights towards zero.
PENALTY = 1.0
#: A text is toxic from this probability on.
THRESHOLD = 0.5

#: Bytes of text that are looked at together; arrays of several times their size are made.
SLICE_BYTES = 1 << 20
LETTERS = byte_class([(0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts (letters A-Z in either case) and one for each
    word's stem, and their text's place.  A stem covers word forms not seen in training."""
    data, texts = text_bytes(column)
    starts, ends, before = find_words(data, texts, LETTERS)
    sums = running_sums(SYMBOLS[LOWER[data]])
    words = range_hashes(sums, starts, ends)
    stems = range_hashes(sums, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1)
    return (np.stack([words, stems], axis=1).ravel(),
            np.repeat(np.arange(len(texts) - 1), 2 * np.diff(before)))


def presence(vocabulary: np.ndarray, hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """A row per text that says which words of the sorted vocabulary it has."""
    found = np.zeros((n, len(vocabulary)), np.float32)
    if len(vocabulary) and len(hashes):
        place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
        hit = vocabulary[place] == hashes
        found[text[hit], place[hit]] = 1
    return found


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling_words(words: np.ndarray, place: np.ndarray, text: np.ndarray, label: np.ndarray,
                   rows: np.ndarray) -> np.ndarray:
    """The sorted hashes of the words with the highest chi-squared among ``rows``.
    ``place`` and ``text`` say which of the words are in which texts."""
    used = np.zeros(len(label), bool)
    used[rows] = True
    keep = used[text]
    place = place[keep]
    having = np.bincount(place, minlength=len(words)).astype(float)
    positive = np.bincount(place, weights=label[text[keep]], minlength=len(words))
    total, of_label = len(rows), label[rows].sum()
    expected = having * of_label / max(total, 1)
    spread = expected * (1 - of_label / max(total, 1)) * (1 - having / max(total, 1))
    score = (positive - expected) ** 2 / np.maximum(spread, 1e-9)
    score[having < FEWEST] = 0
    best = np.argsort(-score, kind="stable")[:WORDS]
    return np.sort(words[best[score[best] > 0]])


def _fit(features: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the last one constant, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)]).astype(np.float64)
    pull = np.full(x.shape[1], PENALTY)
    pull[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    if not label.any():  # nothing to learn from: never this category
        weights[-1] = -30
        return weights
    for _ in range(12):
        p = _probability(x @ weights)
        slope = x.T @ (p - label) + pull * weights
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(pull), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Chain:
    """For each category its name, its words (sorted hashes) and its weights: of the
    words, of the probabilities before it, and a constant."""

    models: list[tuple[str, np.ndarray, np.ndarray]]

    def predict(self, hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """The probability of each category (columns) for ``n`` texts."""
        found = np.zeros((n, 0))
        for _, words, weights in self.models:
            features = np.hstack([presence(words, hashes, text, n), found])
            found = np.hstack([found, _probability(features @ weights[:-1] + weights[-1])[:, None]])
        return found


def fit_chain(hashes: np.ndarray, text: np.ndarray, labels: dict[str, np.ndarray]) -> Chain:
    """Fit the chain on texts given by their distinct words; labels are 0 or 1."""
    n = len(next(iter(labels.values())))
    words, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    frequent = count >= FEWEST
    keep = frequent[place]
    vocabulary, text = words[frequent], text[keep]
    place = (np.cumsum(frequent) - 1)[place[keep]].astype(np.int32)
    hashes = vocabulary[place]
    del words, count, keep
    fold = np.arange(n) % FOLDS
    earlier, models = np.zeros((n, 0)), []
    for name, label in labels.items():
        label = label.astype(float)
        unseen = np.zeros(n)
        for k in range(FOLDS):
            rest, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            words = _telling_words(vocabulary, place, text, label, rest)
            features = np.hstack([presence(words, hashes, text, n), earlier])
            weights = _fit(features[rest], label[rest])
            unseen[held] = _probability(features[held] @ weights[:-1] + weights[-1])
        words = _telling_words(vocabulary, place, text, label, np.arange(n))
        models.append((name, words, _fit(np.hstack([presence(words, hashes, text, n), earlier]),
                                         label)))
        earlier = np.hstack([earlier, unseen[:, None]])
    return Chain(models)


def learn_toxicity(docs: DataFrame, labels: DataFrame,
                   categories: tuple[str, ...] = CATEGORIES,
                   rows: int = TRAINING_ROWS) -> Chain:
    """Fit the chain on at most ``rows`` labelled documents.

    Rows of ``labels`` where a category is NULL are left out.  Without any
    toxic document among them nothing is toxic.
    """
    chosen = (labels.where(" and ".join(f"{c} is not null" for c in ["doc_id", *categories]))
              .select("doc_id", *[F.col(c).cast("long").alias(c) for c in categories])
              .orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(rows))

    def words(batches):
        for part in slices(batches, SLICE_BYTES):
            hashes, text = word_hashes(part["text"])
            cut = np.searchsorted(text, np.arange(part.num_rows + 1))
            yield record_batch(
                {"words": [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(cut, cut[1:])],
                 **{c: part[c] for c in categories}},
                {"words": pa.list_(pa.int64()), **{c: pa.int64() for c in categories}})

    sample = (id_and_text(docs).join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
              .mapInArrow(words, "words array<long>, " + ", ".join(f"{c} long" for c in categories))
              .toArrow())
    lists = sample["words"].combine_chunks()
    text = np.repeat(np.arange(len(sample)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit_chain(lists.flatten().to_numpy().view(np.uint64), text.astype(np.int64),
                     {c: sample[c].to_numpy() for c in categories})


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, toxic and toxic_score (the last category's probability) of every row.

    NULL and empty texts have no words; they are never toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # a few hundred words per category

    def run(batches):
        for part in slices(batches, SLICE_BYTES):
            score = _scores(part["text"], shared.value)
            yield record_batch({"doc_id": part["doc_id"], "toxic": score >= THRESHOLD,
                                "toxic_score": score},
                               {"doc_id": pa.int64(), "toxic": pa.bool_(),
                                "toxic_score": pa.float64()})

    return id_and_text(docs).mapInArrow(run, "doc_id long, toxic boolean, toxic_score double")


def _scores(column: pa.Array, chain: Chain) -> np.ndarray:
    hashes, text = word_hashes(column)
    score = chain.predict(hashes, text, len(column))[:, -1]
    return np.where(np.bincount(text, minlength=len(column)) > 0, score, 0.0)


def drop_toxic(docs: DataFrame, chain: Chain) -> DataFrame:
    """The rows of ``docs``, with all columns, that are not toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:  # the other columns stay where they are
        rows = pa.RecordBatch.from_arrays([texts.fill_null("")], names=["text"])
        scores = [_scores(part["text"], shared.value) for part in slices([rows], SLICE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *scores]) < THRESHOLD)

    return docs.where(clean(F.col("text").cast("string")))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Whether each document is toxic, learnt from the labelled ones."""
    docs = read_table(spark, base, "documents")
    return score_toxicity(docs, learn_toxicity(docs, read_table(spark, base, "labels")))
