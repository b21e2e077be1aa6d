"""Learning jobs: held-out accuracy, vector similarity and phrase merging."""

import os

import numpy as np

from collocate.operators import learning


def test_words_with_the_same_contexts_get_close_vectors(spark):
    # Invented pairs: "cat" and "dog" share every partner, "car" has others.
    rows = []
    for w in ("cat", "dog"):
        rows += [("eng", w, f"x{i}", 1.0 + (i % 3)) for i in range(12)]
        rows += [("eng", f"y{i}", w, 1.0 + (i % 2)) for i in range(12)]
    rows += [("eng", "car", f"z{i}", 2.0) for i in range(12)]
    ppmi = spark.createDataFrame(rows, "lang string, w1 string, w2 string, pmi double")
    vec = {r.word: np.array(r.vector) for r in learning.word_vectors(ppmi, rank=4).collect()}

    def cos(a, b):
        return float(vec[a] @ vec[b] / (np.linalg.norm(vec[a]) * np.linalg.norm(vec[b])))
    assert cos("cat", "dog") > 0.9
    assert cos("cat", "dog") > cos("cat", "car") + 0.3


def _files(folder):
    return sum(len(names) for _, _, names in os.walk(folder))
