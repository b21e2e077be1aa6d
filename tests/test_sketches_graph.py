"""Summaries against exact counts, and graph results against direct solutions."""

import collections
import random

import numpy as np
import pandas as pd
import pytest

from collocate.operators import graph


def _skewed_pairs(spark, n=40_000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One first word carries about a third of all rows.
        w1 = "Shat" if rnd.random() < 0.33 else f"a{rnd.randrange(200)}"
        w2 = f"b{int(rnd.paretovariate(1.2)) % 500}"
        rows.append(("eng", 199 + i % 2, w1, w2, rnd.choice([1, 1, 2, 5, 40])))
    return spark.createDataFrame(
        rows, "lang string, decade int, w1 string, w2 string, match_count bigint").repartition(6)


EDGES = [("eng", 199, "a", "b", 5.0), ("eng", 199, "b", "c", 1.0), ("eng", 199, "d", "d", 2.0),
         ("eng", 199, "e", "a", 3.0), ("eng", 200, "x", "y", 1.0), ("eng", 200, "y", "x", 4.0),
         ("eng", 200, "z", "w", 0.0)]


def _top(spark):
    return spark.createDataFrame(EDGES, "lang string, decade int, w1 string, w2 string, llr double")


def test_components(spark):
    got = {(r.decade, r.word): (r.component, r.size)
           for r in graph.connected_components(_top(spark)).collect()}
    assert got == {(199, "a"): ("a", 4), (199, "b"): ("a", 4), (199, "c"): ("a", 4),
                   (199, "e"): ("a", 4), (199, "d"): ("d", 1), (200, "x"): ("x", 2),
                   (200, "y"): ("x", 2), (200, "w"): ("w", 2), (200, "z"): ("w", 2)}


def _google_matrix_rank(edges):
    words = sorted({e[2] for e in edges} | {e[3] for e in edges})
    idx = {w: i for i, w in enumerate(words)}
    size = len(words)
    m = np.zeros((size, size))
    for _, _, a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    for j in range(size):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / size
    g = 0.85 * m + 0.15 / size
    vals, vecs = np.linalg.eig(g)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    return dict(zip(words, v / v.sum()))


def test_pagerank_is_the_stationary_vector(spark):
    got = collections.defaultdict(dict)
    for r in graph.pagerank(_top(spark)).collect():
        got[r.decade][r.word] = r.score
    for decade in (199, 200):
        want = _google_matrix_rank([e for e in EDGES if e[1] == decade])
        assert got[decade].keys() == want.keys()
        for w, s in want.items():
            assert got[decade][w] == pytest.approx(s, abs=1e-9)
