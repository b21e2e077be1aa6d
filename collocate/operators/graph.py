"""Word graphs of the top collocation lists: clusters and centrality.

Each (lang, decade) top list has at most k rows, so one list is a small,
bounded graph.  The graph algorithms run per list with ``applyInPandas``:
Spark shuffles the lists by (lang, decade) and every task solves many small
graphs, while the list size bound keeps each group small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

GROUP = ["lang", "decade"]
COMPONENT_SCHEMA = "lang string, decade int, word string, component string, size int"
PAGERANK_SCHEMA = "lang string, decade int, word string, score double"


def _components(edges: pd.DataFrame) -> pd.DataFrame:
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for w in pd.concat([edges["w1"], edges["w2"]]):
        parent.setdefault(w, w)
    for a, b in zip(edges["w1"], edges["w2"]):
        ra, rb = find(a), find(b)
        if ra != rb:
            # The smaller word (code-point order) becomes the root.
            if rb < ra:
                ra, rb = rb, ra
            parent[rb] = ra
    words = sorted(parent)
    roots = [find(w) for w in words]
    sizes = pd.Series(roots).value_counts()
    return pd.DataFrame({
        "lang": edges["lang"].iloc[0], "decade": edges["decade"].iloc[0], "word": words,
        "component": roots, "size": [int(sizes[r]) for r in roots]})


def connected_components(top: DataFrame) -> DataFrame:
    """Per (lang, decade): each word of the top list with the smallest word of
    its connected component (undirected; self-pairs add no link) and its size."""
    return (top.select(*GROUP, "w1", "w2")
            .groupBy(*GROUP).applyInPandas(_components, COMPONENT_SCHEMA))


DAMPING = 0.85


def _pagerank(edges: pd.DataFrame) -> pd.DataFrame:
    damping, tol, max_iter = DAMPING, 1e-13, 10_000
    words = sorted(set(edges["w1"]) | set(edges["w2"]))
    index = {w: i for i, w in enumerate(words)}
    size = len(words)
    src = edges["w1"].map(index).to_numpy()
    dst = edges["w2"].map(index).to_numpy()
    weight = edges["llr"].to_numpy(dtype=float)
    out_weight = np.bincount(src, weights=weight, minlength=size)
    dangling = out_weight <= 0
    share = np.where(out_weight[src] > 0, weight / np.where(out_weight[src] > 0,
                                                            out_weight[src], 1.0), 0.0)
    score = np.full(size, 1.0 / size)
    for _ in range(max_iter):
        passed = np.bincount(dst, weights=score[src] * share, minlength=size)
        spread = score[dangling].sum() / size
        new = (1.0 - damping) / size + damping * (passed + spread)
        done = np.abs(new - score).sum() < tol
        score = new
        if done:
            break
    return pd.DataFrame({"lang": edges["lang"].iloc[0], "decade": edges["decade"].iloc[0],
                         "word": words, "score": score})


def pagerank(top: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of every word in each (lang, decade) top list,
    edges w1 -> w2 weighted by llr; dangling words spread their score evenly."""
    return (top.select(*GROUP, "w1", "w2", "llr")
            .groupBy(*GROUP).applyInPandas(_pagerank, PAGERANK_SCHEMA))
