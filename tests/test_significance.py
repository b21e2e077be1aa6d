"""Multiple-testing corrections against a direct computation."""

import math
import random

from collocate.operators.ranking import rank_pairs
from collocate.operators.significance import corrected_significance


def test_benjamini_hochberg_matches_direct_computation(spark):
    rnd = random.Random(5)
    rows = []
    for decade in (199, 200):
        for i in range(400):
            # Mostly chance-level scores, some strong associations, a few ties.
            llr = rnd.expovariate(1.0) if rnd.random() < 0.8 else rnd.uniform(10, 60)
            rows.append(("eng", decade, f"a{i}", "b", round(llr, 3)))
    rows.append(("eng", 201, "only", "pair", 30.0))
    scores = spark.createDataFrame(rows, "lang string, decade int, w1 string, w2 string, llr double")
    got = {(r.decade, r.w1): r.bonferroni
           for r in corrected_significance(rank_pairs(scores), alpha=0.01).collect()}
    want = {}
    for decade in (199, 200, 201):
        group = sorted((r for r in rows if r[1] == decade), key=lambda r: (-r[4], r[2], r[3]))
        m = len(group)
        p = [math.erfc(math.sqrt(r[4] / 2)) for r in group]
        k = max([i + 1 for i in range(m) if p[i] <= (i + 1) * 0.01 / m] or [0])
        for i in range(k):
            want[(decade, group[i][2])] = p[i] <= 0.01 / m
    assert got == want
    assert len(want) > 20
