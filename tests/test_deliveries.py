"""Clean counts, handed-over runs and measures against values worked out by hand."""

import os

from collocate.operators import measures, quality
from collocate.plans.deliveries import finish_run
from tests.corpus import count_table


def test_copies_count_once(spark):
    one = count_table(spark, [("new", 1990, 3), ("new", 1990, 3), (" new", 1990, 3), ("new", 1990, 4),
                              ("new york", 1990, 1), ("new", None, 1), ("new", 1990, None)])
    late = count_table(spark, [("new", 1990, 3)], shard="f-001")
    rows = quality.with_reason(quality.tagged(one.union(late), count_table(spark, [("new  york", 1990, 2)])))
    clean = quality.clean_counts(rows.where("reason is null")).collect()
    assert {tuple(r) for r in clean} == {("eng", 1, "new", 1990, 10, 3, 2),
                                         ("eng", 2, "new york", 1990, 2, 1, 0)}
    assert sorted(r.reason for r in rows.where("reason is not null").collect()) == [
        "no count", "no year", "wrong number of words"]


def test_run_is_finished_from_plain_files(spark, work_dir):
    lines = {"a": "new\t199\t20\nyork\t199\t30\n", "b": '"\t199\t950\n', "pairs": "new york\t199\t10\n"}
    for name, text in lines.items():
        with open(os.path.join(work_dir, name), "w", encoding="utf-8") as file:
            file.write(text)
    top = finish_run(spark, {"eng": {"unigrams": [f"{work_dir}/a", f"{work_dir}/b"],
                                     "bigrams": [f"{work_dir}/pairs"]}}, f"{work_dir}/out").collect()
    assert [tuple(r)[:9] for r in top] == [("eng", 199, 1, "new", "york", 10, 20, 30, 1000)]
    assert round(top[0].llr, 6) == 46.496606


def test_separation_counts_ties_half(spark):
    rows = [("eng", "m", 3.0, 1), ("eng", "m", 1.0, 1), ("eng", "m", 1.0, 0), ("eng", "m", 2.0, 0),
            ("heb", "m", 1.0, 1)]
    labelled = spark.createDataFrame(rows, "lang string, measure string, value double, label int")
    got = {r.lang: (r.positives, r.negatives, r.auc) for r in measures.separation(labelled).collect()}
    assert got == {"eng": (2, 2, 0.625), "heb": (1, 0, None)}
