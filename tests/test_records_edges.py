"""Record parsing on deliveries with no, with only and with odd malformed lines."""

import pytest

from collocate.sources.records import save_parsed
from collocate.sources.stage_tsv import read_stage_tsv


def _save(spark, work_dir, value, **options):
    # Invented records, some of them damaged on purpose.
    records = spark.createDataFrame([(0, "eng", "1gram", "f1", value)],
                                    "rec_key bigint, lang string, corpus string, shard string, value string")
    parsed, bad = save_parsed(records, f"{work_dir}/out", **options)
    return [(r.gram, r.year, r.occurrences) for r in parsed.collect()], [r.text for r in bad.collect()]


@pytest.mark.parametrize("strict", [False, True])
def test_clean_delivery_has_an_empty_quarantine(spark, work_dir, strict):
    assert _save(spark, work_dir, "new\t1990\t12", strict=strict) == ([("new", 1990, 12)], [])


def test_only_malformed_lines(spark, work_dir):
    assert _save(spark, work_dir, "new\t19x0\t12") == ([], ["new\t19x0\t12"])


def test_carriage_return_is_no_digit(spark, work_dir):
    assert _save(spark, work_dir, "new\t1990\t12\r") == ([], ["new\t1990\t12\r"])


def test_plain_stage_files_of_one_language(spark, work_dir):
    for name, line in (("a", "new york\t199\t10 20 null 1000"), ("b", "null x\t199\t1 2 3 4")):
        spark.createDataFrame([(line,)], "value string").write.text(f"{work_dir}/{name}")
    rows = read_stage_tsv(spark, [f"{work_dir}/a", f"{work_dir}/b"], "stats", lang="eng").collect()
    assert sorted(tuple(r) for r in rows) == [("eng", 199, "new", "york", 10, 20, None, 1000),
                                              ("eng", 199, "null", "x", 1, 2, 3, 4)]
