"""Physical plans: pushdown, pruning, bounded top-k and no Python in the hot path."""

import io
from contextlib import redirect_stdout

from collocate.plans.pipeline import CollocationPipeline
from collocate.plans.collocations import one_language_pipeline


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark, sf001):
    plan = _plan(CollocationPipeline.from_folder(spark, sf001).top())
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(year), IsNotNull(match_count)" in plan
    # Only the four columns the job needs are read from the count tables.
    assert "ReadSchema: struct<lang:string,gram:string,year:int,match_count:bigint>" in plan
    assert "BroadcastHashJoin" in plan


def test_one_language_filter_reaches_the_scan(spark, sf001):
    plan = _plan(one_language_pipeline(spark, sf001, "heb").top())
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert scans and all("EqualTo(lang,heb)" in line for line in scans)
