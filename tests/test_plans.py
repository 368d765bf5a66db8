"""Physical-plan properties: no Python in the query plans, aggregation below the
summary's joins, pruned and filtered scans."""

import io
from contextlib import redirect_stdout

import pytest

from tests.conftest import data_dir
from userpulse.plans import ingest, landing, summaries
from userpulse.plans.common import raw
from userpulse.operators import summary


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    summaries.user_activity_summary, summaries.fanout_inflation, summaries.top_customers,
    summaries.activity_segments, summaries.orphan_activity, ingest.response_validation,
    ingest.envelope_unnest, ingest.cursor_replay, landing.landed_file_validation,
])
def test_no_python_in_query_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_summary_aggregates_children_before_joining(spark):
    plan = _plan(summary.user_activity_summary(**raw(spark, data_dir("sf0.01"))))
    # Each child table is partially aggregated per userId right above its scan, and
    # the only joins are between per-user rollups (never a join of raw child rows).
    assert plan.count("partial_count(1)") >= 4
    assert "ReadSchema: struct<id:bigint,firstName:string,lastName:string>" in plan
    assert "ReadSchema: struct<id:bigint,completed:boolean,userId:bigint>" in plan
    assert "isnotnull(userId" in plan
    joins = [line for line in plan.splitlines()
             if line.startswith("(") and "Join" in line and "Exchange" not in line]
    assert len(joins) == 3
    assert plan.count("HashAggregate") >= 8
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
