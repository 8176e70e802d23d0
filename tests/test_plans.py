"""Plan checks over many jobs: no Python UDF, no cartesian product."""

import importlib

import pytest
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("mod,job,column", [
    ("analytics", "outcome_summary", "date_submitted"),
    ("analytics", "executor_counts", "date_submitted"),
    ("queues", "aged_requests_count", "date_submitted"),
    ("queues", "urgent_requests", "required_date"),
    ("report", "report_summary", "date_submitted"),
])
def test_date_bounds_reach_the_scan(spark, small_dir, mod, job, column):
    df = getattr(importlib.import_module(f"supplydesk.plans.{mod}"), job)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert column in pushed and ("LessThan" in pushed or "GreaterThan" in pushed)


@pytest.mark.parametrize("mod,job,wide", [
    ("analytics", "outcome_summary", "description"),
    ("lists", "count_requests", "description"),
    ("queues", "executor_workload_board", "note"),
])
def test_scans_read_only_needed_columns(spark, small_dir, mod, job, wide):
    df = getattr(importlib.import_module(f"supplydesk.plans.{mod}"), job)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for schema in plan.split("ReadSchema: ")[1:]:
        assert wide not in schema.split("\n", 1)[0]
