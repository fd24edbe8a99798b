"""Plan checks: filters reach the scan, no cartesian join, no Python in the plan."""

from __future__ import annotations

import pytest

from stockrecon.jobs import ledger
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    df = ledger.finalize_candidates(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(item_qty), EqualTo(item_qty,0.0000)" in text
    assert "Or(EqualTo(finalized,0),IsNull(finalized))" in text
    assert "ReadSchema: struct<order_id:bigint,order_number:string>" in text


def test_correction_plans_have_no_cartesian_join_or_python(spark):
    from stockrecon.plans.finalize import apply_finalize, decide, plan_of
    from stockrecon.plans.reopen import apply_reopen, reopen_plan
    from stockrecon.sources.files import read_ledger

    led = read_ledger(spark, data_dir("sf0.001"))
    finalized = apply_finalize(led, plan_of(decide(led)))
    plan = reopen_plan(led)
    reopened = apply_reopen(led, plan)
    frames = [plan, *finalized.tables().values(), *reopened.tables().values()]
    for df in frames:
        text = plan_text(df)
        for bad in FORBIDDEN:
            assert bad not in text


def test_candidates_are_counted_per_order_before_orders_are_joined(spark):
    plan = ledger.candidates_by_order(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    order_join = next(i for i, line in enumerate(lines) if "Join Inner" in line)
    assert any("Aggregate [order_id" in line for line in lines[order_join:])
