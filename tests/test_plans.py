"""Physical plans: no Cartesian products or Python in the hot path, scans pruned and filtered."""

from __future__ import annotations

import pytest

from fillwatch.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

CORE = [
    "surveillance_incidents",
    "reconciliation_status",
    "wash_trade_pairs",
    "linked_account_wash_pairs",
    "off_market_incidents",
    "validation_summary",
    "daily_surveillance_run",
    "load_fill_feed",
    "fill_feed_conflicts",
    "symbol_daily_activity",
    "order_vwap_slippage",
    "incident_review_sample",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plans_have_no_cartesian_or_python_operators(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for operator in FORBIDDEN:
        assert operator not in text, f"{name} plans {operator}"


def test_wash_scan_reads_only_the_columns_it_needs(spark, sf001):
    text = plan_text(jobs.wash_trade_pairs(spark, sf001))
    assert "execution_price" not in text
    assert "executed_quantity" not in text


def test_daily_run_pushes_the_date_range_into_the_order_scan(spark, sf001):
    text = plan_text(jobs.daily_surveillance_run(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_timestamp), GreaterThanOrEqual(order_timestamp" in text


def test_fills_are_aggregated_before_the_reconciliation_join(spark, sf001):
    df = jobs.reconciliation_status(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join LeftOuter")
    assert join_at >= 0
    assert "Aggregate [order_id" in plan[join_at:]


def test_review_sample_limits_groups_before_the_shuffle(spark, sf001):
    df = jobs.incident_review_sample(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()
