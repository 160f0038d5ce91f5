"""Physical plans: filters reach the scan, only needed columns are read,
aggregation is partial before the shuffle, top-K is bounded, no Python runs."""

from __future__ import annotations

import pytest

from tillroll import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def tables(tables_root):
    return f"{tables_root}/sf0.01"


def test_store_ranking_plan(spark, tables):
    plan = _plan(jobs.top_stores_by_net_paid(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(ss_sold_date_sk), GreaterThanOrEqual(ss_sold_date_sk,2450815)" in plan
    assert "ReadSchema: struct<ss_sold_date_sk:int,ss_store_sk:int,ss_net_paid:decimal(12,2)>" in plan
    assert "Python" not in plan


def test_floor_space_join_is_broadcast_after_aggregation(spark, tables):
    plan = _plan(jobs.top_stores_by_floor_space(spark, tables))
    assert "BroadcastHashJoin" in plan
    assert plan.count("partial_max") >= 1 and "partial_sum" in plan


@pytest.mark.parametrize("name", ["daily_sales_counts", "top_items_by_quantity", "store_daily_net_paid",
                                  "daily_store_rank", "ticket_totals", "sales_null_profile",
                                  "amount_consistency_violations", "moving_average_daily_net_paid"])
def test_no_python_in_plans(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_per_day_ranking_limits_before_shuffle(spark, tables):
    plan = _plan(jobs.daily_store_rank(spark, tables))
    assert "WindowGroupLimit" in plan


def test_trailing_total_needs_no_window(spark, tables):
    plan = _plan(jobs.moving_average_daily_net_paid(spark, tables))
    assert "Window" not in plan
