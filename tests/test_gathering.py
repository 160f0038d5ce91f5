"""Totals per receipt and customer with repeats, nulls and very frequent keys, and how often rows are shuffled for them."""

from __future__ import annotations

from collections import Counter

import pytest

from tillroll import jobs
from tillroll.operators import gathering
from tillroll.plans import customer_analytics as ca

CASES = [("ticket_totals", ca.TICKET_TOTALS_SQL), ("customer_spend_totals", ca.CUSTOMER_SPEND_TOTALS_SQL)]


@pytest.fixture(scope="module")
def sales(spark):
    """Receipts 0 and null have many lines, and so have customers 0 and null; a third of the lines come twice."""
    lines = spark.range(3000).selectExpr(
        "if(id % 11 = 0, null, if(id % 5 = 0, 0, id div 7)) as ss_ticket_number",
        "if(id % 13 = 0, null, if(id % 4 = 0, 0, cast(id div 9 as int))) as ss_customer_sk",
        "if(id % 17 = 0, null, cast(id % 40 as int)) as ss_item_sk",
        "if(id % 3 = 0, null, cast(id % 6 as int)) as ss_store_sk",
        "if(id % 8 = 0, null, cast(2450815 + id % 90 as int)) as ss_sold_date_sk",
        "if(id % 9 = 0, null, cast(id % 12 as int)) as ss_quantity",
        "if(id % 10 < 4, null, cast(id % 500 - 20 as decimal(12,2))) as ss_net_paid",
        "cast(id % 700 as decimal(12,2)) as ss_net_paid_inc_tax",
        "cast(id % 2 as decimal(12,2)) as ss_list_price",
    )
    return lines.union(lines.where("ss_net_paid_inc_tax % 3 = 0")).repartition(5).localCheckpoint()


@pytest.mark.parametrize(("name", "sql"), CASES)
@pytest.mark.parametrize(("key_rows", "task_rows"), [(10_000, 100_000), (100, 500)])
def test_frequent_keys_and_repeats(spark, sales, monkeypatch, name, sql, key_rows, task_rows):
    monkeypatch.setattr(gathering, "KEY_ROWS", key_rows)
    monkeypatch.setattr(gathering, "TASK_ROWS", task_rows)
    sales.createOrReplaceTempView("store_sales")
    found, expected = getattr(ca, name)(sales), spark.sql(sql)
    assert found.dtypes == expected.dtypes
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
    assert getattr(ca, name)(sales.limit(0)).count() == 0


@pytest.mark.parametrize("name", [x for x, _ in CASES])
def test_rows_are_shuffled_once(spark, tables_root, name):
    plan = getattr(jobs, name)(spark, f"{tables_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_only_frequent_keys_stay_spread(sales, monkeypatch):
    monkeypatch.setattr(gathering, "KEY_ROWS", 100)
    parts = []
    gathering.totals_per_key(sales, "ss_ticket_number", lambda x: parts.append(x) or x.select("ss_ticket_number").distinct())
    assert [{x[0] for x in part.select("ss_ticket_number").distinct().collect()} & {0, None} for part in parts] == [set(), {0, None}]
    assert sum(part.count() for part in parts) == sales.count()
