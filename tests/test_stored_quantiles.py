"""Quantiles from stored sketches against the sales themselves."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans.stored_quantiles import add_sales, quantiles_between, whole_months
from tillroll.session import run_folder
from tillroll.sources.tables import read_sales


def check(found, sales, start, end):
    """Ranks within 1.5% of those asked for, and exact numbers of lines."""
    paid = defaultdict(list)
    for store, day, amount in sales:
        if start <= day <= end:
            paid[store].append(amount)
    assert {x["ss_store_sk"]: x["n"] for x in found} == {k: len(v) for k, v in paid.items()}
    for x in found:
        values = sorted(paid[x["ss_store_sk"]])
        for rank, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            slack = 0.015 + 1 / len(values)
            low, high = (f(values, x[name]) / len(values) for f in (bisect_left, bisect_right))
            assert x[name] in values and low - slack <= rank <= high + slack


def test_whole_months():
    january = 2450815  # 1998-01-01
    assert whole_months(january, january + 30) == (january, january + 30)
    assert whole_months(january + 1, january + 60) == (january + 31, january + 58)
    first, last = whole_months(january + 1, january + 29)
    assert first > last


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_any_range_of_several_loads(spark, tables_root, folder):
    table = run_folder(spark, "test")
    sales = read_sales(spark, f"{tables_root}/{folder}")
    for load in (0, 1, 1):  # the second load is repeated
        add_sales(sales.where(F.pmod("ss_ticket_number", F.lit(2)) == load), table, f"part{load}", run_folder(spark, "test"))
    rows = [tuple(x) for x in sales.select("ss_store_sk", "ss_sold_date_sk", "ss_net_paid").dropna().collect()]
    for start, end in ((2450815, 2452641), (2451000, 2451003), (2450840, 2451000), (2451010, 2451009)):
        check(quantiles_between(spark, table, start, end).collect(), rows, start, end)


def test_trailing_periods(spark, tables_root):
    sales = read_sales(spark, f"{tables_root}/sf0.01")
    rows = [tuple(x) for x in sales.select("ss_store_sk", "ss_sold_date_sk", "ss_net_paid").dropna().collect()]
    found = jobs.trailing_net_paid_quantiles(spark, f"{tables_root}/sf0.01").collect()
    for days in (30, 90, 365):
        check([x for x in found if x["days"] == days], rows, 2451179 - days + 1, 2451179)
