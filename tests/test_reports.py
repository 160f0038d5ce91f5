"""The five ranking and counting reports: hand-checked rows, edge cases and
agreement with SQL statements of the same results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillroll import jobs
from tillroll.plans import reports
from tillroll.schemas import SALES_SCHEMA, STORE_SCHEMA

D = Decimal

# Small sales lines built for these tests: (day, item, store, quantity,
# net_paid, net_paid_inc_tax, net_profit). Amounts are made-up multiples of
# 0.25; the odd rows carry nulls where the reports must skip them.
ROWS = [
    (2451000, 1, 1, 5, "100.00", "108.00", "10.00"),
    (2451000, 2, 2, 7, "200.50", "216.50", "20.00"),
    (2451001, 1, 1, 5, "50.25", "54.25", "5.00"),
    (2451001, 3, 3, 10, "300.00", "324.00", "30.00"),
    (2451002, 4, 4, 1, "25.00", "27.00", "2.00"),
    (2451003, 2, 5, 2, "400.00", "432.00", "40.00"),
    (2450999, 9, 1, 99, "999.00", "999.00", "9.00"),
    (2451004, 9, 1, 99, "999.00", "999.00", "9.00"),
    (None, 9, 1, 99, "999.00", "999.00", "9.00"),
    (2451002, 5, None, 12, "60.00", "64.75", "6.00"),
    (2451002, 4, 2, None, "10.00", "10.75", None),
    (2451003, 4, 3, 3, None, None, None),
    (2451003, 6, 6, 1, "0.00", "0.00", "-1.00"),
    (2451001, None, 7, 4, "75.00", "81.00", "7.00"),
    (2451000, 6, 3, 1, None, None, "-2.00"),
]
STORES = [(1, 5000), (2, 7000), (3, 7000), (4, 9000), (6, 9500), (7, None), (8, 9900)]
START, END = 2451000, 2451003


def _money(v):
    return None if v is None else D(v)


@pytest.fixture(scope="module")
def sales(spark):
    rows = []
    for day, item, store, qty, paid, inc, profit in ROWS:
        r = [None] * 23
        r[0], r[2], r[7], r[10] = day, item, store, qty
        r[9] = 1
        r[20], r[21], r[22] = _money(paid), _money(inc), _money(profit)
        rows.append(tuple(r))
    return spark.createDataFrame(rows, SALES_SCHEMA)


@pytest.fixture(scope="module")
def stores(spark):
    rows = []
    for key, floor in STORES:
        r = [None] * 29
        r[0], r[1], r[7] = key, f"S{key}", floor
        rows.append(tuple(r))
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_stores_prints_smallest_first(sales):
    got = _rows(reports.top_stores_by_net_paid(sales, 3, START, END))
    assert got == [(2, D("210.50")), (3, D("300.00")), (5, D("400.00"))]


def test_top_stores_keeps_zero_totals(sales):
    got = _rows(reports.top_stores_by_net_paid(sales, 10, START, END))
    assert got == [(6, D("0.00")), (4, D("25.00")), (7, D("75.00")), (1, D("150.25")),
                   (2, D("210.50")), (3, D("300.00")), (5, D("400.00"))]


def test_top_items_ties_go_to_larger_key(sales):
    got = _rows(reports.top_items_by_quantity(sales, 3, START, END))
    assert got == [(5, 12), (3, 10), (1, 10)]
    assert _rows(reports.top_items_by_quantity(sales, 2, START, END)) == [(5, 12), (3, 10)]


def test_top_days_skip_rows_without_profit(sales):
    got = _rows(reports.top_days_by_net_paid_inc_tax(sales, 4, START, END))
    assert got == [(2451001, D("459.25")), (2451003, D("432.00")),
                   (2451000, D("324.50")), (2451002, D("91.75"))]


def test_floor_space_ranking(sales, stores):
    got = _rows(reports.top_stores_by_floor_space(sales, stores, 10, START, END))
    assert got == [(4, 9000, D("25.00")), (3, 7000, D("300.00")), (2, 7000, D("210.50")),
                   (1, 5000, D("150.25")), (5, 0, D("400.00")), (7, 0, D("75.00"))]
    top3 = _rows(reports.top_stores_by_floor_space(sales, stores, 3, START, END))
    assert top3 == got[:3]


def test_floor_space_as_written_selection(sales, stores):
    got = _rows(reports.top_stores_by_floor_space(sales, stores, 3, START, END, selection="as_written"))
    assert got == [(4, 9000, D("25.00")), (2, 7000, D("210.50")), (1, 5000, D("150.25"))]
    every = _rows(reports.top_stores_by_floor_space(sales, stores, 10, START, END, selection="as_written"))
    assert every == _rows(reports.top_stores_by_floor_space(sales, stores, 10, START, END))


def test_daily_counts_need_an_amount(sales):
    got = _rows(reports.daily_sales_counts(sales, START, END))
    assert got == [(2451000, 3), (2451001, 3), (2451002, 3), (2451003, 2)]


def test_k_zero_and_empty_range(sales):
    assert reports.top_stores_by_net_paid(sales, 0, START, END).count() == 0
    assert reports.top_items_by_quantity(sales, 5, END, START).count() == 0
    with pytest.raises(ValueError):
        reports.top_stores_by_net_paid(sales, -1, START, END)


def test_quantity_sums_do_not_wrap(spark):
    rows = [tuple([2451000, None, 1] + [None] * 6 + [1, 2147483647] + [None] * 12),
            tuple([2451000, None, 1] + [None] * 6 + [2, 1] + [None] * 12)]
    got = _rows(reports.top_items_by_quantity(spark.createDataFrame(rows, SALES_SCHEMA), 1, START, END))
    assert got == [(1, 2147483648)]


def test_top_k_is_prefix_of_top_k_plus_one(spark, tables_root):
    sales = spark.read.parquet(f"{tables_root}/sf0.01/store_sales.parquet")
    a = _rows(reports.top_items_by_quantity(sales, 7))
    b = _rows(reports.top_items_by_quantity(sales, 8))
    assert a == b[:7]


def test_daily_counts_add_up(spark, tables_root):
    sales = spark.read.parquet(f"{tables_root}/sf0.01/store_sales.parquet")
    total = reports.daily_sales_counts(sales).agg(F.sum("sales_count")).first()[0]
    expected = sales.where(F.col("ss_sold_date_sk").between(2450815, 2451179)).where(
        F.coalesce("ss_net_paid", "ss_net_paid_inc_tax", "ss_net_profit").isNotNull()).count()
    assert total == expected


ORACLE_CASES = [
    ("top_stores_by_net_paid", reports.TOP_STORES_BY_NET_PAID_SQL, True),
    ("top_items_by_quantity", reports.TOP_ITEMS_BY_QUANTITY_SQL, True),
    ("top_days_by_net_paid_inc_tax", reports.TOP_DAYS_BY_NET_PAID_INC_TAX_SQL, True),
    ("top_stores_by_floor_space", reports.TOP_STORES_BY_FLOOR_SPACE_SQL, True),
    ("top_stores_by_floor_space_as_written", reports.TOP_STORES_BY_FLOOR_SPACE_AS_WRITTEN_SQL, True),
    ("daily_sales_counts", reports.DAILY_SALES_COUNTS_SQL, True),
    ("store_net_paid_totals", reports.STORE_NET_PAID_TOTALS_SQL, False),
    ("item_quantity_totals", reports.ITEM_QUANTITY_TOTALS_SQL, False),
    ("daily_net_paid_inc_tax_totals", reports.DAILY_NET_PAID_INC_TAX_TOTALS_SQL, False),
    ("store_floor_space", reports.STORE_FLOOR_SPACE_SQL, False),
    ("store_totals_with_floor_space", reports.STORE_TOTALS_WITH_FLOOR_SPACE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_matches_sql(spark, tables_root, folder, name, sql, ordered):
    tables_dir = f"{tables_root}/{folder}"
    got = getattr(jobs, name)(spark, tables_dir).collect()
    want = duck(tables_dir).execute(sql).fetchall()
    assert_same(got, want, ordered)
