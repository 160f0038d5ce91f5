"""The five ranking and counting reports over the typed sales tables.

Each report is filter -> keyed total -> bounded top-K. Filters reach the
Parquet scan, totals are aggregated partially before the shuffle, and the
top-K keeps K rows per task, so the plans grow with the number of keys, never
with a full sort of the data. The SQL constants beside each report state the
same result in plain SQL over tables named `store_sales` and `store`, with the
default parameters; the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import DEFAULT_END, DEFAULT_START
from tillroll.operators.aggregates import (
    count_by_day,
    floor_space_by_store,
    net_paid_by_store,
    net_paid_inc_tax_by_day,
    quantity_by_item,
    store_dimension,
)
from tillroll.operators.filters import (
    check_k,
    drop_zero_totals,
    in_day_range,
    require_any_present,
    require_present,
)
from tillroll.operators.joins import with_floor_space
from tillroll.operators.ranking import first_k_with_best, top_k

AMOUNT_COLUMNS = ("ss_net_paid", "ss_net_paid_inc_tax", "ss_net_profit")


def store_net_paid_totals(sales: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Every store's exact net paid and line count over [start, end]."""
    return net_paid_by_store(in_day_range(sales, start, end).select("ss_store_sk", "ss_net_paid"))


STORE_NET_PAID_TOTALS_SQL = """
SELECT ss_store_sk, SUM(ss_net_paid) AS net_paid, COUNT(*) AS line_count
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
  AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
GROUP BY ss_store_sk
"""


def top_stores_by_net_paid(
    sales: DataFrame, k: int = 10, start: int = DEFAULT_START, end: int = DEFAULT_END,
    ascending: bool = True,
) -> DataFrame:
    """The k stores with the largest net paid; ties go to the larger key.

    The chosen rows are printed smallest total first (`ascending=True`), the
    way the store report has always listed them.
    """
    check_k(k)
    totals = store_net_paid_totals(sales, start, end).select("ss_store_sk", "net_paid")
    top = top_k(totals, k, [F.col("net_paid").desc(), F.col("ss_store_sk").desc()])
    if ascending:
        return top.orderBy(F.col("net_paid").asc(), F.col("ss_store_sk").asc())
    return top.orderBy(F.col("net_paid").desc(), F.col("ss_store_sk").desc())


TOP_STORES_BY_NET_PAID_SQL = """
SELECT * FROM (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net_paid
  FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
    AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY ss_store_sk
  ORDER BY net_paid DESC, ss_store_sk DESC LIMIT 10
) t ORDER BY net_paid, ss_store_sk
"""


def item_quantity_totals(sales: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Every item's exact 64-bit quantity over [start, end]."""
    return quantity_by_item(in_day_range(sales, start, end).select("ss_item_sk", "ss_quantity"))


ITEM_QUANTITY_TOTALS_SQL = """
SELECT ss_item_sk, CAST(SUM(ss_quantity) AS BIGINT) AS quantity
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
  AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
GROUP BY ss_item_sk
"""


def top_items_by_quantity(
    sales: DataFrame, k: int = 10, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """The k items with the largest quantity, largest first; ties to the larger key."""
    check_k(k)
    order = [F.col("quantity").desc(), F.col("ss_item_sk").desc()]
    return top_k(item_quantity_totals(sales, start, end), k, order).orderBy(*order)


TOP_ITEMS_BY_QUANTITY_SQL = """
SELECT ss_item_sk, CAST(SUM(ss_quantity) AS BIGINT) AS quantity
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
  AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
GROUP BY ss_item_sk
ORDER BY quantity DESC, ss_item_sk DESC LIMIT 10
"""


def daily_net_paid_inc_tax_totals(
    sales: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END, full_width: bool = True
) -> DataFrame:
    """Per day, exact net paid including tax over rows that also carry a profit.

    Rows without a profit are skipped although profit is not summed: the day
    report has always required the full record width, which an empty final
    field fails. With `full_width` off, they count too.
    """
    rows = in_day_range(sales, start, end)
    if full_width:
        rows = require_present(rows, "ss_net_profit")
    return net_paid_inc_tax_by_day(rows.select("ss_sold_date_sk", "ss_net_paid_inc_tax"))


DAILY_NET_PAID_INC_TAX_TOTALS_SQL = """
SELECT ss_sold_date_sk, SUM(ss_net_paid_inc_tax) AS net_paid_inc_tax
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
  AND ss_net_paid_inc_tax IS NOT NULL AND ss_net_profit IS NOT NULL
GROUP BY ss_sold_date_sk
"""


def top_days_by_net_paid_inc_tax(
    sales: DataFrame, k: int = 10, start: int = DEFAULT_START, end: int = DEFAULT_END, full_width: bool = True
) -> DataFrame:
    """The k days with the largest net paid including tax, largest first."""
    check_k(k)
    order = [F.col("net_paid_inc_tax").desc(), F.col("ss_sold_date_sk").desc()]
    return top_k(daily_net_paid_inc_tax_totals(sales, start, end, full_width), k, order).orderBy(*order)


TOP_DAYS_BY_NET_PAID_INC_TAX_SQL = """
SELECT ss_sold_date_sk, SUM(ss_net_paid_inc_tax) AS net_paid_inc_tax
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
  AND ss_net_paid_inc_tax IS NOT NULL AND ss_net_profit IS NOT NULL
GROUP BY ss_sold_date_sk
ORDER BY net_paid_inc_tax DESC, ss_sold_date_sk DESC LIMIT 10
"""


def daily_sales_counts(
    sales: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END, full_width: bool = True
) -> DataFrame:
    """Sale rows per day over [start, end], ordered by day.

    A row counts if any of its three amount columns is present: a record whose
    amounts are all empty is too short to be a sale line. With `full_width` off,
    every row counts.
    """
    rows = in_day_range(sales, start, end)
    if full_width:
        rows = require_any_present(rows, *AMOUNT_COLUMNS)
    return count_by_day(rows.select("ss_sold_date_sk")).orderBy("ss_sold_date_sk")


DAILY_SALES_COUNTS_SQL = """
SELECT ss_sold_date_sk, COUNT(*) AS sales_count
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
  AND COALESCE(ss_net_paid, ss_net_paid_inc_tax, ss_net_profit) IS NOT NULL
GROUP BY ss_sold_date_sk
ORDER BY ss_sold_date_sk
"""


def store_floor_space(stores: DataFrame) -> DataFrame:
    """One floor space per store key: the largest recorded for it."""
    return floor_space_by_store(stores.select("s_store_sk", "s_floor_space"))


STORE_FLOOR_SPACE_SQL = """
SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space
FROM store
WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
GROUP BY s_store_sk
"""


def store_totals_with_floor_space(
    sales: DataFrame, stores: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Every store's non-zero net paid over [start, end] beside its floor space.

    Totals are computed before the join, so the join sees one row per store on
    both sides; stores without a store row or floor space get 0.
    """
    totals = drop_zero_totals(store_net_paid_totals(sales, start, end).select("ss_store_sk", "net_paid"), "net_paid")
    dims = store_dimension(stores.select("s_store_sk", "s_floor_space"))
    return with_floor_space(totals, dims).select("ss_store_sk", "net_paid", "floor_space", "has_store_row")


STORE_TOTALS_WITH_FLOOR_SPACE_SQL = """
SELECT t.ss_store_sk, t.net_paid, COALESCE(f.s_floor_space, 0) AS floor_space,
       f.s_store_sk IS NOT NULL AS has_store_row
FROM (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net_paid
  FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
    AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY ss_store_sk HAVING SUM(ss_net_paid) <> 0
) t LEFT JOIN (
  SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space
  FROM store WHERE s_store_sk IS NOT NULL GROUP BY s_store_sk
) f ON t.ss_store_sk = f.s_store_sk
"""



def floor_space_rank() -> list:
    """Store-size ranking order: floor space, then net paid, then key, all descending."""
    return [F.col("floor_space").desc(), F.col("net_paid").desc(), F.col("ss_store_sk").desc()]


def top_stores_by_floor_space(
    sales: DataFrame, stores: DataFrame, k: int = 10,
    start: int = DEFAULT_START, end: int = DEFAULT_END, selection: str = "top",
) -> DataFrame:
    """K stores with sales in range, ranked by floor space, then net paid.

    `selection="top"` gives the true top K. `selection="as_written"` keeps the
    store-size report's historical selection: the overall best store plus the
    K-1 lowest-ranked of the K qualifying stores with the smallest keys.
    """
    rows = store_totals_with_floor_space(sales, stores, start, end).select("ss_store_sk", "floor_space", "net_paid")
    if selection == "top":
        check_k(k)
        return top_k(rows, k, floor_space_rank()).orderBy(*floor_space_rank())
    if selection == "as_written":
        return first_k_with_best(rows, k, "ss_store_sk", floor_space_rank())
    raise ValueError(f"unknown selection {selection!r}")


TOP_STORES_BY_FLOOR_SPACE_SQL = """
SELECT ss_store_sk, CAST(COALESCE(s_floor_space, 0) AS INTEGER) AS floor_space, net_paid
FROM (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net_paid
  FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
    AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY ss_store_sk HAVING SUM(ss_net_paid) <> 0
) totals LEFT JOIN (
  SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space
  FROM store
  WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
  GROUP BY s_store_sk
) floors ON ss_store_sk = s_store_sk
ORDER BY floor_space DESC, net_paid DESC, ss_store_sk DESC LIMIT 10
"""

TOP_STORES_BY_FLOOR_SPACE_AS_WRITTEN_SQL = """
WITH ranked AS (
  SELECT ss_store_sk, CAST(COALESCE(s_floor_space, 0) AS INTEGER) AS floor_space, net_paid
  FROM (
    SELECT ss_store_sk, SUM(ss_net_paid) AS net_paid
    FROM store_sales
    WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
      AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ss_store_sk HAVING SUM(ss_net_paid) <> 0
  ) totals LEFT JOIN (
    SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space
    FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
    GROUP BY s_store_sk
  ) floors ON ss_store_sk = s_store_sk
), first_k AS (
  SELECT * FROM ranked ORDER BY ss_store_sk LIMIT 10
), kept AS (
  SELECT * FROM first_k ORDER BY floor_space DESC, net_paid DESC, ss_store_sk DESC OFFSET 1
), best AS (
  SELECT * FROM ranked ORDER BY floor_space DESC, net_paid DESC, ss_store_sk DESC LIMIT 1
)
SELECT * FROM (SELECT * FROM kept UNION ALL SELECT * FROM best)
ORDER BY floor_space DESC, net_paid DESC, ss_store_sk DESC
"""
