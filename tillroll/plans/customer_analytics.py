"""Receipt and customer analyses over the typed sales table.

Receipts and customers are many small groups, so every analysis is a keyed
aggregate with partial aggregation. Where exact repeats must count once, the
table is deduplicated first with a grouping on all columns. For totals per
receipt or customer, the lines of each are brought together before that, so that
rows move once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import DEFAULT_END, DEFAULT_START, year_of_day_key
from tillroll.operators.dedup import distinct_rows
from tillroll.operators.filters import check_k, in_day_range, require_present
from tillroll.operators.gathering import totals_per_key
from tillroll.operators.ranking import top_k


def ticket_totals(sales: DataFrame) -> DataFrame:
    """One row per receipt: store, day, lines, distinct items, units and amounts."""
    totals = lambda rows: distinct_rows(rows).groupBy("ss_ticket_number").agg(
        F.max("ss_store_sk").alias("ss_store_sk"),
        F.max("ss_sold_date_sk").alias("ss_sold_date_sk"),
        F.count(F.lit(1)).alias("line_count"),
        F.size(F.collect_set("ss_item_sk")).cast("bigint").alias("item_count"),
        F.sum(F.col("ss_quantity").cast("bigint")).alias("quantity"),
        F.sum("ss_net_paid").alias("net_paid"),
        F.sum("ss_net_paid_inc_tax").alias("net_paid_inc_tax"),
    )
    return totals_per_key(sales, "ss_ticket_number", totals)


TICKET_TOTALS_SQL = """
SELECT ss_ticket_number, MAX(ss_store_sk) AS ss_store_sk, MAX(ss_sold_date_sk) AS ss_sold_date_sk,
  COUNT(*) AS line_count, COUNT(DISTINCT ss_item_sk) AS item_count, SUM(ss_quantity) AS quantity,
  SUM(ss_net_paid) AS net_paid, SUM(ss_net_paid_inc_tax) AS net_paid_inc_tax
FROM (SELECT DISTINCT * FROM store_sales) GROUP BY 1
"""


def basket_size_histogram(sales: DataFrame) -> DataFrame:
    """Per store, how many receipts hold each number of distinct items."""
    baskets = sales.groupBy("ss_ticket_number").agg(
        F.countDistinct("ss_item_sk").cast("int").alias("basket_size"),
        F.max("ss_store_sk").alias("ss_store_sk"),
    )
    return (
        baskets.where(F.col("ss_store_sk").isNotNull())
        .groupBy("ss_store_sk", "basket_size").agg(F.count(F.lit(1)).alias("ticket_count"))
    )


BASKET_SIZE_HISTOGRAM_SQL = """
WITH b AS (SELECT ss_ticket_number, CAST(COUNT(DISTINCT ss_item_sk) AS INTEGER) AS basket_size,
                  MAX(ss_store_sk) AS ss_store_sk FROM store_sales GROUP BY 1)
SELECT ss_store_sk, basket_size, COUNT(*) AS ticket_count FROM b WHERE ss_store_sk IS NOT NULL GROUP BY 1, 2
"""


def customer_spend_totals(sales: DataFrame) -> DataFrame:
    """Per customer: receipts, lines, net paid, first and last day, stores visited."""
    totals = lambda rows: distinct_rows(rows).groupBy("ss_customer_sk").agg(
        F.countDistinct("ss_ticket_number").alias("ticket_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("ss_net_paid").alias("net_paid"),
        F.min("ss_sold_date_sk").alias("first_day"),
        F.max("ss_sold_date_sk").alias("last_day"),
        F.size(F.collect_set("ss_store_sk")).cast("bigint").alias("store_count"),  # a second distinct count would triple the rows
    )
    return totals_per_key(require_present(sales, "ss_customer_sk"), "ss_customer_sk", totals)


CUSTOMER_SPEND_TOTALS_SQL = """
SELECT ss_customer_sk, COUNT(DISTINCT ss_ticket_number) AS ticket_count, COUNT(*) AS line_count,
  SUM(ss_net_paid) AS net_paid, MIN(ss_sold_date_sk) AS first_day, MAX(ss_sold_date_sk) AS last_day,
  COUNT(DISTINCT ss_store_sk) AS store_count
FROM (SELECT DISTINCT * FROM store_sales WHERE ss_customer_sk IS NOT NULL) GROUP BY 1
"""


def top_customers_by_net_paid(
    sales: DataFrame, k: int = 100, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """The k customers with the largest net paid over [start, end], largest first."""
    check_k(k)
    totals = (
        require_present(in_day_range(sales, start, end), "ss_customer_sk", "ss_net_paid")
        .groupBy("ss_customer_sk").agg(F.sum("ss_net_paid").alias("net_paid"))
    )
    order = [F.col("net_paid").desc(), F.col("ss_customer_sk").desc()]
    return top_k(totals, k, order).orderBy(*order)


TOP_CUSTOMERS_BY_NET_PAID_SQL = """
SELECT ss_customer_sk, SUM(ss_net_paid) AS net_paid FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179 AND ss_customer_sk IS NOT NULL AND ss_net_paid IS NOT NULL
GROUP BY 1 ORDER BY net_paid DESC, ss_customer_sk DESC LIMIT 100
"""


def distinct_customers_per_store(sales: DataFrame) -> DataFrame:
    """Exact distinct customers and receipts per store per calendar year."""
    rows = require_present(sales, "ss_store_sk", "ss_sold_date_sk")
    return rows.groupBy("ss_store_sk", year_of_day_key("ss_sold_date_sk").alias("year")).agg(
        F.countDistinct("ss_customer_sk").alias("customers"),
        F.countDistinct("ss_ticket_number").alias("tickets"),
    )


DISTINCT_CUSTOMERS_PER_STORE_SQL = """
SELECT ss_store_sk, CAST(year(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS INTEGER) AS year,
  COUNT(DISTINCT ss_customer_sk) AS customers, COUNT(DISTINCT ss_ticket_number) AS tickets
FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL GROUP BY 1, 2
"""
