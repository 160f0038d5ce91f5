"""Analyses that look at whole catalogues: items by importance, customers by first purchase, and one wide table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_key_to_date
from tillroll.operators.filters import require_present
from tillroll.session import materialise


def item_abc_classes(sales: DataFrame, a: str = "0.80", b: str = "0.95") -> DataFrame:
    """Every item's rank by net paid, and its class: A brings in the first `a` of all positive net paid, B up to `b`, C the rest.

    Items are sorted by range over all tasks. Each range numbers and adds up its
    own items, starting from the totals of the ranges before it, so no task sees
    the whole catalogue.
    """
    spark = sales.sparkSession
    totals = require_present(sales, "ss_net_paid").groupBy("ss_item_sk").agg(F.sum("ss_net_paid").cast("decimal(22,2)").alias("net_paid"))
    best_first = [F.desc("net_paid"), F.desc("ss_item_sk")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: borders between ranges are drawn from a sample and may differ in a second run.
    items = materialise(totals.repartitionByRange(ranges, *best_first).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = items.groupBy("part").agg(
        F.count("*").alias("n"), F.sum("net_paid").alias("paid"), F.sum(F.greatest("net_paid", F.lit(0))).alias("positive"))
    bases = sizes.select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("items_before"),
        F.coalesce(F.sum("paid").over(earlier), F.lit(0)).alias("paid_before"),
        F.sum("positive").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy(*best_first)
    before = F.col("paid_before") + F.coalesce(F.sum("net_paid").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = items.join(bases, "part").select(
        "ss_item_sk", (F.col("items_before") + F.row_number().over(inside)).alias("item_rank"), "net_paid", "total", before.alias("before"))
    abc = (F.when(F.col("net_paid") <= 0, "C")
           .when(F.col("before") < F.col("total") * F.lit(Decimal(a)), "A")
           .when(F.col("before") < F.col("total") * F.lit(Decimal(b)), "B").otherwise("C"))
    return ranked.select("ss_item_sk", "item_rank", "net_paid", abc.alias("abc_class"))


ITEM_ABC_CLASSES_SQL = """
WITH t AS (SELECT ss_item_sk, SUM(ss_net_paid) AS net_paid FROM store_sales WHERE ss_net_paid IS NOT NULL GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER w AS item_rank, SUM(net_paid) OVER w - net_paid AS before,
             SUM(GREATEST(net_paid, 0)) OVER () AS total
      FROM t WINDOW w AS (ORDER BY net_paid DESC, ss_item_sk DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT ss_item_sk, item_rank, net_paid,
       CASE WHEN net_paid <= 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END
FROM r
"""


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month, up to the last month with sales.

    Sales without a customer or a day are left out.
    """
    day = day_key_to_date("ss_sold_date_sk")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    active = require_present(sales, "ss_customer_sk", "ss_sold_date_sk").select("ss_customer_sk", month).distinct()
    first = F.min("month").over(Window.partitionBy("ss_customer_sk"))  # at most one row per month
    counts = active.select(first.alias("first"), "month").groupBy("first", "month").agg(F.count("*").alias("active"))
    cohorts = counts.groupBy("first").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"), F.max("month").alias("last"))
    last = F.max("last").over(Window.partitionBy())  # one row per cohort
    rows = cohorts.withColumn("last", last).select(
        "first", "by_month", F.explode(F.sequence("first", "last")).alias("month"))
    customers, found = F.col("by_month")[F.col("first")], F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return rows.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.pmod("first", F.lit(12)) + 1, F.lit(1)).alias("first_month"),
        (F.col("month") - F.col("first")).alias("months_later"),
        customers.alias("customers"), found.alias("active"), (found / customers).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT ss_customer_sk AS c, CAST(date_trunc('month', DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS DATE) AS m
  FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL),
f AS (SELECT c, MIN(m) AS first_month FROM a GROUP BY 1),
size AS (SELECT first_month, COUNT(*) AS customers FROM f GROUP BY 1),
n AS (SELECT first_month, datediff('month', first_month, m) AS later, COUNT(*) AS active FROM a JOIN f USING (c) GROUP BY 1, 2),
grid AS (SELECT first_month, customers,
                UNNEST(range(0, datediff('month', first_month, (SELECT MAX(m) FROM a)) + 1)) AS later FROM size)
SELECT first_month, later, customers, COALESCE(active, 0), COALESCE(active, 0) / customers
FROM grid LEFT JOIN n USING (first_month, later)
"""


def sales_wide_table(sales: DataFrame, stores: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Write every sale line with its date, store and item names to `path`, and read it back.

    Exactly the rows of `sales` come out: stores and items are brought down to one
    row per key first, each column with its largest value where rows disagree.
    """
    def one_per_key(rows: DataFrame, key: str, to: str, *columns: str) -> DataFrame:
        return require_present(rows, key).groupBy(F.col(key).cast("int").alias(to)).agg(*[F.max(x).alias(x) for x in columns])

    shops = one_per_key(stores, "s_store_sk", "ss_store_sk", "s_store_id", "s_store_name", "s_state")
    goods = one_per_key(items, "i_item_sk", "ss_item_sk", "i_brand", "i_class", "i_category")
    wide = sales.join(shops, "ss_store_sk", "left").join(goods, "ss_item_sk", "left").select(
        "ss_ticket_number", "ss_item_sk", "ss_store_sk", "ss_customer_sk", day_key_to_date("ss_sold_date_sk").alias("sold_date"),
        "s_store_id", "s_store_name", "s_state", "i_brand", "i_class", "i_category", "ss_quantity", "ss_net_paid", "ss_net_profit")
    wide.write.parquet(path)
    return sales.sparkSession.read.schema(wide.schema).parquet(path)


SALES_WIDE_TABLE_SQL = """
WITH s AS (SELECT s_store_sk AS ss_store_sk, MAX(s_store_id) AS id, MAX(s_store_name) AS name, MAX(s_state) AS state FROM store GROUP BY 1)
SELECT ss_ticket_number, ss_item_sk, ss_store_sk, ss_customer_sk,
       CAST(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER) AS DATE), id, name, state,
       i_brand, i_class, i_category, ss_quantity, ss_net_paid, ss_net_profit
FROM store_sales LEFT JOIN s USING (ss_store_sk) LEFT JOIN item ON i_item_sk = ss_item_sk
"""
