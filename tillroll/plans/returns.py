"""Sales beside returned goods: refunds charged to the sale, figures per item class, and an audit.

A return names the receipt and the item it takes back. Both tables are first
brought down to one row per receipt and item, or per item, so joins meet small
keyed rows and a busy store or item is summed before it is shuffled. Exact
repeats of a row are re-sent copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.functions.text import city_key
from tillroll.operators.dedup import distinct_rows
from tillroll.operators.filters import require_present


def _by_sale(returns: DataFrame) -> GroupedData:
    """Distinct return rows grouped by the receipt and item they take back."""
    return distinct_rows(returns).groupBy(
        F.col("sr_ticket_number").alias("ss_ticket_number"), F.col("sr_item_sk").alias("ss_item_sk"))


def _exact_sum(amount: str) -> Column:
    """Exact total in which nulls count as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")


def store_sales_with_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per store and sale day: net paid, refunds of lines sold there and then, and the difference.

    A refund goes to the sale it takes back, wherever the goods came back. If a
    sale was corrected, it goes once to the row with the latest day, then the
    largest store. Refunds without a sale that has a store and a day are left out.
    """
    placed = require_present(sales, "ss_store_sk", "ss_sold_date_sk")
    paid = distinct_rows(placed).groupBy("ss_store_sk", "ss_sold_date_sk").agg(F.sum("ss_net_paid").alias("net_paid"))
    refunds = _by_sale(returns).agg(F.sum("sr_return_amt").alias("returned"))
    charged = placed.groupBy("ss_ticket_number", "ss_item_sk").agg(
        F.max(F.struct("ss_sold_date_sk", "ss_store_sk")).alias("sale"))
    refunded = charged.join(refunds, ["ss_ticket_number", "ss_item_sk"]).select("sale.ss_store_sk", "sale.ss_sold_date_sk", "returned")
    totals = paid.unionByName(refunded, allowMissingColumns=True).groupBy("ss_store_sk", "ss_sold_date_sk").agg(
        _exact_sum("net_paid").alias("net_paid"), _exact_sum("returned").alias("returned"))
    return totals.withColumn("net_after_returns", (F.col("net_paid") - F.col("returned")).cast("decimal(22,2)"))


STORE_SALES_WITH_RETURNS_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL),
sale AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ss_ticket_number, ss_item_sk
                               ORDER BY ss_sold_date_sk DESC, ss_store_sk DESC) AS place FROM s),
refund AS (
  SELECT ss_store_sk, ss_sold_date_sk, SUM(sr_return_amt) AS returned
  FROM (SELECT DISTINCT * FROM store_returns) r
  JOIN sale ON place = 1 AND ss_ticket_number = sr_ticket_number AND ss_item_sk = sr_item_sk GROUP BY 1, 2),
paid AS (SELECT ss_store_sk, ss_sold_date_sk, COALESCE(SUM(ss_net_paid), 0) AS net_paid FROM s GROUP BY 1, 2)
SELECT ss_store_sk, ss_sold_date_sk, net_paid, COALESCE(returned, 0), net_paid - COALESCE(returned, 0)
FROM paid LEFT JOIN refund USING (ss_store_sk, ss_sold_date_sk)
"""


def category_sales_and_returns(sales: DataFrame, returns: DataFrame, items: DataFrame) -> DataFrame:
    """Units, net paid, profit and refunds per item class, with subtotals per category and a grand total.

    Category and class names that differ only in case or white space are one.
    Items without a row in `items` have neither. Without sales and returns there
    are no rows, and no total either.
    """
    sold = distinct_rows(sales).groupBy(F.col("ss_item_sk").cast("long").alias("i_item_sk")).agg(
        F.sum("ss_quantity").alias("quantity"), F.sum("ss_net_paid").alias("net_paid"), F.sum("ss_net_profit").alias("net_profit"))
    back = distinct_rows(returns).groupBy(F.col("sr_item_sk").alias("i_item_sk")).agg(
        F.sum("sr_return_quantity").alias("returned_quantity"), F.sum("sr_return_amt").alias("returned"))
    names = items.select("i_item_sk", city_key("i_category").alias("category"), city_key("i_class").alias("class"))
    by_item = sold.unionByName(back, allowMissingColumns=True).join(names, "i_item_sk", "left")
    level = F.when(F.grouping("category") == 1, "all").when(F.grouping("class") == 1, "category").otherwise("class")
    totals = by_item.rollup("category", "class").agg(
        level.alias("level"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        _exact_sum("net_paid").alias("net_paid"),
        _exact_sum("net_profit").alias("net_profit"),
        F.coalesce(F.sum("returned_quantity"), F.lit(0)).alias("returned_quantity"),
        _exact_sum("returned").alias("returned"),
    )
    rate = F.try_divide(F.col("returned").cast("double"), F.col("net_paid").cast("double"))
    return totals.select("level", "category", "class", "quantity", "net_paid", "net_profit", "returned_quantity", "returned",
                         rate.alias("return_rate"))


CATEGORY_SALES_AND_RETURNS_SQL = r"""
WITH names AS (
  SELECT i_item_sk, NULLIF(lower(trim(regexp_replace(i_category, '[\s\p{Z}]+', ' ', 'g'))), '') AS category,
         NULLIF(lower(trim(regexp_replace(i_class, '[\s\p{Z}]+', ' ', 'g'))), '') AS class FROM item),
rows AS (
  SELECT ss_item_sk AS i_item_sk, ss_quantity AS q, ss_net_paid AS p, ss_net_profit AS f, 0 AS rq, 0 AS ra
  FROM (SELECT DISTINCT * FROM store_sales)
  UNION ALL
  SELECT sr_item_sk, 0, 0, 0, sr_return_quantity, sr_return_amt FROM (SELECT DISTINCT * FROM store_returns)),
totals AS (
  SELECT CASE GROUPING(category, class) WHEN 0 THEN 'class' WHEN 1 THEN 'category' ELSE 'all' END AS level, category, class,
         COALESCE(SUM(q), 0) AS quantity, COALESCE(SUM(p), 0) AS net_paid, COALESCE(SUM(f), 0) AS net_profit,
         COALESCE(SUM(rq), 0) AS returned_quantity, COALESCE(SUM(ra), 0) AS returned
  FROM rows LEFT JOIN names USING (i_item_sk) GROUP BY ROLLUP (category, class))
SELECT *, CAST(returned AS DOUBLE) / NULLIF(CAST(net_paid AS DOUBLE), 0) FROM totals
"""


def return_audit(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Returned receipt lines that don't fit their sale, one row per finding.

    All returns of one receipt line are compared together with all its sales
    rows: `no_sale`, `too_many_units`, `too_much_money` or `too_early`. Of a
    corrected sale the largest quantity and amount count, so a finding holds
    whichever row is right. Missing values raise no finding.
    """
    sale = ["ss_ticket_number", "ss_item_sk"]
    back = _by_sale(returns).agg(
        F.sum("sr_return_quantity").alias("units"), F.sum("sr_return_amt").cast("decimal(22,2)").alias("refunded"),
        F.min("sr_returned_date_sk").alias("returned_day"))
    sold = sales.groupBy(*sale).agg(
        F.max("ss_quantity").alias("sold_units"), F.max("ss_net_paid").alias("paid"), F.min("ss_sold_date_sk").alias("sold_day"),
        F.lit(True).alias("known"))
    findings = F.array_compact(F.array(
        F.when(F.col("known").isNull(), "no_sale"),
        F.when(F.col("units") > F.col("sold_units"), "too_many_units"),
        F.when(F.col("refunded") > F.col("paid"), "too_much_money"),
        F.when(F.col("returned_day") < F.col("sold_day"), "too_early"),
    ))
    return back.join(sold, sale, "left").select(
        F.col("ss_ticket_number").alias("sr_ticket_number"), F.col("ss_item_sk").alias("sr_item_sk"),
        F.explode(findings).alias("finding"), "refunded")


RETURN_AUDIT_SQL = """
WITH r AS (
  SELECT sr_ticket_number, sr_item_sk, SUM(sr_return_quantity) AS units, SUM(sr_return_amt) AS refunded,
         MIN(sr_returned_date_sk) AS day FROM (SELECT DISTINCT * FROM store_returns) GROUP BY 1, 2),
s AS (
  SELECT ss_ticket_number, ss_item_sk, MAX(ss_quantity) AS units, MAX(ss_net_paid) AS paid, MIN(ss_sold_date_sk) AS day
  FROM store_sales GROUP BY 1, 2),
j AS (SELECT r.*, s.ss_item_sk, s.units AS sold, paid, s.day AS sold_day
      FROM r LEFT JOIN s ON ss_ticket_number = sr_ticket_number AND ss_item_sk = sr_item_sk)
SELECT sr_ticket_number, sr_item_sk, 'no_sale', refunded FROM j WHERE ss_item_sk IS NULL
UNION ALL SELECT sr_ticket_number, sr_item_sk, 'too_many_units', refunded FROM j WHERE units > sold
UNION ALL SELECT sr_ticket_number, sr_item_sk, 'too_much_money', refunded FROM j WHERE refunded > paid
UNION ALL SELECT sr_ticket_number, sr_item_sk, 'too_early', refunded FROM j WHERE day < sold_day
"""


def returns_from_oldest_sales(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned units per item, taken from its oldest units sold: item, sale day, return day, units.

    A return takes units sold up to its own day that no earlier return took. Units
    beyond those come back without a sale day, so all units of a return day add up.
    Rows without a day or a positive quantity don't count.

    Both tables are summed per item and day first. Sold and returned units are then
    numbered through, and each stretch between two ends of days is one match, so no
    sale is ever compared with a return.
    """
    units = lambda rows, prefix, day, quantity, name: (
        distinct_rows(rows.where(F.col(day).isNotNull() & (F.col(quantity) > 0)))
        .groupBy(F.col(f"{prefix}_item_sk").cast("long").alias("i_item_sk"), F.col(day).cast("long").alias("day"))
        .agg(F.sum(quantity).alias(name)))
    both = units(sales, "ss", "ss_sold_date_sk", "ss_quantity", "sold").unionByName(
        units(returns, "sr", "sr_returned_date_sk", "sr_return_quantity", "returned"), allowMissingColumns=True)
    days = both.groupBy("i_item_sk", "day").agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("sold", "returned")])
    by_day = Window.partitionBy("i_item_sk").orderBy("day")
    sums = days.select("i_item_sk", "day", *[F.sum(x).over(by_day).alias(x) for x in ("sold", "returned")])
    # Whenever more has come back than was sold so far, the excess has no sale.
    excess = sums.withColumn("excess", F.greatest(F.lit(0), F.max(F.col("returned") - F.col("sold")).over(by_day)))
    end = lambda last, without_sale, sold_day, returned_day: F.struct(
        last.alias("end"), F.lit(without_sale).alias("without_sale"), sold_day.alias("sold_day"), returned_day.alias("returned_day"))
    day, none = F.col("day"), F.lit(None).cast("long")
    ends = excess.select("i_item_sk", F.inline(F.array(
        end(F.col("sold"), False, day, none), end(F.col("returned") - F.col("excess"), False, none, day), end(F.col("excess"), True, none, day))))
    # Days that add nothing end where the day before did: the earliest day with an end is the one that reached it.
    ends = ends.groupBy("i_item_sk", "without_sale", "end").agg(F.min("sold_day").alias("sold_day"), F.min("returned_day").alias("returned_day"))
    down = Window.partitionBy("i_item_sk", "without_sale").orderBy(F.desc("end"))
    matches = ends.select(
        "i_item_sk",
        F.last("sold_day", True).over(down).alias("ss_sold_date_sk"),
        F.last("returned_day", True).over(down).alias("sr_returned_date_sk"),
        (F.col("end") - F.lead("end", 1, 0).over(down)).alias("units"))
    return matches.where("units > 0 and sr_returned_date_sk is not null")


RETURNS_FROM_OLDEST_SALES_SQL = """
WITH units AS (
  SELECT ss_item_sk AS item, ss_sold_date_sk AS day, ss_quantity AS sold, 0 AS back
  FROM (SELECT DISTINCT * FROM store_sales) WHERE ss_sold_date_sk IS NOT NULL AND ss_quantity > 0
  UNION ALL
  SELECT sr_item_sk, sr_returned_date_sk, 0, sr_return_quantity
  FROM (SELECT DISTINCT * FROM store_returns) WHERE sr_returned_date_sk IS NOT NULL AND sr_return_quantity > 0),
days AS (SELECT item, day, SUM(sold) AS sold, SUM(back) AS back FROM units GROUP BY 1, 2),
sums AS (SELECT *, SUM(sold) OVER d AS sold_end, SUM(back) OVER d AS back_end FROM days WINDOW d AS (PARTITION BY item ORDER BY day)),
excess AS (SELECT *, GREATEST(0, MAX(back_end - sold_end) OVER (PARTITION BY item ORDER BY day)) AS excess FROM sums),
taken AS (SELECT *, back_end - excess AS taken_end, LAG(back_end - excess, 1, 0) OVER d AS taken_start, LAG(excess, 1, 0) OVER d AS excess_start
          FROM excess WINDOW d AS (PARTITION BY item ORDER BY day))
SELECT s.item, s.day, r.day, CAST(LEAST(s.sold_end, r.taken_end) - GREATEST(s.sold_end - s.sold, r.taken_start) AS BIGINT)
FROM taken s JOIN taken r ON s.item = r.item AND LEAST(s.sold_end, r.taken_end) > GREATEST(s.sold_end - s.sold, r.taken_start)
UNION ALL SELECT item, NULL, day, CAST(excess - excess_start AS BIGINT) FROM taken WHERE excess > excess_start
"""
