"""Store and day analyses over the typed sales table.

All of them start from one keyed aggregate (per store and day, month or year),
computed with partial aggregation before the shuffle, and then work on that
much smaller table: windows partitioned by store see one row per store day,
never raw sales lines. Where a result needs a chain-wide figure (a grand total
or a day calendar), it is derived from the aggregate, not by moving raw rows
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import DEFAULT_END, DEFAULT_START, month_of_day_key, year_of_day_key
from tillroll.functions.text import city_key, tidy_code
from tillroll.operators.aggregates import floor_space_by_store
from tillroll.operators.filters import any_present, check_day_range, check_k, in_day_range, require_present
from tillroll.operators.ranking import top_k_per_group

AMOUNTS = ("ss_net_paid", "ss_net_paid_inc_tax", "ss_net_profit")


def store_daily_net_paid(sales: DataFrame) -> DataFrame:
    """Per store and day: net paid (null if all null), lines and distinct receipts."""
    return (
        require_present(sales, "ss_store_sk", "ss_sold_date_sk")
        .groupBy("ss_store_sk", "ss_sold_date_sk")
        .agg(F.sum("ss_net_paid").alias("net_paid"),
             F.count(F.lit(1)).alias("line_count"),
             F.countDistinct("ss_ticket_number").alias("ticket_count"))
    )


STORE_DAILY_NET_PAID_SQL = """
SELECT ss_store_sk, ss_sold_date_sk, SUM(ss_net_paid) AS net_paid, COUNT(*) AS line_count,
       COUNT(DISTINCT ss_ticket_number) AS ticket_count
FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL
GROUP BY ss_store_sk, ss_sold_date_sk
"""


def _store_day_totals(sales: DataFrame) -> DataFrame:
    """Exact net paid per (store, day) over rows where all three are present."""
    return (
        require_present(sales, "ss_store_sk", "ss_sold_date_sk", "ss_net_paid")
        .groupBy("ss_store_sk", "ss_sold_date_sk")
        .agg(F.sum("ss_net_paid").alias("net_paid"))
    )


def store_running_net_paid(sales: DataFrame) -> DataFrame:
    """Cumulative net paid per store over its sale days, in day order."""
    days = _store_day_totals(sales).withColumnRenamed("net_paid", "day_net_paid")
    w = Window.partitionBy("ss_store_sk").orderBy("ss_sold_date_sk")
    return days.select(
        "ss_store_sk", "ss_sold_date_sk", "day_net_paid",
        F.sum("day_net_paid").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_net_paid"),
        F.row_number().over(w).alias("day_number"),
    )


STORE_RUNNING_NET_PAID_SQL = """
WITH d AS (
  SELECT ss_store_sk, ss_sold_date_sk, SUM(ss_net_paid) AS day_net_paid FROM store_sales
  WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY 1, 2)
SELECT ss_store_sk, ss_sold_date_sk, day_net_paid,
  SUM(day_net_paid) OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net_paid,
  ROW_NUMBER() OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk) AS day_number
FROM d
"""


def daily_store_rank(sales: DataFrame, k: int = 3) -> DataFrame:
    """For each day, its k stores with the largest net paid; ties to the larger key."""
    check_k(k, minimum=1)
    ranked = top_k_per_group(
        _store_day_totals(sales), k, ["ss_sold_date_sk"],
        [F.col("net_paid").desc(), F.col("ss_store_sk").desc()], "store_rank",
    )
    return ranked.select("ss_sold_date_sk", "store_rank", "ss_store_sk", "net_paid")


DAILY_STORE_RANK_SQL = """
WITH d AS (
  SELECT ss_sold_date_sk, ss_store_sk, SUM(ss_net_paid) AS net_paid FROM store_sales
  WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ss_sold_date_sk ORDER BY net_paid DESC, ss_store_sk DESC) AS store_rank FROM d)
SELECT ss_sold_date_sk, store_rank, ss_store_sk, net_paid FROM r WHERE store_rank <= 3
"""


def top_items_per_store(
    sales: DataFrame, k: int = 5, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Each store's k best-selling items by quantity over [start, end]."""
    check_k(k, minimum=1)
    totals = (
        require_present(in_day_range(sales, start, end), "ss_store_sk", "ss_quantity")
        .groupBy("ss_store_sk", "ss_item_sk")
        .agg(F.sum(F.col("ss_quantity").cast("bigint")).alias("quantity"))
    )
    ranked = top_k_per_group(totals, k, ["ss_store_sk"],
                             [F.col("quantity").desc(), F.col("ss_item_sk").desc()], "item_rank")
    return ranked.select("ss_store_sk", "item_rank", "ss_item_sk", "quantity")


TOP_ITEMS_PER_STORE_SQL = """
WITH t AS (
  SELECT ss_store_sk, ss_item_sk, CAST(SUM(ss_quantity) AS BIGINT) AS quantity FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179 AND ss_store_sk IS NOT NULL AND ss_quantity IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ss_store_sk ORDER BY quantity DESC, ss_item_sk DESC) AS item_rank FROM t)
SELECT ss_store_sk, item_rank, ss_item_sk, quantity FROM r WHERE item_rank <= 5
"""


def monthly_net_paid_by_store(sales: DataFrame) -> DataFrame:
    """Net paid and distinct sale days per store per calendar month."""
    rows = require_present(sales, "ss_store_sk", "ss_sold_date_sk", "ss_net_paid")
    return (
        rows.groupBy("ss_store_sk", year_of_day_key("ss_sold_date_sk").alias("year"),
                     month_of_day_key("ss_sold_date_sk").alias("month"))
        .agg(F.sum("ss_net_paid").alias("net_paid"), F.countDistinct("ss_sold_date_sk").alias("sale_days"))
    )


_YEAR_SQL = "CAST(year(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS INTEGER)"
_MONTH_SQL = "CAST(month(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS INTEGER)"

MONTHLY_NET_PAID_BY_STORE_SQL = f"""
SELECT ss_store_sk, {_YEAR_SQL} AS year, {_MONTH_SQL} AS month,
       SUM(ss_net_paid) AS net_paid, COUNT(DISTINCT ss_sold_date_sk) AS sale_days
FROM store_sales
WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
GROUP BY 1, 2, 3
"""


def yearly_store_growth(sales: DataFrame) -> DataFrame:
    """Each store's yearly net paid beside the previous calendar year's and the growth."""
    rows = require_present(sales, "ss_store_sk", "ss_sold_date_sk", "ss_net_paid")
    years = rows.groupBy("ss_store_sk", year_of_day_key("ss_sold_date_sk").alias("year")).agg(
        F.sum("ss_net_paid").alias("net_paid"))
    w = Window.partitionBy("ss_store_sk").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_paid = F.lag("net_paid").over(w)
    with_prev = years.select(
        "ss_store_sk", "year", "net_paid",
        F.when(prev_year == F.col("year") - 1, prev_paid).alias("prev_net_paid"),
    )
    growth = F.when(
        F.col("prev_net_paid").isNotNull() & (F.col("prev_net_paid") != 0),
        (F.col("net_paid") - F.col("prev_net_paid")).cast("double") / F.col("prev_net_paid").cast("double"),
    )
    return with_prev.withColumn("growth", growth)


YEARLY_STORE_GROWTH_SQL = f"""
WITH y AS (
  SELECT ss_store_sk, {_YEAR_SQL} AS year, SUM(ss_net_paid) AS net_paid FROM store_sales
  WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY 1, 2)
SELECT a.ss_store_sk, a.year, a.net_paid, b.net_paid AS prev_net_paid,
  CASE WHEN b.net_paid IS NOT NULL AND b.net_paid <> 0
       THEN CAST(a.net_paid - b.net_paid AS DOUBLE) / CAST(b.net_paid AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.ss_store_sk = b.ss_store_sk AND b.year = a.year - 1
"""


def store_revenue_share(sales: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Each store's share of all net paid over [start, end].

    The grand total includes sales without a store. It is taken over the
    per-store aggregate (one row per store, including the null-store group), so
    the window that spreads it holds one row per store, never raw lines.
    """
    per_store = (
        require_present(in_day_range(sales, start, end), "ss_net_paid")
        .groupBy("ss_store_sk").agg(F.sum("ss_net_paid").alias("net_paid"))
    )
    grand = F.sum("net_paid").over(Window.partitionBy())
    shared = per_store.select("ss_store_sk", "net_paid", grand.cast("decimal(22,2)").alias("grand_total"))
    share = F.when(F.col("grand_total") != 0,
                   F.col("net_paid").cast("double") / F.col("grand_total").cast("double"))
    return shared.where(F.col("ss_store_sk").isNotNull()).withColumn("share", share)


STORE_REVENUE_SHARE_SQL = """
WITH q AS (SELECT * FROM store_sales
           WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179 AND ss_net_paid IS NOT NULL),
g AS (SELECT SUM(ss_net_paid) AS grand_total FROM q)
SELECT ss_store_sk, SUM(ss_net_paid) AS net_paid, MAX(grand_total) AS grand_total,
  CASE WHEN MAX(grand_total) <> 0 THEN CAST(SUM(ss_net_paid) AS DOUBLE) / CAST(MAX(grand_total) AS DOUBLE) END AS share
FROM q, g WHERE ss_store_sk IS NOT NULL GROUP BY ss_store_sk
"""


def net_paid_per_floor_space(
    sales: DataFrame, stores: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Net paid per unit of floor space for stores that have both; null where the floor space is 0."""
    totals = (
        require_present(in_day_range(sales, start, end), "ss_store_sk", "ss_net_paid")
        .groupBy("ss_store_sk").agg(F.sum("ss_net_paid").alias("net_paid"))
    )
    floors = floor_space_by_store(stores.select("s_store_sk", "s_floor_space"))
    joined = totals.join(floors, totals["ss_store_sk"] == floors["s_store_sk"], "inner")
    return joined.select(
        "ss_store_sk", "net_paid", F.col("s_floor_space").alias("floor_space"),
        F.try_divide(F.col("net_paid").cast("double"), F.col("s_floor_space").cast("double")).alias("net_paid_per_unit"),
    )


NET_PAID_PER_FLOOR_SPACE_SQL = """
WITH t AS (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net_paid FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY 1),
f AS (SELECT s_store_sk, MAX(s_floor_space) AS floor_space FROM store
      WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY 1)
SELECT ss_store_sk, net_paid, floor_space, CAST(net_paid AS DOUBLE) / CAST(floor_space AS DOUBLE) AS net_paid_per_unit
FROM t JOIN f ON ss_store_sk = s_store_sk
"""


def current_store_state(stores: DataFrame) -> DataFrame:
    """(s_store_sk, s_state): for each version's key, the tidied state of its store's current version.

    Versions of a store share s_store_id. The current one has no end date, else
    the latest; ties go to the largest s_store_sk, then the largest state. A key
    that names several stores belongs to the largest s_store_id.
    """
    state = tidy_code("s_state")
    rank = F.struct(F.col("s_rec_end_date").isNull(), "s_rec_end_date", "s_store_sk", state.alias("state"))
    current = stores.groupBy("s_store_id").agg(F.max(rank)["state"].alias("s_state"))
    keys = stores.where("s_store_sk is not null").groupBy("s_store_sk").agg(F.max("s_store_id").alias("s_store_id"))
    return keys.join(current, "s_store_id").select("s_store_sk", "s_state")


def net_paid_rollup_by_state_store_year(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Net paid per (state, store, year), with per-state subtotals and a grand total.

    Sales are first totalled per (store, year), so the join to the store
    dimension and the grouping sets run on one row per store and year.
    """
    per_store_year = (
        require_present(sales, "ss_store_sk", "ss_sold_date_sk", "ss_net_paid")
        .groupBy("ss_store_sk", year_of_day_key("ss_sold_date_sk").alias("year"))
        .agg(F.sum("ss_net_paid").alias("net_paid"))
    )
    states = current_store_state(stores)
    joined = per_store_year.join(states, per_store_year["ss_store_sk"] == states["s_store_sk"], "left").select(
        "s_state", "ss_store_sk", "year", "net_paid")
    grouped = joined.groupingSets(
        [["s_state", "ss_store_sk", "year"], ["s_state"], []], "s_state", "ss_store_sk", "year"
    ).agg(F.sum("net_paid").alias("net_paid"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 3, "state").otherwise("all")
    return grouped.select(level.alias("level"), "s_state", "ss_store_sk", "year",
                          F.col("net_paid").cast("decimal(22,2)").alias("net_paid"))


NET_PAID_ROLLUP_BY_STATE_STORE_YEAR_SQL = f"""
WITH cur AS (
  SELECT k.s_store_sk, v.s_state
  FROM (SELECT s_store_sk, MAX(s_store_id) AS s_store_id FROM store WHERE s_store_sk IS NOT NULL GROUP BY 1) k
  JOIN (SELECT s_store_id, upper(regexp_replace(s_state, '^\\s+|\\s+$', '', 'g')) AS s_state,
               ROW_NUMBER() OVER (PARTITION BY s_store_id ORDER BY (s_rec_end_date IS NULL) DESC,
                 s_rec_end_date DESC NULLS LAST, s_store_sk DESC NULLS LAST, s_state DESC NULLS LAST) AS rn
        FROM store) v ON v.s_store_id = k.s_store_id AND v.rn = 1),
d AS (
  SELECT c.s_state, s.ss_store_sk, {_YEAR_SQL} AS year, s.ss_net_paid
  FROM store_sales s LEFT JOIN cur c ON s.ss_store_sk = c.s_store_sk
  WHERE s.ss_store_sk IS NOT NULL AND s.ss_sold_date_sk IS NOT NULL AND s.ss_net_paid IS NOT NULL)
SELECT 'detail' AS level, s_state, ss_store_sk, year, SUM(ss_net_paid) AS net_paid FROM d GROUP BY 2, 3, 4
UNION ALL
SELECT 'state', s_state, NULL, NULL, SUM(ss_net_paid) FROM d GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, NULL, SUM(ss_net_paid) FROM d
"""


def net_paid_by_city(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Net paid and distinct stores per city, matching city spellings loosely."""
    cities = (
        stores.where(F.col("s_store_sk").isNotNull())
        .groupBy("s_store_sk").agg(F.min(city_key("s_city")).alias("city_key"))
    )
    per_store = (
        require_present(sales, "ss_store_sk", "ss_net_paid")
        .groupBy("ss_store_sk").agg(F.sum("ss_net_paid").alias("net_paid"))
    )
    joined = per_store.join(cities, per_store["ss_store_sk"] == cities["s_store_sk"], "left")
    return joined.groupBy("city_key").agg(
        F.sum("net_paid").cast("decimal(22,2)").alias("net_paid"),
        F.countDistinct("ss_store_sk").alias("stores"))


NET_PAID_BY_CITY_SQL = """
WITH c AS (
  SELECT s_store_sk, MIN(NULLIF(lower(regexp_replace(regexp_replace(s_city, '^\\s+|\\s+$', '', 'g'),
                                                     '\\s+', ' ', 'g')), '')) AS city_key
  FROM store WHERE s_store_sk IS NOT NULL GROUP BY 1)
SELECT city_key, SUM(ss_net_paid) AS net_paid, COUNT(DISTINCT ss_store_sk) AS stores
FROM store_sales LEFT JOIN c ON ss_store_sk = s_store_sk
WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
GROUP BY 1
"""


def daily_counts_with_gaps(sales: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Sale row counts for every day of [start, end], zero where there were none.

    The calendar is generated by Spark (`range`), so a long range never passes
    through the driver; it is joined to the per-day counts.
    """
    check_day_range(start, end)
    spark = sales.sparkSession
    counts = (
        in_day_range(sales, start, end).where(any_present(AMOUNTS))
        .groupBy("ss_sold_date_sk").agg(F.count(F.lit(1)).alias("sales_count"))
    )
    days = spark.range(start, end + 1).select(F.col("id").cast("int").alias("ss_sold_date_sk"))
    return (
        days.join(counts, "ss_sold_date_sk", "left")
        .select("ss_sold_date_sk", F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"))
        .orderBy("ss_sold_date_sk")
    )


DAILY_COUNTS_WITH_GAPS_SQL = """
WITH days AS (SELECT CAST(range AS INTEGER) AS ss_sold_date_sk FROM range(2450815, 2451180)),
c AS (SELECT ss_sold_date_sk, COUNT(*) AS n FROM store_sales
      WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179
        AND COALESCE(ss_net_paid, ss_net_paid_inc_tax, ss_net_profit) IS NOT NULL GROUP BY 1)
SELECT d.ss_sold_date_sk, COALESCE(n, 0) AS sales_count FROM days d LEFT JOIN c USING (ss_sold_date_sk)
ORDER BY 1
"""

TRAILING_DAYS = 7


def moving_average_daily_net_paid(sales: DataFrame) -> DataFrame:
    """Chain-wide daily net paid with its trailing seven-day total and average.

    Each day's total is credited to itself and the six following days and the
    credits are summed per day: a distributed trailing sum with no ordered,
    single-partition window.
    """
    daily = (
        require_present(sales, "ss_sold_date_sk", "ss_net_paid")
        .groupBy("ss_sold_date_sk").agg(F.sum("ss_net_paid").alias("net_paid"))
    )
    bounds = daily.agg(F.min("ss_sold_date_sk").alias("lo"), F.max("ss_sold_date_sk").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("ss_sold_date_sk"))
    credits = (
        daily.select(F.explode(F.sequence(F.col("ss_sold_date_sk"), F.col("ss_sold_date_sk") + (TRAILING_DAYS - 1)))
                     .alias("ss_sold_date_sk"), "net_paid")
        .groupBy("ss_sold_date_sk").agg(F.sum("net_paid").alias("total_7d"))
    )
    out = days.join(daily, "ss_sold_date_sk", "left").join(credits, "ss_sold_date_sk", "left")
    total = F.coalesce(F.col("total_7d"), F.lit(0)).cast("decimal(32,2)")
    return out.select(
        F.col("ss_sold_date_sk").cast("int").alias("ss_sold_date_sk"),
        F.coalesce(F.col("net_paid"), F.lit(0)).cast("decimal(22,2)").alias("net_paid"),
        total.alias("total_7d"),
        (total.cast("double") / F.lit(float(TRAILING_DAYS))).alias("avg_7d"),
    )


MOVING_AVERAGE_DAILY_NET_PAID_SQL = """
WITH d AS (SELECT ss_sold_date_sk, SUM(ss_net_paid) AS net_paid FROM store_sales
           WHERE ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(range AS INTEGER) AS ss_sold_date_sk FROM range(
           (SELECT MIN(ss_sold_date_sk) FROM d), (SELECT MAX(ss_sold_date_sk) FROM d) + 1)),
f AS (SELECT days.ss_sold_date_sk, COALESCE(d.net_paid, 0) AS net_paid FROM days LEFT JOIN d USING (ss_sold_date_sk))
SELECT ss_sold_date_sk, net_paid,
  SUM(net_paid) OVER (ORDER BY ss_sold_date_sk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS total_7d,
  CAST(SUM(net_paid) OVER (ORDER BY ss_sold_date_sk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM f
"""


def store_day_anomalies(sales: DataFrame, z: float = 3.0) -> DataFrame:
    """Store days whose net paid lies at least z standard deviations from the store's mean."""
    days = _store_day_totals(sales)
    w = Window.partitionBy("ss_store_sk")
    stats = days.select(
        "ss_store_sk", "ss_sold_date_sk", "net_paid",
        F.avg(F.col("net_paid").cast("double")).over(w).alias("mean"),
        F.stddev_pop(F.col("net_paid").cast("double")).over(w).alias("stddev"),
    )
    score = (F.col("net_paid").cast("double") - F.col("mean")) / F.col("stddev")
    return stats.where(F.col("stddev") > 0).withColumn("score", score).where(F.abs(F.col("score")) >= z)


STORE_DAY_ANOMALIES_SQL = """
WITH d AS (
  SELECT ss_store_sk, ss_sold_date_sk, SUM(ss_net_paid) AS net_paid FROM store_sales
  WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, AVG(CAST(net_paid AS DOUBLE)) OVER (PARTITION BY ss_store_sk) AS mean,
             STDDEV_POP(CAST(net_paid AS DOUBLE)) OVER (PARTITION BY ss_store_sk) AS stddev FROM d)
SELECT ss_store_sk, ss_sold_date_sk, net_paid, mean, stddev, (CAST(net_paid AS DOUBLE) - mean) / stddev AS score
FROM s WHERE stddev > 0 AND abs((CAST(net_paid AS DOUBLE) - mean) / stddev) >= 3.0
"""


def loss_making_lines_by_store(sales: DataFrame) -> DataFrame:
    """Per store: lines with a profit, how many lost money, and the total loss."""
    rows = require_present(sales, "ss_store_sk", "ss_net_profit")
    loss = F.col("ss_net_profit") < 0
    agg = rows.groupBy("ss_store_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(loss).alias("loss_lines"),
        F.coalesce(F.sum(F.when(loss, F.col("ss_net_profit"))), F.lit(0)).cast("decimal(22,2)").alias("loss_amount"),
    )
    return agg.withColumn("loss_share", F.col("loss_lines").cast("double") / F.col("lines").cast("double"))


LOSS_MAKING_LINES_BY_STORE_SQL = """
SELECT ss_store_sk, COUNT(*) AS lines, COUNT(*) FILTER (WHERE ss_net_profit < 0) AS loss_lines,
  COALESCE(SUM(ss_net_profit) FILTER (WHERE ss_net_profit < 0), 0) AS loss_amount,
  CAST(COUNT(*) FILTER (WHERE ss_net_profit < 0) AS DOUBLE) / COUNT(*) AS loss_share
FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL GROUP BY 1
"""


def promotion_effect_by_store(sales: DataFrame) -> DataFrame:
    """Per store, lines, units and net paid with and without a promotion."""
    promoted = F.coalesce(F.col("ss_promo_sk") > 0, F.lit(False))
    return (
        require_present(sales, "ss_store_sk")
        .groupBy("ss_store_sk", promoted.alias("promoted"))
        .agg(F.count(F.lit(1)).alias("lines"),
             F.coalesce(F.sum(F.col("ss_quantity").cast("bigint")), F.lit(0)).alias("quantity"),
             F.coalesce(F.sum("ss_net_paid"), F.lit(0)).cast("decimal(22,2)").alias("net_paid"))
    )


PROMOTION_EFFECT_BY_STORE_SQL = """
SELECT ss_store_sk, COALESCE(ss_promo_sk > 0, FALSE) AS promoted, COUNT(*) AS lines,
  COALESCE(SUM(ss_quantity), 0) AS quantity, COALESCE(SUM(ss_net_paid), 0) AS net_paid
FROM store_sales WHERE ss_store_sk IS NOT NULL GROUP BY 1, 2
"""


def top_stores_by_net_profit(
    sales: DataFrame, k: int = 10, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """The k stores with the largest total net profit over [start, end], largest first.

    Rows need a day in range, a store and a net profit; ties go to the larger
    store key. Profit is often negative, so a store may rank with a loss.
    """
    check_k(k)
    totals = (
        require_present(in_day_range(sales, start, end), "ss_store_sk", "ss_net_profit")
        .groupBy("ss_store_sk").agg(F.sum("ss_net_profit").alias("net_profit"),
                                    F.count(F.lit(1)).alias("line_count"))
    )
    order = [F.col("net_profit").desc(), F.col("ss_store_sk").desc()]
    return totals.orderBy(*order).limit(k).orderBy(*order)


TOP_STORES_BY_NET_PROFIT_SQL = """
SELECT ss_store_sk, SUM(ss_net_profit) AS net_profit, COUNT(*) AS line_count FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2450815 AND 2451179 AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
GROUP BY 1 ORDER BY net_profit DESC, ss_store_sk DESC LIMIT 10
"""


def weekday_sales_profile(sales: DataFrame) -> DataFrame:
    """Per store and weekday (1 = Sunday .. 7 = Saturday): sale days, and average
    lines and net paid per sale day.

    The average is over days with at least one line of that store, counted from
    rows with store and day present; net paid sums the present values.
    """
    days = (
        require_present(sales, "ss_store_sk", "ss_sold_date_sk")
        .groupBy("ss_store_sk", "ss_sold_date_sk")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("ss_net_paid"), F.lit(0)).alias("net_paid"))
    )
    weekday = F.dayofweek(F.date_from_unix_date(F.col("ss_sold_date_sk") - F.lit(2440588)))
    return days.groupBy("ss_store_sk", weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("sale_days"),
        (F.sum("lines") / F.count(F.lit(1))).alias("avg_lines"),
        (F.sum("net_paid").cast("double") / F.count(F.lit(1))).alias("avg_net_paid"),
    )


WEEKDAY_SALES_PROFILE_SQL = """
WITH d AS (
  SELECT ss_store_sk, ss_sold_date_sk, COUNT(*) AS lines, COALESCE(SUM(ss_net_paid), 0) AS net_paid
  FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL GROUP BY 1, 2)
SELECT ss_store_sk, CAST(dayofweek(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) + 1 AS INTEGER) AS weekday,
  COUNT(*) AS sale_days, CAST(SUM(lines) AS DOUBLE) / COUNT(*) AS avg_lines,
  CAST(SUM(net_paid) AS DOUBLE) / COUNT(*) AS avg_net_paid
FROM d GROUP BY 1, 2
"""
