"""What customers do over time and across stores: purchase sequences, shared customers, shifts of a store's share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.baskets import min_count_for
from tillroll.plans.store_versions import FIRST_DAY
from tillroll.session import materialise


def purchase_sequences(sales: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Items bought one after another, each on a later day: items, customers, support.

    A sequence of two or more items is listed if at least `min_support` of the
    customers with two or more sale days follow it, and two at least; other purchases
    may lie between. PrefixSpan grows them in parallel. It also finds items bought on
    one day, which are left out here.
    """
    rows = sales.where("ss_customer_sk is not null and ss_sold_date_sk is not null")
    days = rows.groupBy("ss_customer_sk", "ss_sold_date_sk").agg(F.array_sort(F.collect_set("ss_item_sk")).alias("items"))
    visits = F.array_sort(F.collect_list(F.struct("ss_sold_date_sk", "items")))
    histories = materialise(days.groupBy("ss_customer_sk").agg(visits.alias("visits")).where(F.size("visits") > 1).select(F.col("visits.items").alias("sequence")))
    total = histories.count()
    least = max(2, min_count_for(min_support, total))
    mined = PrefixSpan(minSupport=max(0.0, min(1.0, (least - 0.5) / max(total, 1))), maxPatternLength=1 << 30, maxLocalProjDBSize=1_000_000)
    if total < 2:
        empty = "items array<int>, customers long, support double"
        return sales.sparkSession.createDataFrame([], empty)
    found = mined.findFrequentSequentialPatterns(histories)
    one_by_one = (F.size("sequence") > 1) & F.forall("sequence", lambda x: F.size(x) == 1)
    return found.where(one_by_one).select(
        F.flatten("sequence").alias("items"), F.col("freq").alias("customers"), (F.col("freq") / total).alias("support"))


def store_customer_overlap(sales: DataFrame) -> DataFrame:
    """For each pair of stores with common customers: how many each has, how many buy in both, and their share of the smaller.

    Customers with the same set of stores are counted first, so that pairs are
    formed once for each set and not for each customer.
    """
    rows = sales.where("ss_store_sk is not null and ss_customer_sk is not null").select("ss_store_sk", "ss_customer_sk")
    sets = rows.groupBy("ss_customer_sk").agg(F.array_sort(F.collect_set("ss_store_sk")).alias("stores"))
    sets = materialise(sets.groupBy("stores").agg(F.count("*").alias("customers")))
    each = sets.select(F.explode("stores").alias("store"), "customers").groupBy("store").agg(F.sum("customers").alias("customers"))
    firsts = sets.select("stores", "customers", F.posexplode("stores").alias("place", "store_a"))
    later = F.explode(F.slice("stores", F.col("place") + 2, F.size("stores"))).alias("store_b")
    shared = firsts.select("store_a", later, "customers").groupBy("store_a", "store_b").agg(F.sum("customers").alias("shared"))
    counts = lambda x: each.select(F.col("store").alias(f"store_{x}"), F.col("customers").alias(f"customers_{x}"))
    return shared.join(counts("a"), "store_a").join(counts("b"), "store_b").select(
        "store_a", "store_b", "customers_a", "customers_b", "shared",
        (F.col("shared") / F.least("customers_a", "customers_b")).alias("overlap"))


STORE_CUSTOMER_OVERLAP_SQL = """
WITH b AS (SELECT DISTINCT ss_store_sk AS s, ss_customer_sk AS c FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_customer_sk IS NOT NULL),
n AS (SELECT s, COUNT(*) AS n FROM b GROUP BY s),
p AS (SELECT x.s AS store_a, y.s AS store_b, COUNT(*) AS shared FROM b x JOIN b y ON x.c = y.c AND x.s < y.s GROUP BY 1, 2)
SELECT store_a, store_b, a.n, z.n, shared, CAST(shared AS DOUBLE) / LEAST(a.n, z.n)
FROM p JOIN n a ON a.s = store_a JOIN n z ON z.s = store_b
"""


def cheapest_cuts(shares: np.ndarray, min_weeks: int) -> list[int]:
    """First weeks of the periods after the first that explain a series at the lowest cost.

    A period costs its squared deviations from its mean, plus 3 v ln(n), with v half
    the mean squared change from week to week.
    """
    n = len(shares)
    v = float(np.mean(np.diff(shares) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * min_weeks or v == 0:
        return []
    level = shares - shares.mean()
    sums, squares = np.concatenate([[0], np.cumsum(level)]), np.concatenate([[0], np.cumsum(level**2)])
    best, origin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(min_weeks, n + 1):
        start = np.arange(0, end - min_weeks + 1)
        cost = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = best[start] + cost + 3 * v * np.log(n)
        origin[end] = start[np.argmin(total)]
        best[end] = total[origin[end]]
    cuts, at = [], n
    while at:
        at = int(origin[at])
        cuts.append(at)
    return cuts[-2::-1]


def store_level_shifts(sales: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Weeks from which a store's share of the chain's receipts stays at another level: ss_store_sk, week, share_before, share_after.

    Weeks start on Monday; only those with sales count. Each store's weekly shares
    are cut into periods of at least `min_weeks` where that pays (`cheapest_cuts`).
    A task holds one store's weeks at a time.
    """
    rows = sales.where("ss_store_sk is not null and ss_sold_date_sk is not null")
    week = F.floor((F.col("ss_sold_date_sk") - F.lit(FIRST_DAY).cast("bigint") + 3) / 7).alias("week")
    receipts = rows.select("ss_store_sk", week, "ss_ticket_number").distinct().groupBy("ss_store_sk", "week").agg(F.count("ss_ticket_number").alias("receipts"))
    receipts = materialise(receipts)
    totals = {x["week"]: x["n"] for x in receipts.groupBy("week").agg(F.sum("receipts").alias("n")).collect()}  # one row per week
    weeks = np.array(sorted(totals), np.int64)
    chain = np.array([totals[x] for x in weeks.tolist()], np.float64)

    def shifts(store: pd.DataFrame) -> pd.DataFrame:
        shares = np.zeros(len(weeks))
        shares[np.searchsorted(weeks, store["week"])] = store["receipts"]
        shares = np.divide(shares, chain, out=np.zeros(len(weeks)), where=chain > 0)
        cuts = cheapest_cuts(shares, min_weeks)
        means = [x.mean() for x in np.split(shares, cuts)]
        return pd.DataFrame({
            "ss_store_sk": store["ss_store_sk"].iloc[0], "monday": weeks[cuts] * 7 - 3, "share_before": means[:-1], "share_after": means[1:]})

    found = receipts.groupBy("ss_store_sk").applyInPandas(shifts, "ss_store_sk int, monday int, share_before double, share_after double")
    return found.select("ss_store_sk", F.date_from_unix_date("monday").alias("week"), "share_before", "share_after")
