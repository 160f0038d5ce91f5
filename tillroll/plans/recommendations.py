"""Recommend items that a customer hasn't bought yet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.baskets import pair_counts
from tillroll.session import materialise


def item_recommendations(sales: DataFrame, k: int = 10, min_support: float = 0.002, min_lift: float = 1.5) -> DataFrame:
    """The k most promising new items of every customer: ss_customer_sk, rank, ss_item_sk, score.

    An item's score is the log of the share of customers who have it, plus the log
    of its lift for each of the customer's own items that goes with it: how much
    more often customers with that item buy it. Pairs count if at least `min_support` of
    the customers bought both and the lift is `min_lift` or more.

    Only items of such pairs and the best sellers a customer lacks need a score: any
    other item ranks behind those best sellers. So a customer has about as many
    candidates as purchases. Rows without customer are skipped, ties go to the
    smaller item key, and repeated rows change nothing.
    """
    bought = materialise(sales.where("ss_customer_sk is not null").select("ss_customer_sk", "ss_item_sk").distinct())
    customers = materialise(bought.groupBy("ss_customer_sk").agg(F.collect_list("ss_item_sk").alias("items")))
    total = customers.count()
    order = Window.orderBy(F.desc("buyers"), "ss_item_sk")  # one row per item
    popular = bought.groupBy("ss_item_sk").agg(F.count("*").alias("buyers")).withColumn("place", F.row_number().over(order))
    popular = materialise(popular.withColumn("share", F.log(F.col("buyers") / max(total, 1))))

    depth = F.size("items") + k
    best_sellers = customers.select("ss_customer_sk", F.explode(F.sequence(F.lit(1), depth)).alias("place"))
    # Best sellers are in nearly every customer's list, so a shuffle by place or item would put most rows in a few tasks.
    popular = F.broadcast(popular)  # one row per item
    candidates = best_sellers.join(popular, "place").select("ss_customer_sk", "ss_item_sk", F.lit(0.0).alias("gain"))
    pairs = pair_counts(customers, max(1, math.ceil(min_support * total)))
    directions = [F.struct(F.col(x).alias("own"), F.col(y).alias("ss_item_sk")) for x, y in (("item_a", "item_b"), ("item_b", "item_a"))]
    both = pairs.select(F.explode(F.array(*directions)).alias("pair"), "n").select("pair.*", "n")
    buyers = popular.select("ss_item_sk", "buyers")
    rules = both.join(buyers, "ss_item_sk").join(buyers.select(F.col("ss_item_sk").alias("own"), F.col("buyers").alias("own_buyers")), "own")
    lift = F.col("n") / F.col("own_buyers") / (F.col("buyers") / max(total, 1))
    rules = materialise(rules.select("own", "ss_item_sk", lift.alias("lift")).where(F.col("lift") >= min_lift))
    with_own = bought.withColumnRenamed("ss_item_sk", "own").join(rules, "own")
    candidates = candidates.unionByName(with_own.select("ss_customer_sk", "ss_item_sk", F.log("lift").alias("gain")))
    scored = candidates.groupBy("ss_customer_sk", "ss_item_sk").agg(F.sum("gain").alias("gain"))
    new = scored.join(bought, ["ss_customer_sk", "ss_item_sk"], "left_anti").join(popular, "ss_item_sk")
    new = new.withColumn("score", F.col("share") + F.col("gain"))
    ranked = new.withColumn("rank", F.row_number().over(Window.partitionBy("ss_customer_sk").orderBy(F.desc("score"), "ss_item_sk")))
    return ranked.where(F.col("rank") <= k).select("ss_customer_sk", "rank", "ss_item_sk", "score")
