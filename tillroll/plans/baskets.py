"""Market-basket analysis: item pairs, frequent item sets and association rules.

A basket is the set of distinct items on one receipt. Pairs are counted
directly, with an aggregate that can spill: no task holds more than one basket
at once. Larger sets come from Spark MLlib's FP-Growth, a parallel FP-tree
algorithm: items are counted with a distributed aggregate, each basket is split
into conditional transactions sent to the partition of one item, and every
partition grows its own trees.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialise


def baskets(sales: DataFrame) -> DataFrame:
    """(ss_ticket_number, items): the sorted distinct items of every receipt."""
    return sales.groupBy("ss_ticket_number").agg(
        F.array_sort(F.collect_set("ss_item_sk")).alias("items"))


def _fit(basket_df: DataFrame, total: int, min_count: int, min_confidence: float = 0.0) -> FPGrowthModel:
    """FP-Growth keeping item sets in at least `min_count` baskets.

    FP-Growth's own threshold is ceil(minSupport * T); asking for
    (min_count - 0.5) / T makes that exactly min_count, free of rounding.
    """
    min_support = (min_count - 0.5) / total if total else 1.0
    fp = FPGrowth(itemsCol="items", minSupport=min(max(min_support, 0.0), 1.0),
                  minConfidence=min_confidence)
    return fp.fit(basket_df.select("items"))


def min_count_for(min_support: float, total: int) -> int:
    """Smallest basket count that reaches min_support * total."""
    return max(1, math.ceil(min_support * total - 1e-9))


def pair_counts(basket_df: DataFrame, min_count: int) -> DataFrame:
    """(item_a, item_b, n): every two items, the smaller first, that n >= `min_count` baskets hold both.

    `items` has no repeats. A pair is never more frequent than its items, so
    others are left out first. `basket_df` is read twice.
    """
    numbered = basket_df.select(F.monotonically_increasing_id().alias("basket"), "items")
    single = numbered.select("basket", F.explode("items").alias("item"))
    frequent = single.groupBy("item").count().where(F.col("count") >= min_count).select("item")
    kept = single.join(F.broadcast(frequent), "item", "left_semi")  # a part of the catalogue
    kept = kept.groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("items"))
    first = kept.select("items", F.posexplode("items").alias("place", "item_a"))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = first.select("item_a", F.explode(later).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def frequent_item_sets(sales: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every item set found in at least min_support of the receipts, any size."""
    b = materialise(baskets(sales))
    total = b.count()
    model = _fit(b, total, min_count_for(min_support, total))
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("tickets"),
    )


def frequent_item_pairs(sales: DataFrame, min_tickets: int | None = None) -> DataFrame:
    """Item pairs bought together on at least `min_tickets` receipts, with support.

    The default threshold is max(20, ceil(0.0002 * receipts)).
    """
    b = materialise(baskets(sales))
    total = b.count()
    if min_tickets is None:
        min_tickets = max(20, math.ceil(0.0002 * total))
    pairs = pair_counts(b, min_tickets).withColumnRenamed("n", "tickets")
    return pairs.withColumn("support", F.col("tickets").cast("double") / F.lit(float(total)))


def item_association_rules(
    sales: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1
) -> DataFrame:
    """Rules X -> y with support, confidence and lift above the thresholds."""
    b = materialise(baskets(sales))
    total = b.count()
    model = _fit(b, total, min_count_for(min_support, total), min_confidence)
    rules = model.associationRules.where(F.col("confidence") >= min_confidence)
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )


FREQUENT_ITEM_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT ss_ticket_number, ss_item_sk FROM store_sales),
t AS (SELECT COUNT(DISTINCT ss_ticket_number) AS n FROM store_sales),
p AS (SELECT x.ss_item_sk AS item_a, y.ss_item_sk AS item_b, COUNT(*) AS tickets
      FROM b x JOIN b y ON x.ss_ticket_number = y.ss_ticket_number AND x.ss_item_sk < y.ss_item_sk
      GROUP BY 1, 2)
SELECT item_a, item_b, tickets, CAST(tickets AS DOUBLE) / n AS support FROM p, t
WHERE tickets >= GREATEST(20, CEIL(0.0002 * n))
"""
