"""Approximate counting, quantiles, heavy hitters and sampling.

Distinct counts use Spark's Apache DataSketches HLL aggregate
(`hll_sketch_agg`), quantiles its Greenwald-Khanna based `percentile_approx`.
Both keep a bounded buffer per group and merge buffers after the shuffle, so
memory does not grow with the rows of a group, even for a store holding a
third of all sales. The HLL sketch stores exact hash lists while a group is
small, so small groups are counted without the bias a plain HyperLogLog shows
there, and large groups get the sketch's fixed relative error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_of_day_key
from tillroll.operators.filters import require_present

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8%
# relative standard error (a 5% bound is six standard errors) in at most
# 16 KB per group.
HLL_LG_K = 14
# Accuracy of percentile_approx: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_estimate(column: str, lg_k: int = HLL_LG_K):
    """Aggregate estimating the distinct non-null values of `column`."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))).cast("bigint")


def approx_distinct_customers_per_store(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per store and calendar year."""
    rows = require_present(sales, "ss_store_sk", "ss_sold_date_sk", "ss_customer_sk")
    return rows.groupBy("ss_store_sk", year_of_day_key("ss_sold_date_sk").alias("year")).agg(
        distinct_estimate("ss_customer_sk", lg_k).alias("customers_estimate"))


def approx_distinct_items_per_day(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct items sold per day."""
    return require_present(sales, "ss_sold_date_sk").groupBy("ss_sold_date_sk").agg(
        distinct_estimate("ss_item_sk", lg_k).alias("items_estimate"))


def approx_net_paid_quantiles_per_store(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line net paid per store; n exact."""
    rows = require_present(sales, "ss_store_sk", "ss_net_paid")
    q = F.percentile_approx("ss_net_paid", list(QUANTILES), accuracy)
    agg = rows.groupBy("ss_store_sk").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "ss_store_sk", "n",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)],
    )


def approx_top_items(sales: DataFrame, phi: float = 0.002, eps: float = 0.0005) -> DataFrame:
    """Items on at least a phi share of all sale lines, with their line counts.

    The guarantee asked for is: every item with f >= phi*N is reported, none
    with f < (phi - eps)*N, and each estimate lies within eps*N of f. Counting
    per item with partial aggregation gives f exactly (an estimate with zero
    error), which on Spark costs one small shuffle of (item, count) pairs and
    meets the guarantee for any eps. N is a single scalar count.
    """
    if not 0 <= eps <= phi:
        raise ValueError("need 0 <= eps <= phi")
    n = sales.count()
    per_item = sales.groupBy("ss_item_sk").agg(F.count(F.lit(1)).alias("line_estimate"))
    return per_item.where(F.col("line_estimate") >= F.lit(phi * n))


def sample_sales_by_store(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each sale row drawn independently with probability `fraction`.

    A row is drawn by a hash of its values, its number among equal rows and the
    seed, so the same rows give the same sample however they are stored. Every
    store gets the same expected fraction; rows are returned unchanged.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    drawn = lambda copy: F.pmod(F.xxhash64(F.lit(seed), copy, *sales.columns), F.lit(1 << 40)) < fraction * (1 << 40)
    rows = sales.groupBy(*sales.columns).agg(F.count("*").alias("_copies"))
    copies = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copies.where(drawn(F.col("_copy"))).select(*sales.columns)
