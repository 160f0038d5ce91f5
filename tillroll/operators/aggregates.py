"""Keyed totals over the sales and store tables.

Each is one `groupBy().agg()`: Spark plans a partial hash aggregate before the
shuffle, so a hot key (a store with a third of all rows) is summed map-side and
crosses the network as one row per task. Money sums are exact decimals
(decimal(12,2) sums to decimal(22,2)); integer sums are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.filters import require_present


def net_paid_by_store(sales: DataFrame) -> DataFrame:
    """(ss_store_sk, net_paid, line_count) over rows with store and net paid."""
    return (
        require_present(sales, "ss_store_sk", "ss_net_paid")
        .groupBy("ss_store_sk")
        .agg(F.sum("ss_net_paid").alias("net_paid"), F.count(F.lit(1)).alias("line_count"))
    )


def quantity_by_item(sales: DataFrame) -> DataFrame:
    """(ss_item_sk, quantity) with a 64-bit quantity sum, no wrap-around."""
    return (
        require_present(sales, "ss_item_sk", "ss_quantity")
        .groupBy("ss_item_sk")
        .agg(F.sum(F.col("ss_quantity").cast("bigint")).alias("quantity"))
    )


def net_paid_inc_tax_by_day(sales: DataFrame) -> DataFrame:
    """(ss_sold_date_sk, net_paid_inc_tax) over rows with the amount present."""
    return (
        require_present(sales, "ss_sold_date_sk", "ss_net_paid_inc_tax")
        .groupBy("ss_sold_date_sk")
        .agg(F.sum("ss_net_paid_inc_tax").alias("net_paid_inc_tax"))
    )


def count_by_day(sales: DataFrame) -> DataFrame:
    """(ss_sold_date_sk, sales_count): rows, not receipts, per day."""
    return (
        require_present(sales, "ss_sold_date_sk")
        .groupBy("ss_sold_date_sk")
        .agg(F.count(F.lit(1)).alias("sales_count"))
    )


def floor_space_by_store(stores: DataFrame) -> DataFrame:
    """(s_store_sk, s_floor_space): the largest floor space recorded per key.

    Rows with a null key or floor space are ignored, and duplicate or
    conflicting versions of a key collapse into one row, so joining it never
    fans out.
    """
    return (
        require_present(stores, "s_store_sk", "s_floor_space")
        .groupBy("s_store_sk")
        .agg(F.max("s_floor_space").alias("s_floor_space"))
    )


def store_dimension(stores: DataFrame) -> DataFrame:
    """(s_store_sk, s_floor_space, has_store_row): one row per non-null store key.

    s_floor_space is the largest non-null floor space of the key, null if it
    has none; has_store_row is always true and marks matches after a join.
    """
    return (
        stores.where(F.col("s_store_sk").isNotNull())
        .groupBy("s_store_sk")
        .agg(F.max("s_floor_space").alias("s_floor_space"))
        .withColumn("has_store_row", F.lit(True))
    )
