"""Quantiles of line net paid for any range of days, from stored sketches.

Every load leaves one small sketch per store and day, and one per store and month.
Sketches merge, so a range needs those of its whole months and of the days beside
them, and never the sales themselves. Late lines simply add sketches of old days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import DEFAULT_END, UNIX_EPOCH_JULIAN_DAY, date_to_day_key, day_key_to_date
from tillroll.operators.filters import check_day_range, require_present

#: Size of a sketch: with 800, ranks are off by at most 0.6% in 99 of 100 cases. A sketch takes at most about 20 KB.
SKETCH_SIZE = 800
SKETCH_SCHEMA = "ss_store_sk int, first_day int, sketch binary, load string, span string"


def add_sales(sales: DataFrame, table: str, load: str, work: str) -> None:
    """Store the sketches of one load of sales. The same load name replaces what it had stored before.

    Lines without store, day or net paid are left out. `work` is a new folder for intermediate results.
    """
    rows = require_present(sales, "ss_store_sk", "ss_sold_date_sk", "ss_net_paid")
    cents = (F.col("ss_net_paid") * 100).cast("long")
    days = rows.groupBy("ss_store_sk", F.col("ss_sold_date_sk").alias("first_day")).agg(F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))
    days.write.parquet(work)
    days = sales.sparkSession.read.parquet(work)
    month = date_to_day_key(F.trunc(day_key_to_date("first_day"), "month"))
    months = days.groupBy("ss_store_sk", month.alias("first_day")).agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    both = days.withColumn("span", F.lit("day")).unionByName(months.withColumn("span", F.lit("month")))
    both.write.mode("overwrite").partitionBy("span").parquet(f"{table}/load={load}")


def whole_months(start: int, end: int) -> tuple[int, int]:
    """First and last day key of the whole months between two days; the first is larger if there are none."""
    epoch = datetime.date(1970, 1, 1)
    day = lambda key: epoch + datetime.timedelta(key - UNIX_EPOCH_JULIAN_DAY)
    key = lambda date: (date - epoch).days + UNIX_EPOCH_JULIAN_DAY
    first = day(start)
    if first.day > 1:
        first = (first.replace(day=1) + datetime.timedelta(32)).replace(day=1)
    return key(first), key(day(end + 1).replace(day=1)) - 1


def quantiles_between(spark: SparkSession, table: str, start: int, end: int) -> DataFrame:
    """Lines, median, 90th and 99th percentile of net paid per store over [start, end]. `n` is exact."""
    check_day_range(start, end)
    first, last = whole_months(start, end)
    in_months = F.col("first_day").between(first, last)
    needed = F.when(F.col("span") == "month", in_months).otherwise(F.col("first_day").between(start, end) & ~in_months)
    sketches = spark.read.schema(SKETCH_SCHEMA).parquet(table).where(F.col("first_day").between(start, end) & needed)
    merged = sketches.groupBy("ss_store_sk").agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    quantile = lambda rank: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) / F.lit(100)).cast("decimal(12,2)")
    return merged.select(
        "ss_store_sk", F.kll_sketch_get_n_bigint("sketch").alias("n"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))


def trailing_quantiles(spark: SparkSession, table: str, end: int = DEFAULT_END, periods: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """The quantiles of the last so many `days` up to `end`, for each period."""
    parts = [quantiles_between(spark, table, end - days + 1, end).select(F.lit(days).alias("days"), "*") for days in periods]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
