"""Figures over sales lines that later lines may correct.

A line with the ticket and item of an earlier one replaces it, even if it names
another store or day. Lines apply in order of arrival, file name and line number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_to_day_key
from tillroll.operators.filters import require_present
from tillroll.plans import ingest, loads
from tillroll.schemas import SALES_COLUMNS
from tillroll.sources.extracts import parse_sales_lines

LINE_KEY = ["ss_ticket_number", "ss_item_sk"]


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")


def restated_store_days(lines: DataFrame, report_lag: int = 1) -> DataFrame:
    """Store days whose net paid changed after their first report, made `report_lag` days after the sale day.

    Only the last line of each load day can stand when a report is made, so at
    most one line per load day is kept of every receipt line before they are put
    in order.
    """
    parsed = parse_sales_lines(lines).where("reason is null")
    sale = F.struct("ss_store_sk", "ss_sold_date_sk", "ss_net_paid")
    nightly = (
        require_present(parsed, *LINE_KEY)
        .groupBy(*LINE_KEY, date_to_day_key("loaded_at").alias("load_day"))
        .agg(F.max_by(sale, F.struct("loaded_at", "file_name", "line_number")).alias("sale"))
    )
    replaced = F.lead("load_day").over(Window.partitionBy(*LINE_KEY).orderBy("load_day"))
    standing = nightly.select("sale.*", "load_day", replaced.alias("replaced"))
    report_day = F.col("ss_sold_date_sk").cast("long") + report_lag
    at_first = (F.col("load_day") <= report_day) & (F.col("replaced").isNull() | (F.col("replaced") > report_day))
    totals = require_present(standing, "ss_store_sk").groupBy("ss_store_sk", "ss_sold_date_sk").agg(
        _total(F.when(at_first, F.col("ss_net_paid"))).alias("first_net_paid"),
        _total(F.when(F.col("replaced").isNull(), F.col("ss_net_paid"))).alias("net_paid"))
    changed = totals.where(F.col("first_net_paid") != F.col("net_paid"))
    return changed.withColumn("change", (F.col("net_paid") - F.col("first_net_paid")).cast("decimal(22,2)"))


@dataclass
class NightlyRun:
    """Tables of one run: corrected sales lines, figures per store and day, and lines set aside."""

    sales: DataFrame
    store_days: DataFrame
    rejected_sales: DataFrame
    rejected_stores: DataFrame


def nightly_store_day_totals(
    spark: SparkSession, sales_lines: DataFrame, store_lines: DataFrame, table: str, output: str
) -> NightlyRun:
    """Apply a night's sales lines to `table`, then write corrected sales and store-day figures under `output`.

    `table` keeps the lines of all nights; repeating a night, after a stop or by
    mistake, changes no figure. `output` has to be new for every run, so a
    stopped run never leaves a half-written result in the place of a good one.
    """
    loads.merge_corrections(spark, sales_lines, table)
    loads.read_corrected_sales(spark, table).write.parquet(f"{output}/sales")
    sales = spark.read.parquet(f"{output}/sales")
    stores = ingest.ingest_store_text(spark, store_lines, f"{output}/stores")
    days = require_present(sales, "ss_store_sk").groupBy("ss_store_sk", "ss_sold_date_sk").agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum("ss_quantity"), F.lit(0)).alias("quantity"),
        _total(F.col("ss_net_paid")).alias("net_paid"))
    known = stores.accepted.groupBy(F.col("s_store_sk").alias("ss_store_sk")).agg(
        F.max("s_store_id").alias("s_store_id"), F.max("s_floor_space").alias("floor_space"))
    days.join(known, "ss_store_sk", "left").select(
        "ss_store_sk", "ss_sold_date_sk", "s_store_id", F.coalesce("floor_space", F.lit(0)).alias("floor_space"),
        "lines", "quantity", "net_paid").write.parquet(f"{output}/store_days")
    return NightlyRun(sales.select(*SALES_COLUMNS, "file_name", "line_number"), spark.read.parquet(f"{output}/store_days"),
                      loads.read_quarantine(spark, table, by=("run_id",)), stores.rejected)
