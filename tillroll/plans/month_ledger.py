"""A ledger of net paid per store and month in which closed months never change.

Every load is one folder of postings under `table`/loads. A sale line posts its
net paid and takes back what the line it corrects had posted. Both are booked in
their sale month while that is open, else in the earliest month still open when the
line arrived. So a load only ever adds to open months.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_key_to_date
from tillroll.sources.extracts import parse_sales_lines

LINE_SCHEMA = """ss_ticket_number long, ss_item_sk int, ss_store_sk int, sale_month date, net_paid decimal(12,2), loaded_at timestamp_ntz,
    file_name string, line_number long, old_store_sk int, old_month date, old_net_paid decimal(12,2), first_open date, load_end timestamp_ntz"""
KEY = ["ss_ticket_number", "ss_item_sk"]


def first_open_month(day: Column, close_day: int) -> Column:
    """The earliest month that is open on a day: months close at the end of the next month's `close_day`."""
    return F.trunc(F.when(F.dayofmonth(day) <= close_day, F.add_months(day, -1)).otherwise(day), "month")


def _posted(spark: SparkSession, table: str) -> DataFrame:
    """All lines posted so far. An unfinished load has no rows: Spark shows files once a write is complete."""
    spark.createDataFrame([], LINE_SCHEMA).write.mode("append").parquet(f"{table}/loads")
    return spark.read.schema(LINE_SCHEMA).parquet(f"{table}/loads")


def post_lines(spark: SparkSession, lines: DataFrame, table: str, close_day: int = 5) -> datetime.datetime | None:
    """Post the raw sale lines that arrived after the last load; returns up to when lines are posted now.

    Lines count in order of loaded_at, file_name, line_number. Those that arrived at
    or before the end of the last load are taken as posted, so a repeated load adds
    nothing: load all files of one arrival time together. Lines that don't parse or
    lack a ticket or item are skipped.
    """
    posted = _posted(spark, table)
    done = posted.agg(F.max("load_end")).first()[0]
    new = lines if done is None else lines.where(F.col("loaded_at") > F.lit(done))
    end = new.agg(F.max(F.col("loaded_at").cast("timestamp_ntz"))).first()[0]
    if end is None:
        return done
    accepted = parse_sales_lines(new).where("reason is null and ss_ticket_number is not null and ss_item_sk is not null")
    fresh = accepted.select(
        *KEY, "ss_store_sk", F.trunc(day_key_to_date("ss_sold_date_sk"), "month").alias("sale_month"),
        F.coalesce("ss_net_paid", F.lit(0)).cast("decimal(12,2)").alias("net_paid"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "file_name", "line_number", F.lit(True).alias("new"))
    # Of earlier loads only the last line of each key that comes up again matters.
    place = F.struct("loaded_at", "file_name", "line_number")
    values = ["ss_store_sk", "sale_month", "net_paid", "loaded_at", "file_name", "line_number"]
    last = posted.join(fresh.select(*KEY).distinct(), KEY, "left_semi").groupBy(*KEY).agg(F.max_by(F.struct(*values), place).alias("last"))
    both = fresh.unionByName(last.select(*KEY, "last.*", F.lit(False).alias("new")))
    order = Window.partitionBy(*KEY).orderBy("loaded_at", "file_name", "line_number")
    old = F.lag(F.struct("ss_store_sk", "sale_month", "net_paid")).over(order)
    rows = both.withColumn("old", old).where("new").select(
        *KEY, *values, F.col("old.ss_store_sk").alias("old_store_sk"), F.col("old.sale_month").alias("old_month"),
        F.col("old.net_paid").alias("old_net_paid"), first_open_month(F.to_date("loaded_at"), close_day).alias("first_open"),
        F.lit(end).cast("timestamp_ntz").alias("load_end"))
    rows.write.mode("append").parquet(f"{table}/loads")
    return end


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """ss_store_sk, sale_month, booked_month and the exact sum of their postings, where these don't cancel out."""
    posting = lambda store, month, amount: F.struct(
        F.col(store).alias("ss_store_sk"), F.col(month).alias("sale_month"), F.greatest(month, "first_open").alias("booked_month"), amount.alias("net_paid"))
    both = F.array(posting("ss_store_sk", "sale_month", F.col("net_paid")), posting("old_store_sk", "old_month", (-F.col("old_net_paid")).cast("decimal(12,2)")))
    rows = _posted(spark, table).select(F.explode(both).alias("posting")).select("posting.*").where("ss_store_sk is not null")
    sums = rows.groupBy("ss_store_sk", "sale_month", "booked_month").agg(F.sum("net_paid").alias("net_paid"))
    return sums.where("net_paid <> 0")


def write_ledger(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Write the ledger as it stands to `path`, and read it back."""
    read_ledger(spark, table).write.parquet(path)
    return spark.read.parquet(path)


STORE_MONTH_LEDGER_SQL = """
WITH lines AS (
  SELECT ticket, item, store, CAST(date_trunc('month', DATE '1970-01-01' + (day - 2440588)) AS DATE) AS month, COALESCE(paid, 0) AS paid, loaded_at,
    CAST(date_trunc('month', CASE WHEN day(loaded_at) <= 5 THEN loaded_at - INTERVAL 1 MONTH ELSE loaded_at END) AS DATE) AS open_month,
    lag(struct_pack(s := store, m := CAST(date_trunc('month', DATE '1970-01-01' + (day - 2440588)) AS DATE), p := COALESCE(paid, 0)))
      OVER (PARTITION BY ticket, item ORDER BY loaded_at, file_name, line_number) AS old
  FROM accepted WHERE ticket IS NOT NULL AND item IS NOT NULL),
postings AS (
  SELECT store, month, GREATEST(month, open_month) AS booked, paid FROM lines
  UNION ALL SELECT old.s, old.m, GREATEST(old.m, open_month), -old.p FROM lines WHERE old IS NOT NULL)
SELECT store, month, booked, SUM(paid) FROM postings WHERE store IS NOT NULL GROUP BY 1, 2, 3 HAVING SUM(paid) <> 0
"""
