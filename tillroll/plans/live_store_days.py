"""Store-day figures kept current by signed changes, without adding up all sales again.

`table` holds the standing line of every receipt item, filed by block of ticket
numbers, and the changes of store-day figures. A load looks up only the blocks
that its lines touch. Where a line replaces an older one, the old values go out of
their store day and the new ones in. A load counts once the table's list names it,
so a stopped one leaves nothing behind and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.filters import require_present
from tillroll.session import run_folder
from tillroll.sources.extracts import parse_sales_lines

KEY = ["ss_ticket_number", "ss_item_sk"]
PLACE = ["loaded_at", "file_name", "line_number"]
#: Ticket numbers in a block. Tickets count upwards, so a night's sales lie in few blocks.
BLOCK_TICKETS = 1_000_000

SALE = "struct<ss_store_sk: int, ss_sold_date_sk: int, ss_quantity: int, ss_net_paid: decimal(12,2)>"
LINES = f"""ss_ticket_number long, ss_item_sk int, place struct<loaded_at: timestamp, file_name: string, line_number: long>,
    sale {SALE}, replaced {SALE}, run_id string, block long"""
CHANGES = "ss_store_sk int, ss_sold_date_sk int, lines long, quantity long, net_paid decimal(22,2), run_id string"
LOADS = "load string, run_id string"


def _read(spark: SparkSession, path: str, schema: str, *folders: str) -> DataFrame:
    """A part of the table, which is started if it doesn't exist."""
    start = spark.createDataFrame([], schema).write.mode("ignore")
    (start.partitionBy(*folders) if folders else start).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _committed(spark: SparkSession, table: str, part: str, schema: str, *folders: str) -> DataFrame:
    runs = _read(spark, f"{table}/loads", LOADS).select("run_id")
    return _read(spark, f"{table}/{part}", schema, *folders).join(F.broadcast(runs), "run_id", "left_semi")  # one row per load


def _figures(sale: str, sign: int) -> Column:
    """What a line adds to its store day, or takes from it."""
    return F.struct(
        F.col(f"{sale}.ss_store_sk"), F.col(f"{sale}.ss_sold_date_sk"),
        F.when(F.col(sale).isNotNull(), sign).alias("lines"),
        (F.coalesce(f"{sale}.ss_quantity", F.lit(0)).cast("long") * sign).alias("quantity"),
        (F.coalesce(f"{sale}.ss_net_paid", F.lit(0)) * sign).cast("decimal(22,2)").alias("net_paid"))


def _totals(rows: DataFrame) -> DataFrame:
    sums = [F.sum(x).cast(kind).alias(x) for x, kind in (("lines", "long"), ("quantity", "long"), ("net_paid", "decimal(22,2)"))]
    return rows.groupBy("ss_store_sk", "ss_sold_date_sk").agg(*sums)


def apply_lines(spark: SparkSession, lines: DataFrame, table: str, load: str, block_tickets: int = BLOCK_TICKETS) -> bool:
    """Apply raw sale lines as the load named `load`; returns False if that has been applied before.

    Of the lines with one ticket and item the last by loaded_at, file name and line
    number stands, in whatever order they are loaded. Lines that don't parse or lack
    a ticket or item are skipped. Run one load at a time, with the same
    `block_tickets` for the whole life of a table.
    """
    if not _read(spark, f"{table}/loads", LOADS).where(F.col("load") == load).isEmpty():
        return False
    run, arrived = uuid.uuid4().hex, run_folder(spark, "live_store_days")
    accepted = require_present(parse_sales_lines(lines).where("reason is null"), *KEY)
    sale = F.struct("ss_store_sk", "ss_sold_date_sk", "ss_quantity", F.col("ss_net_paid").cast("decimal(12,2)").alias("ss_net_paid"))
    newest = F.max(F.struct(F.struct(F.col("loaded_at").cast("timestamp").alias("loaded_at"), *PLACE[1:]).alias("place"), sale.alias("sale")))
    block = F.floor(F.col("ss_ticket_number") / block_tickets).alias("block")
    accepted.groupBy(*KEY).agg(newest.alias("new")).select(*KEY, "new.*", block).write.parquet(arrived)
    new = spark.read.parquet(arrived)
    touched = [x["block"] for x in new.select("block").distinct().collect()]  # names of folders, so that the scan skips all others
    near = _committed(spark, table, "lines", LINES, "run_id", "block").where(F.col("block").isin(touched))
    known = near.groupBy(*KEY).agg(F.max(F.struct("place", "sale")).alias("old"))
    standing = new.join(known, KEY, "left").where("old is null or place > old.place")
    rows = standing.select(*KEY, "place", "sale", F.col("old.sale").alias("replaced"), "block")
    rows.hint("rebalance", "block").write.partitionBy("block").parquet(f"{table}/lines/run_id={run}")
    written = spark.read.schema(LINES).option("basePath", f"{table}/lines").parquet(f"{table}/lines/run_id={run}")
    both = F.explode(F.array(_figures("sale", 1), _figures("replaced", -1))).alias("figures")
    changes = _totals(require_present(written.select(both).select("figures.*"), "ss_store_sk"))
    _read(spark, f"{table}/changes", CHANGES, "run_id")
    changes.where("lines <> 0 or quantity <> 0 or net_paid <> 0").write.parquet(f"{table}/changes/run_id={run}")
    spark.createDataFrame([(load, run)], LOADS).write.mode("append").parquet(f"{table}/loads")
    return True


def read_store_days(spark: SparkSession, table: str) -> DataFrame:
    """ss_store_sk, ss_sold_date_sk, lines, quantity and net_paid of every store day that has standing lines."""
    return _totals(_committed(spark, table, "changes", CHANGES, "run_id")).where("lines > 0")


#: Over `accepted`: the parsed lines with ticket, item, store, day, quantity, paid and their place.
LIVE_STORE_DAYS_SQL = """
SELECT store, day, COUNT(*), COALESCE(SUM(quantity), 0), COALESCE(SUM(paid), 0)
FROM (SELECT * FROM accepted WHERE ticket IS NOT NULL AND item IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ticket, item ORDER BY loaded_at DESC, file_name DESC, line_number DESC) = 1)
WHERE store IS NOT NULL GROUP BY 1, 2
"""
