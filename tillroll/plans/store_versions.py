"""Join sales to the store version that was valid on the sale day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Day keys are Julian day numbers; this one is 1970-01-01.
FIRST_DAY = 2440588
#: Stand for "always" where a version has no start or end.
EARLIEST, LATEST = -(1 << 40), 1 << 40


def version_periods(stores: DataFrame) -> DataFrame:
    """Who counts when: s_store_id, from_day, to_day (since 1970-01-01, both included), version.

    The periods of a store don't overlap. They are cut wherever a version starts or
    ends, and each takes the version with the latest start, then the largest key,
    floor space and name, nulls last. A store's versions are compared with its own
    cuts only, and there are few of either.
    """
    versions = stores.where("s_store_sk is not null and s_store_id is not null").select(
        "s_store_id",
        F.coalesce(F.unix_date("s_rec_start_date"), F.lit(EARLIEST)).cast("bigint").alias("first"),
        F.coalesce(F.unix_date("s_rec_end_date"), F.lit(LATEST)).cast("bigint").alias("last"),
        F.struct("s_rec_start_date", "s_store_sk", "s_floor_space", "s_store_name").alias("version"),
    ).distinct()
    cuts = versions.select("s_store_id", F.explode(F.array("first", F.col("last") + 1)).alias("from_day")).distinct()
    valid = cuts.join(versions, "s_store_id").where("from_day between first and last")
    best = valid.groupBy("s_store_id", "from_day").agg(F.max("version").alias("version"))
    chosen = cuts.join(best, ["s_store_id", "from_day"], "left")
    following = F.lead("from_day", 1, LATEST + 1).over(Window.partitionBy("s_store_id").orderBy("from_day"))
    return chosen.withColumn("to_day", following - 1).where("version is not null")


def sales_with_store_version(sales: DataFrame, stores: DataFrame, path: str) -> DataFrame:
    """Write every sale line with the store version of its day to `path`, and read it back.

    The store is looked up by the sale's store key, its version by the day; so a
    line gets the name and floor space of that time even if its key names another
    version. Without a valid version, or a day, they are null and 0. Each line meets
    one period at most, so lines are neither lost nor repeated, and sales are joined
    only to small tables.
    """
    ids = stores.where("s_store_sk is not null").groupBy(F.col("s_store_sk").alias("ss_store_sk")).agg(F.max("s_store_id").alias("s_store_id"))
    periods = version_periods(stores).withColumnRenamed("s_store_id", "id")
    lines = sales.select("ss_ticket_number", "ss_item_sk", "ss_store_sk", "ss_sold_date_sk", "ss_quantity", "ss_net_paid")
    day = F.col("ss_sold_date_sk").cast("bigint") - FIRST_DAY
    found = lines.join(ids, "ss_store_sk", "left").join(
        periods, (F.col("s_store_id") == F.col("id")) & day.between(F.col("from_day"), F.col("to_day")), "left")
    found.select(
        *lines.columns,
        "s_store_id",
        F.col("version.s_store_sk").alias("version_store_sk"),
        "version.s_rec_start_date",
        "version.s_store_name",
        F.coalesce("version.s_floor_space", F.lit(0)).alias("floor_space"),
    ).write.parquet(path)
    return sales.sparkSession.read.parquet(path)


SALES_WITH_STORE_VERSION_SQL = """
WITH lines AS (SELECT row_number() OVER () AS line, * FROM store_sales),
ids AS (SELECT s_store_sk, MAX(s_store_id) AS s_store_id FROM store WHERE s_store_sk IS NOT NULL GROUP BY 1)
SELECT ss_ticket_number, ss_item_sk, ss_store_sk, ss_sold_date_sk, ss_quantity, ss_net_paid, ids.s_store_id,
  v.s_store_sk AS version_store_sk, v.s_rec_start_date, v.s_store_name, COALESCE(v.s_floor_space, 0) AS floor_space
FROM lines LEFT JOIN ids ON ss_store_sk = ids.s_store_sk
LEFT JOIN store v ON v.s_store_id = ids.s_store_id AND v.s_store_sk IS NOT NULL
  AND DATE '1970-01-01' + (ss_sold_date_sk - 2440588) >= COALESCE(v.s_rec_start_date, DATE '0001-01-01')
  AND DATE '1970-01-01' + (ss_sold_date_sk - 2440588) <= COALESCE(v.s_rec_end_date, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY line ORDER BY v.s_rec_start_date DESC NULLS LAST, v.s_store_sk DESC NULLS LAST,
  v.s_floor_space DESC NULLS LAST, v.s_store_name DESC NULLS LAST) = 1
"""
