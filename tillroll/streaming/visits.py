"""Visits of users, put together from their events as these land.

A visit is a stretch of one user's events in which none comes later than a gap
after the one before. Spark keeps visits that may still grow as state and writes
each once, when no event that is still awaited can extend it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
VISIT_SCHEMA = "user_id long, first_event timestamp, last_event timestamp, events long, purchases long, purchase_value decimal(22,2)"


def visits(events: DataFrame, gap: str, lateness: str) -> DataFrame:
    """Visits in a stream of events. Equal rows are re-sent copies of one event; those without user or time don't count."""
    timed = events.where("user_id is not null and ts is not null").withColumn("ts", F.col("ts").cast("timestamp"))
    distinct = timed.withWatermark("ts", lateness).dropDuplicatesWithinWatermark()
    bought = F.col("event_type") == "purchase"
    found = distinct.groupBy("user_id", F.session_window("ts", gap)).agg(
        F.min("ts").alias("first_event"),
        F.max("ts").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("value").try_cast("decimal(12,2)"))), F.lit(0)).cast("decimal(22,2)").alias("purchase_value"),
    )
    return found.drop("session_window")


def start_visits(
    spark: SparkSession, landing: str, output: str, checkpoint: str, gap: str = "30 minutes", lateness: str = "1 day"
) -> StreamingQuery:
    """Write the visits that have ended, each once, from all event files landed so far; then stop.

    An event may come up to `lateness` after later ones of any user; one that comes
    later still can be lost. Whatever has landed is read as one micro-batch, so its
    files may lie in any order. Start again with the same checkpoint to go on:
    visits that were still open then take up new events.
    """
    # Join events to visits before they are shuffled, so that a very busy user doesn't fill one task.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(landing)
    writer = visits(events, gap, lateness).writeStream.format("parquet").outputMode("append")
    return writer.option("checkpointLocation", checkpoint).queryName("visits").trigger(availableNow=True).start(output)


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """All visits written so far."""
    return spark.read.schema(VISIT_SCHEMA).parquet(output)
