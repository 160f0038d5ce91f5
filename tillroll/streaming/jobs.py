"""Streaming jobs over sales extract files landing in a folder.

Every job reads the landing folder as a file stream (oldest files first, a
bounded number per micro-batch), keeps its progress and any aggregation state
in its own checkpoint folder, and writes through an exactly-once sink: Spark's
file sink for row outputs, those of `sinks` for keyed results. No job has a
watermark: files may land in any order and lines carry any day without loss. A job can be
stopped at any point and started again with the same checkpoint; it resumes
after the last committed micro-batch and the final result is the same as one
uninterrupted run. `trigger="available_now"` processes what has landed and
stops; `trigger="continuous"` keeps polling the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.calendar import date_to_day_key
from tillroll.functions.parsing import field, parse_int, parse_money, reaches, split_fields, strip_final_cr
from tillroll.operators.filters import check_k
from tillroll.plans.ingest import ACCEPTED, route_outcome, write_routed
from tillroll.schemas import SALES_COLUMNS, SALES_TEXT_SCHEMA
from tillroll.sources.extracts import parse_sales_lines
from tillroll.sources.text_files import number_lines, with_places
from tillroll.streaming.sinks import batch_folder, keyed_delta_sink, partial_sink, read_combined, read_last_batch, read_latest

DEFAULT_FILES_PER_BATCH = 100


def sales_line_stream(spark: SparkSession, landing: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Raw sales lines (file_name, line_number, loaded_at, value) as files land."""
    return (
        spark.readStream.schema(SALES_TEXT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _start(writer: DataStreamWriter, checkpoint: str, trigger: str, name: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger != "continuous":
        raise ValueError(f"unknown trigger {trigger!r}")
    return writer.start(path) if path is not None else writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_fields(strip_final_cr(F.col("value"))))


def store_net_paid_lines(lines: DataFrame) -> DataFrame:
    """Lines whose day, store and net paid are present and parse."""
    f = _fields(lines)
    parsed = f.select(
        "loaded_at",
        parse_int(field("_f", 0)).alias("ss_sold_date_sk"),
        parse_int(field("_f", 7)).alias("ss_store_sk"),
        parse_money(field("_f", 20)).alias("ss_net_paid"),
    )
    return parsed.where(F.col("ss_sold_date_sk").isNotNull() & F.col("ss_store_sk").isNotNull()
                        & F.col("ss_net_paid").isNotNull())


# --- typed ingest -----------------------------------------------------------

def start_sales_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    trigger: str = "available_now", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Parse landing lines into the typed sales table and a quarantine, once each.

    One file sink partitioned by outcome holds both; its commit log makes every
    line appear exactly once however often the job restarts.
    """
    routed = route_outcome(parse_sales_lines(sales_line_stream(spark, landing, files_per_batch)))
    writer = routed.writeStream.format("parquet").partitionBy("outcome").outputMode("append")
    return _start(writer, checkpoint, trigger, "sales_ingest", output)


def read_ingested_sales(spark: SparkSession, output: str) -> DataFrame:
    schema = route_outcome(parse_sales_lines(spark.createDataFrame([], SALES_TEXT_SCHEMA))).schema
    rows = spark.read.schema(schema).parquet(output).where(F.col("outcome") == ACCEPTED)
    return rows.select("file_name", "line_number", "loaded_at", *SALES_COLUMNS)


# --- keyed running totals ------------------------------------------------------

def daily_count_lines(lines: DataFrame) -> DataFrame:
    """Lines counted per day: a plain-integer day and some field at 20 or later."""
    f = _fields(lines)
    return f.select(parse_int(field("_f", 0)).alias("ss_sold_date_sk"), reaches("_f", 20).alias("_wide")).where(
        F.col("ss_sold_date_sk").isNotNull() & F.col("_wide"))


def start_daily_sales_counts(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    trigger: str = "available_now", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep sale line counts per day current, late lines updating old days."""
    counts = daily_count_lines(sales_line_stream(spark, landing, files_per_batch)).groupBy(
        "ss_sold_date_sk").agg(F.count(F.lit(1)).alias("sales_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(keyed_delta_sink(output, ["ss_sold_date_sk"]))
    return _start(writer, checkpoint, trigger, "daily_sales_counts")


def read_daily_sales_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["ss_sold_date_sk"])


def store_totals(lines: DataFrame) -> DataFrame:
    return store_net_paid_lines(lines).groupBy("ss_store_sk").agg(
        F.sum("ss_net_paid").alias("net_paid"), F.count(F.lit(1)).alias("line_count"))


def start_store_net_paid(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    trigger: str = "available_now", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep each store's total net paid and line count current."""
    totals = store_totals(sales_line_stream(spark, landing, files_per_batch))
    writer = totals.writeStream.outputMode("update").foreachBatch(keyed_delta_sink(output, ["ss_store_sk"]))
    return _start(writer, checkpoint, trigger, "store_net_paid")


def read_store_net_paid(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["ss_store_sk"])


def start_top_stores(
    spark: SparkSession, landing: str, output: str, checkpoint: str, k: int = 10,
    trigger: str = "available_now", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep a ranked list of the k stores with the largest net paid so far.

    Each micro-batch stores the totals it changed, then ranks the current totals
    of all stores and writes a fresh list to `output`/top.
    """
    check_k(k)
    totals_path, keys = f"{output}/totals", ["ss_store_sk"]
    store = keyed_delta_sink(totals_path, keys)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        top = rank_stores(read_latest(batch.sparkSession, totals_path, keys), k)
        top.write.mode("overwrite").parquet(batch_folder(f"{output}/top", batch_id))

    totals = store_totals(sales_line_stream(spark, landing, files_per_batch))
    writer = totals.writeStream.outputMode("update").foreachBatch(refresh)
    return _start(writer, checkpoint, trigger, "top_stores")


def rank_stores(totals: DataFrame, k: int) -> DataFrame:
    """The k stores with the largest net paid, ranked 1.. without gaps; ties to the larger key."""
    top = totals.orderBy(F.col("net_paid").desc(), F.col("ss_store_sk").desc()).limit(k)
    # The window numbers the k rows already selected: at most k rows in one task.
    order = Window.orderBy(F.col("net_paid").desc(), F.col("ss_store_sk").desc())
    return top.select(F.row_number().over(order).alias("store_rank"), "ss_store_sk", "net_paid")


def read_top_stores(spark: SparkSession, output: str) -> DataFrame:
    return read_last_batch(spark, f"{output}/top")


# --- store-day totals with a lateness cut-off -----------------------------------

DEFAULT_MAX_LAG = 30
_STORE_DAY = ["ss_store_sk", "ss_sold_date_sk"]
_STORE_DAY_TOTALS = {
    "net_paid": "cast(sum(net_paid) as decimal(22,2))",
    "line_count": "sum(line_count)",
    "dropped_lines": "sum(dropped_lines)",
    "load_day": "max(load_day)",
}


def start_store_day_totals_with_cutoff(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_lag: int = DEFAULT_MAX_LAG,
    trigger: str = "available_now", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Per store and sale day net paid, ignoring lines loaded more than max_lag days late.

    Whether a line is late depends on its own load day alone, never on what came
    before it. The stream holds no totals in its state, so there is none to keep
    for finished store days.
    """

    def summarise(lines: DataFrame) -> DataFrame:
        load_day = date_to_day_key("loaded_at")
        on_time = load_day.cast("long") - F.col("ss_sold_date_sk") <= max_lag
        return lines.groupBy(*_STORE_DAY).agg(
            F.sum(F.when(on_time, F.col("ss_net_paid"))).cast("decimal(22,2)").alias("net_paid"),
            F.count_if(on_time).alias("line_count"), F.count_if(~on_time).alias("dropped_lines"),
            F.max(load_day).alias("load_day"))

    lines = store_net_paid_lines(sales_line_stream(spark, landing, files_per_batch))
    writer = lines.writeStream.foreachBatch(partial_sink(output, _STORE_DAY, summarise, _STORE_DAY_TOTALS))
    return _start(writer, checkpoint, trigger, "store_day_totals")


def read_store_day_totals(spark: SparkSession, output: str) -> DataFrame:
    """Net paid and number of the lines that came in time, per store day that has any."""
    totals = read_combined(spark, output, _STORE_DAY, _STORE_DAY_TOTALS)
    return totals.where("line_count > 0").select(*_STORE_DAY, "net_paid", "line_count")


def read_finished_store_days(spark: SparkSession, output: str, max_lag: int = DEFAULT_MAX_LAG) -> DataFrame:
    """Totals of store days that no line loaded from the newest load day on can change."""
    newest = read_combined(spark, output, _STORE_DAY, _STORE_DAY_TOTALS).agg(F.max("load_day")).first()[0]
    return read_store_day_totals(spark, output).where(F.lit(newest).cast("long") - F.col("ss_sold_date_sk") > max_lag)


def read_dropped_lines(spark: SparkSession, output: str) -> int:
    """Lines dropped for arriving too late so far."""
    return read_combined(spark, output, _STORE_DAY, _STORE_DAY_TOTALS).agg(F.sum("dropped_lines")).first()[0] or 0


# --- re-sent lines -----------------------------------------------------------------

_COPIES = {"first": "min(first)", "copies": "sum(copies)"}


def start_drop_resent_lines(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    trigger: str = "available_now", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep one row per distinct record text: its first line and how many copies arrived.

    The first line is the smallest (loaded_at, file_name, line_number), so the
    result does not depend on how files are split into micro-batches.
    """

    def summarise(lines: DataFrame) -> DataFrame:
        records = lines.withColumn("record", strip_final_cr(F.col("value"))).where(~_blank(F.col("record")))
        return records.groupBy("record").agg(
            F.min(F.struct("loaded_at", "file_name", "line_number")).alias("first"), F.count(F.lit(1)).alias("copies"))

    lines = sales_line_stream(spark, landing, files_per_batch)
    writer = lines.writeStream.foreachBatch(partial_sink(output, ["record"], summarise, _COPIES))
    return _start(writer, checkpoint, trigger, "drop_resent_lines")


def _blank(line: Column) -> Column:
    return line.rlike(r"(?U)^\s*$")


def read_distinct_records(spark: SparkSession, output: str) -> DataFrame:
    records = read_combined(spark, output, ["record"], _COPIES)
    return records.select("record", "first.file_name", "first.line_number", "first.loaded_at", "copies")


# --- arrival volume ------------------------------------------------------------------

_WINDOW_FILE = ["window_start", "file_name"]
_VOLUME = {"lines": "sum(lines)", "blank_lines": "sum(blank_lines)"}


def start_arrival_volume(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    trigger: str = "available_now", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Lines and blank lines per file in one-day tumbling windows of arrival time.

    `read_arrival_volume` folds files into their window.
    """

    def summarise(lines: DataFrame) -> DataFrame:
        return lines.groupBy(F.date_trunc("DAY", "loaded_at").alias("window_start"), "file_name").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(_blank(strip_final_cr(F.col("value")))).alias("blank_lines"))

    lines = sales_line_stream(spark, landing, files_per_batch)
    writer = lines.writeStream.foreachBatch(partial_sink(output, _WINDOW_FILE, summarise, _VOLUME))
    return _start(writer, checkpoint, trigger, "arrival_volume")


def read_arrival_volume(spark: SparkSession, output: str) -> DataFrame:
    per_file = read_combined(spark, output, _WINDOW_FILE, _VOLUME)
    return per_file.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("blank_lines").cast("bigint").alias("blank_lines"))


# --- plain-text extract files --------------------------------------------------

FILE_TOTALS = {"lines": "sum(lines)", "accepted_lines": "sum(accepted_lines)",
               "net_paid": "cast(sum(net_paid) as decimal(22,2))", "first_day": "min(first_day)", "last_day": "max(last_day)"}


def file_totals(parsed: DataFrame) -> DataFrame:
    """Control totals of parsed lines per file; rejected lines only count."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("accepted_lines"),
        F.coalesce(F.sum("ss_net_paid"), F.lit(0)).cast("decimal(22,2)").alias("net_paid"),
        F.min("ss_sold_date_sk").alias("first_day"), F.max("ss_sold_date_sk").alias("last_day"))


def start_extract_folder_load(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    trigger: str = "available_now", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Load plain-text sales extract files as they land: typed rows, a quarantine, and totals per file.

    Each micro-batch has folders of its own and replaces them if it runs again,
    so every file counts once however often the stream stops.
    """
    files = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(landing)
    none = file_totals(parse_sales_lines(spark.createDataFrame([], SALES_TEXT_SCHEMA)))
    for kind in ("changes", "merged"):  # so that totals can be read before any file lands
        none.write.mode("ignore").parquet(batch_folder(f"{output}/totals/{kind}", -1))
    write_totals = partial_sink(f"{output}/totals", ["file_name"], file_totals, FILE_TOTALS)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, batch_folder(f"{output}/lines", batch_id), "overwrite")
        rows = batch_folder(f"{output}/rows", batch_id)
        schema = write_routed(parse_sales_lines(lines), rows, "overwrite")
        write_totals(batch.sparkSession.read.schema(schema).parquet(rows), batch_id)

    return _start(with_places(files).writeStream.foreachBatch(load), checkpoint, trigger, "extract_folder_load")


def read_extract_file_totals(spark: SparkSession, output: str) -> DataFrame:
    return read_combined(spark, f"{output}/totals", ["file_name"], FILE_TOTALS)
