"""Typed readers for pipe-delimited extract files (a file, a folder or a glob).

Lines are read with `spark.read.text`, which splits large files across tasks,
and parsed with the extract rules of `tillroll.sources.extracts`. The readers
return accepted rows only; use `tillroll.plans.ingest` to keep the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import SALES_COLUMNS, STORE_COLUMNS
from tillroll.sources.extracts import parse_sales_lines, parse_store_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files with the file they came from (line numbers are not kept)."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), "value")


def with_places(lines: DataFrame) -> DataFrame:
    """Lines of a text scan with the file, and the block of it, that each was read from."""
    # Spark gives names as in a URL, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"), name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.regexp_replace("value", r"\r\z", "").alias("value"))


def number_lines(lines: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """True line numbers for lines from `with_places`: file_name, line_number (from 1), loaded_at, value.

    Spark reads a large file in blocks, each in order by one task. Lines are
    counted within their block, and the lines of the blocks before are added. The
    lines are written to `folder` first, as a second scan may cut files elsewhere.
    """
    spark = lines.sparkSession
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    placed.write.mode(mode).parquet(folder)
    placed = spark.read.schema(placed.schema).parquet(folder)
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_path", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    offsets = blocks.select(
        "file_path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    # One row per file block, no more than the list of files to read; so the lines themselves aren't shuffled.
    return placed.join(F.broadcast(offsets), ["file_path", "block"]).select(
        "file_name", (F.col("place") + F.col("offset")).alias("line_number"), "loaded_at", "value")


def read_numbered_lines(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Raw lines of text files with file name, true line number and the file's time; `folder` keeps a copy.

    Only a line feed ends a line; one carriage return before it is dropped.
    """
    return number_lines(with_places(spark.read.option("lineSep", "\n").text(path)), folder)


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed 23-column sales rows from pipe-delimited extract files."""
    parsed = parse_sales_lines(read_lines(spark, path))
    return parsed.where(F.col("reason").isNull()).select(*SALES_COLUMNS)


def read_store_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed 29-column store rows from pipe-delimited extract files."""
    parsed = parse_store_lines(read_lines(spark, path))
    return parsed.where(F.col("reason").isNull()).select(*STORE_COLUMNS)
