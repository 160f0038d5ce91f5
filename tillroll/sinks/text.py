"""Report files: ordered, headerless, tab-separated text in one file.

Reports hold K rows or one row per day, so a single output file is cheap; the
writer refuses an existing folder, so a report is never silently replaced.
Fact tables must not go through this writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.formatting import tab_line


def write_report(df: DataFrame, path: str, line_columns: Sequence[Column], order: Sequence[Column]) -> None:
    """Write `df` as one ordered text file of tab-separated `line_columns`."""
    lines = (
        df.select(tab_line(*line_columns).alias("_line"), *df.columns)
        .repartition(1)
        .sortWithinPartitions(*order)
        .select(F.col("_line").alias("value"))
    )
    lines.write.mode("errorifexists").text(path)


def write_totals(df: DataFrame, path: str) -> None:
    """Save intermediate totals as tab-separated text (exact decimal text)."""
    df.write.mode("errorifexists").option("sep", "\t").option("header", "false").csv(path)


def read_totals(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read totals saved by `write_totals` back with their schema."""
    return spark.read.schema(schema).option("sep", "\t").option("header", "false").option("mode", "FAILFAST").csv(path)
