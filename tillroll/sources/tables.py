"""Readers for the typed tables, one Parquet dataset per table in a folder.

Reads name their schema explicitly, so nothing is inferred and a dataset with
extra columns still yields the documented layout. Parquet gives column pruning
and filter push-down on the scan, which the reports rely on: a date-range
report reads two or three columns and skips row groups outside the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import (
    SALES_COLUMNS,
    SALES_TEXT_SCHEMA,
    STORE_COLUMNS,
    STORE_TEXT_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed `store_sales` table, 23 columns in extract order."""
    return read_table(spark, tables_dir, "store_sales").select(*SALES_COLUMNS)


def read_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed `store` table (all versions), 29 columns in extract order."""
    return read_table(spark, tables_dir, "store").select(*STORE_COLUMNS)


def read_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales extract lines: file_name, line_number, loaded_at, value."""
    return read_table(spark, tables_dir, "store_sales_text").select(*SALES_TEXT_SCHEMA.fieldNames())


def read_store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw store extract lines: file_name, line_number, value."""
    return read_table(spark, tables_dir, "store_text").select(*STORE_TEXT_SCHEMA.fieldNames())


def read_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned sale lines."""
    return read_table(spark, tables_dir, "store_returns")


def read_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item catalogue, one row per item."""
    return read_table(spark, tables_dir, "item")
