"""Exact repeats in the sales table.

The extracts re-send some lines unchanged. Two rows are copies when all their
columns are equal, two nulls counting as equal, which is exactly how Spark's
grouping treats nulls. Grouping on all columns is a partial aggregate, so a
heavily repeated row is collapsed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns equal, nulls equal)."""
    return df.dropDuplicates()


def row_copies(df: DataFrame) -> DataFrame:
    """Every distinct row with `copies`, how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
