"""Row filters shared by the sales reports.

All of them are plain `where` clauses, so Catalyst pushes them into the Parquet
scan (day range and null checks become `PushedFilters`) and prunes row groups
whose day statistics fall outside the range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = "ss_sold_date_sk"


def check_day_range(start: int, end: int) -> None:
    if not isinstance(start, int) or not isinstance(end, int):
        raise TypeError("start and end must be integer day keys")


def check_k(k: int, minimum: int = 0) -> None:
    if not isinstance(k, int) or isinstance(k, bool):
        raise TypeError("k must be an integer")
    if k < minimum:
        raise ValueError(f"k must be at least {minimum}, got {k}")


def day_in_range(start: int, end: int, column: str = DAY) -> Column:
    """Non-null day within [start, end], both inclusive; start > end keeps nothing."""
    check_day_range(start, end)
    return F.col(column).between(F.lit(start), F.lit(end))


def in_day_range(df: DataFrame, start: int, end: int, column: str = DAY) -> DataFrame:
    return df.where(day_in_range(start, end, column))


def all_present(columns: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_present(columns: Iterable[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return cond


def require_present(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of `columns` is null, so no null group or total forms."""
    return df.where(all_present(columns))


def require_any_present(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where at least one of `columns` is non-null."""
    return df.where(any_present(columns))


def drop_zero_totals(df: DataFrame, total: str) -> DataFrame:
    """Drop groups whose total is exactly zero; negative totals stay."""
    return df.where(F.col(total) != F.lit(0))
