"""Day keys are Julian day numbers; these helpers turn them into calendar parts.

Julian day 2440588 is 1970-01-01 and each key step is one day, so a key maps to
a date with one subtraction. Every helper is a built-in Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Julian day number of the Unix epoch, 1970-01-01.
UNIX_EPOCH_JULIAN_DAY = 2440588

# The calendar year 1998 as Julian day keys: the default reporting range.
DEFAULT_START = 2450815
DEFAULT_END = 2451179


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key_to_date(day_key: str | Column) -> Column:
    """Calendar date of a Julian day key (null stays null)."""
    return F.date_from_unix_date(_col(day_key) - F.lit(UNIX_EPOCH_JULIAN_DAY))


def date_to_day_key(date: str | Column) -> Column:
    """Julian day key of a date or timestamp (its calendar date)."""
    return (F.unix_date(_col(date).cast("date")) + F.lit(UNIX_EPOCH_JULIAN_DAY)).cast("int")


def year_of_day_key(day_key: str | Column) -> Column:
    return F.year(day_key_to_date(day_key)).cast("int")


def month_of_day_key(day_key: str | Column) -> Column:
    return F.month(day_key_to_date(day_key)).cast("int")
