"""Column expressions that split and type pipe-delimited extract lines.

The extracts have no quoting or escapes: a record is split on '|', an empty
field is null, and a trailing '|' is optional. Numbers must be written plainly
(optional minus, ASCII digits, money with a point and at most two decimals);
anything else, such as ' 5', '5.0' in an integer field, '1,234.50' or non-ASCII
digits, does not parse. Validity is checked with a regular expression before a
`try_cast`, because Spark's own cast trims blanks and would accept ' 5'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain numbers as the extracts write them.
# `\z` is the absolute end: Java's `$` would also accept a final line break.
PLAIN_INT_PATTERN = r"^-?[0-9]+\z"
PLAIN_MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
PLAIN_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Characters that separate records in the whitespace-tokenised reading:
# space, tab, line feed, carriage return and form feed.
RECORD_SEPARATOR_PATTERN = "[ \t\n\r\f]+"


def strip_final_cr(value: str | Column) -> Column:
    """The line without one final carriage return."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def split_fields(line: str | Column) -> Column:
    """Array of all '|'-separated fields, trailing empty ones kept."""
    v = F.col(line) if isinstance(line, str) else line
    return F.split(v, r"\|", -1)


def field(fields: str | Column, position: int) -> Column:
    """Field at a 0-based position, null when empty or beyond the end."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    return F.nullif(F.get(arr, position), F.lit(""))


def reaches(fields: str | Column, position: int) -> Column:
    """True if some field at `position` or later is non-empty.

    This is the width a record has when trailing empty fields are not counted.
    """
    arr = F.col(fields) if isinstance(fields, str) else fields
    return F.exists(F.slice(arr, position + 1, F.greatest(F.size(arr), F.lit(position + 1))),
                    lambda x: x != F.lit(""))


def non_empty_beyond(fields: str | Column, position: int) -> Column:
    """True if a field after `position` is non-empty (the record is too long)."""
    return reaches(fields, position + 1)


def is_plain_int(text: Column) -> Column:
    return text.rlike(PLAIN_INT_PATTERN)


def is_plain_money(text: Column) -> Column:
    return text.rlike(PLAIN_MONEY_PATTERN)


def parse_int(text: Column) -> Column:
    """Integer value of a plain 32-bit number, else null."""
    return F.when(is_plain_int(text), text.try_cast(T.IntegerType()))


def parse_long(text: Column) -> Column:
    return F.when(is_plain_int(text), text.try_cast(T.LongType()))


def parse_money(text: Column) -> Column:
    """decimal(12,2) value of a plain money amount, else null."""
    return F.when(is_plain_money(text), text.try_cast(T.DecimalType(12, 2)))


def parse_amount(text: Column) -> Column:
    """Value of a plain amount with any number of decimals, else null; reports sum these before they round."""
    return F.when(text.rlike(PLAIN_AMOUNT_PATTERN), text.try_cast(T.DecimalType(38, 10)))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    return F.when(text.rlike(PLAIN_MONEY_PATTERN), text.try_cast(T.DecimalType(precision, scale)))


def parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast(T.DateType()))


def parse_as(text: Column, data_type: T.DataType) -> Column:
    """Parse a text field into `data_type` under the extract's number rules."""
    if isinstance(data_type, T.IntegerType):
        return parse_int(text)
    if isinstance(data_type, T.LongType):
        return parse_long(text)
    if isinstance(data_type, T.DecimalType):
        return parse_decimal(text, data_type.precision, data_type.scale)
    if isinstance(data_type, T.DateType):
        return parse_iso_date(text)
    return text


def evaluated_once(rows: DataFrame) -> DataFrame:
    """The same rows, with their columns computed before anything that follows.

    Spark moves filters below a projection and copies its expressions into them,
    so a split of the line would run again for every field a filter looks at. It
    moves nothing through a generator.
    """
    return rows.select(F.inline_outer(F.array(F.struct(*rows.columns))))
