"""Rendering of report rows as the tab-separated lines the reports print."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label printed in front of an item key in the item report.
ITEM_LABEL_PREFIX = "ss_item_sk:"


def item_label(item_key: str | Column) -> Column:
    k = F.col(item_key) if isinstance(item_key, str) else item_key
    return F.concat(F.lit(ITEM_LABEL_PREFIX), k.cast("string"))


def money_text(amount: str | Column) -> Column:
    """Amount in shortest round-trip double notation: 100.0, 1.23456789E7."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return a.cast("double").cast("string")


def tab_line(*columns: Column) -> Column:
    """One tab-separated line; a null prints as an empty field."""
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])
