"""Bring rows that share a key together in groups of bounded size, losing no pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_cells(rows: DataFrame, largest: int) -> DataFrame:
    """Arrays `members` of values so that any two values with a common key meet in at least one.

    `rows` has columns key and value, without repeats. A key with more than
    `largest` values is cut into parts by a hash, and every two parts meet in an
    array of their own of about that size. Keys with one value give none.
    """
    parts = rows.groupBy("key").count().select("key", F.ceil(F.col("count") * 2 / largest).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.array_sort(F.array(x, part)))
    whole = F.array(F.array(F.lit(0), F.lit(0)))
    cells = F.when(F.col("parts") <= 2, whole).otherwise(F.filter(others, lambda x: x[0] < x[1]))
    return (
        rows.join(parts.where(F.col("parts") > 0), "key")
        .select("key", "value", F.explode(cells).alias("cell"))
        .groupBy("key", "cell")
        .agg(F.collect_list("value").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
