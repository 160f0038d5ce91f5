"""Joins of sales-side results to the store dimension.

No side carries a broadcast hint: adaptive execution measures both at run time
and broadcasts one only below `spark.sql.autoBroadcastJoinThreshold`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_floor_space(totals: DataFrame, floors: DataFrame, key: str = "ss_store_sk") -> DataFrame:
    """Left-join per-store totals to one floor space per store.

    Stores without a store row, or without a floor space, get floor_space 0 and
    has_store_row tells them apart. `floors` must hold one row per key
    (see `floor_space_by_store`), so the join never fans out.
    """
    right = floors.select("s_store_sk", "s_floor_space", "has_store_row")
    joined = totals.join(right, totals[key] == right["s_store_sk"], "left")
    return joined.select(
        *[totals[c] for c in totals.columns],
        F.coalesce(right["s_floor_space"], F.lit(0)).cast("int").alias("floor_space"),
        F.coalesce(right["has_store_row"], F.lit(False)).alias("has_store_row"),
    )
