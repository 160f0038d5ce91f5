"""Top-K selection and ordering.

Global top-K is `orderBy().limit()`, which Spark plans as
`TakeOrderedAndProject`: each task keeps its K best rows and only those are
merged, so no task ever sorts the whole input. Per-group top-K uses
`row_number() <= K`, which Spark plans with a partial window group limit
before the shuffle. Every ordering ends with the key, so results are
deterministic under ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.filters import check_k


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first `k` rows of `df` in `order`; all rows if there are fewer."""
    check_k(k)
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column], rank_name: str
) -> DataFrame:
    """Rows ranked 1..k within each group, numbered without gaps or shared ranks."""
    check_k(k, minimum=1)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def first_k_with_best(
    df: DataFrame, k: int, key: str, rank_order: Sequence[Column]
) -> DataFrame:
    """The k rows with the smallest key, whose best-ranked row is replaced by
    the best-ranked row of all rows; ordered by `rank_order`.

    Both selections are bounded top-K operations, so no full sort happens.
    """
    check_k(k, minimum=1)
    first_k = df.orderBy(F.col(key).asc()).limit(k)
    rest = first_k.orderBy(*rank_order).offset(1)
    best = df.orderBy(*rank_order).limit(1)
    return rest.unionByName(best).orderBy(*rank_order)
