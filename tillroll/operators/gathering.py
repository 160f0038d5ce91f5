"""Totals per key whose steps group by more than the key.

Counting exact repeats once groups by all columns first, and Spark then shuffles
the rows anew for the totals. If the rows of a key lie together from the start,
all steps find them in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task gets on average, some 40 MB while repeats are taken out, and rows of one key that it can always take.
TASK_ROWS, KEY_ROWS = 100_000, 10_000


def totals_per_key(df: DataFrame, key: str, totals: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`totals` of the rows, which must end in one row per `key`, with one shuffle.

    A very frequent key would fill one task. Rows of such keys stay spread out, and
    Spark shuffles them for every step. They are found beforehand by a sketch of the
    key column, which names every key with over a thousandth of all rows.
    """
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k({key}, 1000, 10000)").alias("often")).first()
    frequent = [x["item"] for x in found["often"] or [] if x["count"] > KEY_ROWS]
    gathered = lambda rows: rows.repartition(found["rows"] // TASK_ROWS + 1, key)
    if not frequent:
        return totals(gathered(df))
    is_frequent = F.when(F.col(key).isNull(), None in frequent).otherwise(F.col(key).isin([x for x in frequent if x is not None]))
    return totals(gathered(df.where(~is_frequent))).union(totals(df.where(is_frequent)))
