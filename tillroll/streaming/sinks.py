"""Idempotent sinks for keyed streaming results, and their readers.

Each micro-batch writes its rows to a folder of its own, `changes/batch_id=<n>`,
and replaces that folder if it is run again after a failure, so it counts exactly
once. Reading merges the batches by key. Every MERGE_EVERY batches the merged rows
are stored too, under `merged/`, so a read takes one merged table and the batches
after it, however long the stream has run.

Two kinds of rows can be merged: current values, of which the latest batch's wins
(`keyed_delta_sink`, `read_latest`), and partial results, which are combined by
aggregates (`partial_sink`, `read_combined`). The latter need no state in the
stream: a line adds to its key whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 50


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _stored(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The last merged table, of those before batch `before` if given, and all batches after it."""
    changes = spark.read.parquet(f"{path}/changes")
    if before == 0:
        return changes
    merged = spark.read.parquet(f"{path}/merged")
    if before is not None:
        merged = merged.where(F.col("batch_id") < before)
    last = merged.agg(F.max("batch_id")).first()[0]
    if last is None:
        return changes
    return merged.where(F.col("batch_id") == last).unionByName(changes.where(F.col("batch_id") > last))


def _merging_sink(path: str, merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(f"{path}/changes", batch_id))
        if batch_id % MERGE_EVERY == 0:
            rows = merge(_stored(batch.sparkSession, path, before=batch_id))
            rows.write.mode("overwrite").parquet(batch_folder(f"{path}/merged", batch_id))

    return write


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def keyed_delta_sink(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing the current values of the keys that a micro-batch changed."""
    return _merging_sink(path, lambda rows: _latest(rows, keys))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key: its row from the latest batch that wrote it."""
    return _latest(_stored(spark, path), keys)


def _combined(rows: DataFrame, keys: Sequence[str], combine: Mapping[str, str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.expr(merged).alias(name) for name, merged in combine.items()])


def partial_sink(
    path: str, keys: Sequence[str], summarise: Callable[[DataFrame], DataFrame], combine: Mapping[str, str]
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing what `summarise` makes of a micro-batch's lines: one row per key.

    `combine` names each value column and the SQL aggregate that merges it.
    """
    merge = _merging_sink(path, lambda rows: _combined(rows, keys, combine))
    return lambda batch, batch_id: merge(summarise(batch), batch_id)


def read_combined(spark: SparkSession, path: str, keys: Sequence[str], combine: Mapping[str, str]) -> DataFrame:
    """One row per key over all micro-batches."""
    return _combined(_stored(spark, path), keys, combine)


def read_last_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest batch written to `path` (a per-batch snapshot)."""
    snapshots = spark.read.parquet(path)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == last).drop("batch_id")
