"""Session helpers: the shared work folder and a session for the command line.

Jobs that write intermediate tables, stream checkpoints or report files put
them under the folder the cluster names in `spark.checkpoint.dir`, which every
executor can reach. Each run takes its own sub-folder, so runs never collide
and nothing is ever deleted on their behalf.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_SUBFOLDER = "tillroll"
#: Rows that Python workers get at once, with their whole texts.
BATCH_ROWS = "500"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises if the session names none: a machine-local fallback would break on
    a cluster, where executors cannot see the driver's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{WORK_SUBFOLDER}/{job}/{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs that run inside the block; the former ones come back after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few hundred at a time, so that batches of long ones don't fill an executor's memory.

    Stays set for the session, because tables are computed after a job returns.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/Dataset checkpoints at the shared folder when none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/{WORK_SUBFOLDER}/rdd")


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and cut its lineage.

    Iterative estimators read their input several times; without this, every
    pass would aggregate the sales table again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def build_session(app_name: str = "tillroll", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
