"""Helpers for materializing intermediate data so that it survives executor loss.

All data is written to the shared directory set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from cabledger.sources.files import resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory path and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark, label)
    try:
        yield scratch_dir
    finally:
        file_system, path = resolve(spark, scratch_dir)
        file_system.delete(path, True)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream steps can reuse it without recomputation."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared directory, and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    In a join it is therefore broadcast if it is small; otherwise it is shuffled, and adaptive
    query execution can split skewed keys on the other side.
    """
    path = path or new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_and_count(rows: DataFrame, path: str | None = None) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with ``store`` and count them in the same pass."""
    observation = Observation()
    stored_df = store(rows.observe(observation, count("*").alias("rows")), path)
    return stored_df, observation.get["rows"]


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``row_count`` is small. Assumes narrow rows."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary table that is deleted on exit.

    Caching would also work, but it prevents adaptive query execution from coalescing small
    partitions, so downstream writes would produce many small files.
    """
    with scratch_folder(rows.sparkSession, "table") as scratch_dir:
        yield store(rows, scratch_dir)
