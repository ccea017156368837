"""Parquet tables with idempotent micro-batch writes.

On restart, Spark replays the last batch with the same batch ID. Each batch therefore writes
only to partitions for its own ID and depends only on those of earlier batches, so a replayed
batch overwrites its own output instead of duplicating it.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit, max_by, struct

from cabledger.sources.files import exists, list_partition_values
from cabledger.sources.monthly import overwrite_partitions, read_months
from cabledger.sources.tables import create_local_df

BATCH_COLUMN = "batch"
DELETED_COLUMN = "deleted"
_BEFORE_BATCH_COLUMN = "before_batch"


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, partitioned as ``<month_column>=N/batch=B``.

    ``schema`` must end with ``month_column``. Once a month has more than ``compact_every``
    uncompacted batches, its committed batches are compacted under ``_compacted``, and readers start
    from there. The compacted copy is written atomically and never includes a batch that may be
    replayed. Nothing is deleted, so other tools can still read the month partitions as a plain table.
    """

    path: str
    schema: str
    month_column: str = "month"
    compact_every: int = 32

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {BATCH_COLUMN} bigint"

    @property
    def _compacted(self) -> str:
        return f"{self.path}/_compacted"

    def _live_folders(
        self, spark: SparkSession, month: int
    ) -> tuple[list[str], list[str]]:
        """Return the paths of a month's latest compaction, if any, and of its uncompacted batches."""
        month_dir, compacted_dir = (
            f"{root}/{self.month_column}={month}"
            for root in (self.path, self._compacted)
        )
        latest = list_partition_values(spark, compacted_dir, _BEFORE_BATCH_COLUMN)[-1:]
        batch_ids = (
            n
            for n in list_partition_values(spark, month_dir, BATCH_COLUMN)
            if n >= max(latest, default=0)
        )
        compacted_paths = [
            f"{compacted_dir}/{_BEFORE_BATCH_COLUMN}={n}" for n in latest
        ]
        return compacted_paths, [f"{month_dir}/{BATCH_COLUMN}={n}" for n in batch_ids]

    def _scan(self, spark: SparkSession, base_path: str, paths: list[str]) -> DataFrame:
        empty_df = create_local_df(spark, [], self._stored_schema)
        reader = spark.read.schema(self._stored_schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*empty_df.columns) if paths else empty_df

    def append(self, df: DataFrame, batch_id: int) -> list[int]:
        """Write a batch and return the month partitions it touched."""
        spark = df.sparkSession
        observation = Observation()
        observed_df = df.observe(
            observation, collect_set(self.month_column).alias("months")
        )
        overwrite_partitions(
            _with_batch_id(observed_df, batch_id),
            self.path,
            self.month_column,
            BATCH_COLUMN,
        )
        months = observation.get["months"]
        if batch_id >= self.compact_every:
            self._compact(spark, months, batch_id)
        return months

    def _compact(
        self, spark: SparkSession, months: Collection[int], before: int
    ) -> None:
        months_to_compact = [
            n
            for n in months
            if len(self._live_folders(spark, n)[1]) > self.compact_every
        ]
        if months_to_compact:
            committed_df = self.read(spark, months_to_compact).filter(
                f"{BATCH_COLUMN} < {before}"
            )
            compacted_df = committed_df.withColumn(
                _BEFORE_BATCH_COLUMN, lit(before)
            ).hint("rebalance", self.month_column)
            overwrite_partitions(
                compacted_df, self._compacted, self.month_column, _BEFORE_BATCH_COLUMN
            )

    def read(
        self, spark: SparkSession, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given months (all by default), including the ``batch`` column."""
        if not exists(spark, self._compacted):
            return read_months(
                spark, self.path, self._stored_schema, months, self.month_column
            )
        stored_months = list_partition_values(spark, self.path, self.month_column)
        live_paths = [
            self._live_folders(spark, n)
            for n in stored_months
            if months is None or n in months
        ]
        compacted_df = self._scan(
            spark, self._compacted, [path for paths, _ in live_paths for path in paths]
        )
        return compacted_df.union(
            self._scan(
                spark, self.path, [path for _, paths in live_paths for path in paths]
            )
        )

    def read_batch(
        self, spark: SparkSession, months: Collection[int], batch_id: int
    ) -> DataFrame:
        """Read a single batch, given the months that ``append`` returned.

        Spark's size estimate covers only these files, so it can broadcast a small batch and join
        it with a large table without shuffling the table.
        """
        paths = [
            f"{self.path}/{self.month_column}={n}/{BATCH_COLUMN}={batch_id}"
            for n in months
        ]
        return self._scan(spark, self.path, paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, updated by batches of upserts and deletes.

    A batch writes only its changes, and reads select the latest version of each key. After
    ``snapshot_every`` batches with changes, a full snapshot is written to bound the history that
    reads must scan. Partitions with a batch ID below the latest snapshot can then be expired.
    Within a batch, rows are partitioned by ``partition_by`` to allow partition pruning.
    """

    path: str
    schema: str
    key: tuple[str, ...]
    snapshot_every: int = 32
    partition_by: tuple[str, ...] = ()

    @property
    def _changes(self) -> str:
        return f"{self.path}/changes"

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def _live_batches(
        self, spark: SparkSession, before: float
    ) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest committed snapshot, if any, and of later changes."""
        snapshot_ids, change_ids = (
            [n for n in list_partition_values(spark, path, BATCH_COLUMN) if n < before]
            for path in (self._snapshots, self._changes)
        )
        committed_ids = [
            n
            for n in snapshot_ids
            if exists(spark, f"{self._snapshots}/{BATCH_COLUMN}={n}/_SUCCESS")
        ]
        return committed_ids[-1:], [
            n for n in change_ids if n > max(committed_ids, default=-1)
        ]

    def next_batch(self, spark: SparkSession) -> int:
        """Return the next batch ID, for writes made outside a streaming query."""
        return (
            max(list_partition_values(spark, self._changes, BATCH_COLUMN), default=-1)
            + 1
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key, or delete the key if its ``deleted`` column is true."""
        spark = changes_df.sparkSession
        overwrite_partitions(
            _with_batch_id(changes_df, batch_id),
            self._changes,
            BATCH_COLUMN,
            *self.partition_by,
        )
        if len(self._live_batches(spark, batch_id + 1)[1]) >= self.snapshot_every:
            # Readers ignore a snapshot until its directory has a _SUCCESS marker.
            snapshot_df = self.read(spark, before=batch_id + 1)
            writer = snapshot_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*self.partition_by).parquet(
                f"{self._snapshots}/{BATCH_COLUMN}={batch_id}"
            )

    def read(
        self,
        spark: SparkSession,
        before: float = math.inf,
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Read the current state of the table, or its state ``before`` a given batch ID.

        ``predicate`` is applied before versions are deduplicated, which reduces the shuffle.
        If it matches one version of a row, it must also match all later versions.
        """
        schema = f"{self.schema}, {DELETED_COLUMN} boolean, {BATCH_COLUMN} bigint"
        snapshot_ids, change_ids = self._live_batches(spark, before)
        versions_df = read_months(
            spark, self._snapshots, schema, snapshot_ids, BATCH_COLUMN
        ).unionByName(
            read_months(spark, self._changes, schema, change_ids, BATCH_COLUMN)
        )
        value_columns = [
            name
            for name in versions_df.columns
            if name not in (*self.key, BATCH_COLUMN)
        ]
        return (
            versions_df.filter(predicate)
            .groupBy(*self.key)
            .agg(max_by(struct(*value_columns), BATCH_COLUMN).alias("latest"))
            .select(*self.key, "latest.*")
            .filter(f"{DELETED_COLUMN} IS NOT TRUE")
            .drop(DELETED_COLUMN)
        )
