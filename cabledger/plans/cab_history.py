"""Type 2 history of which cab each driver used, updated incrementally per file.

A driver has one cab per pickup time; ties are broken by the alphabetically first medallion. A
period is a run of consecutive pickups with the same cab, and is valid until the next one starts. A
late-arriving trip can split an existing period, so the pickups are stored alongside the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from cabledger.feeds import TRIPS
from cabledger.functions.clock import to_date
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.sources.monthly import (
    filter_by_months,
    list_months,
    read_months,
    write_months,
)
from cabledger.streaming.tables import DELETED_COLUMN, KeyedTable
from cabledger.workspace import scratch_folder, store, store_and_count

_DRIVER_KEY = "hack_license"
_PICKUP_SCHEMA = (
    "hack_license string, pickup_datetime timestamp_ntz, medallion string, month int"
)
_PERIOD_SCHEMA = (
    "hack_license string, medallion string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "pickups bigint"
)
_PICKUP_COLUMNS = ("hack_license", "pickup_datetime", "medallion", "month")
_PERIOD_COLUMNS = ("hack_license", "medallion", "valid_from", "valid_to", "pickups")


def build_cab_periods(pickups: DataFrame) -> DataFrame:
    """Build validity periods from pickups (``hack_license``, ``pickup_datetime``, ``medallion``).

    A placeholder licence may account for a large share of all trips, so runs are computed per day
    to limit skew. Only a day's first and last runs can extend into another day, so only those are
    merged per driver.
    """
    cabs = pickups.groupBy(_DRIVER_KEY, "pickup_datetime").agg(
        F.min("medallion").alias("medallion")
    )
    day_window = Window.partitionBy(_DRIVER_KEY, "day").orderBy("pickup_datetime")
    cab_changed = ~col("medallion").eqNullSafe(lag("medallion").over(day_window))
    runs = (
        cabs.withColumn("day", to_date("pickup_datetime"))
        .withColumn("run", F.sum(cab_changed.cast("int")).over(day_window))
        .groupBy(_DRIVER_KEY, "day", "run", "medallion")
        .agg(F.min("pickup_datetime").alias("valid_from"), count("*").alias("pickups"))
        .withColumn("valid_to", lead("valid_from").over(day_window.orderBy("run")))
    )
    is_boundary_run = expr("run = 1 OR valid_to IS NULL")
    driver_window = Window.partitionBy(_DRIVER_KEY).orderBy("valid_from")
    is_continuation = (col("run") == 1) & col("medallion").eqNullSafe(
        lag("medallion").over(driver_window)
    )
    merged_runs = (
        runs.filter(is_boundary_run)
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(driver_window))
        )
        .withColumn("period", F.sum((~is_continuation).cast("int")).over(driver_window))
        .groupBy(_DRIVER_KEY, "period", "medallion")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("pickups").alias("pickups"),
        )
    )
    return (
        runs.filter(~is_boundary_run)
        .select(*_PERIOD_COLUMNS)
        .union(merged_runs.select(*_PERIOD_COLUMNS))
    )


def _find_earliest_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed driver's earliest added or removed pickup time, as ``news``."""
    combined = old.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )
    pickups = combined.groupBy(*_PICKUP_COLUMNS).agg(
        expr("min(is_new) = max(is_new) AS one_sided")
    )
    return (
        pickups.filter("one_sided")
        .groupBy(_DRIVER_KEY)
        .agg(F.min("pickup_datetime").alias("news"))
    )


@dataclass(frozen=True)
class CabHistory:
    """The stored driver-cab history. Files may arrive in any order, and loads are idempotent."""

    path: str

    @property
    def _periods(self) -> KeyedTable:
        return KeyedTable(
            f"{self.path}/periods", _PERIOD_SCHEMA, (_DRIVER_KEY, "valid_from")
        )

    def add_files(self, trips: DataFrame) -> None:
        """Close, split and insert periods for the trips of one or more files.

        A previously loaded file is replaced. Only drivers whose pickups changed are recomputed,
        each from the last period that started before their earliest change, using the pickups of
        all files. The pickups are written last, so rerunning an interrupted update completes it.
        """
        spark = trips.sparkSession
        months = list_months(trips)
        pickups_path = f"{self.path}/pickups"
        incoming = filter_complete_rows(trips, TRIPS).select(*_PICKUP_COLUMNS)
        existing = read_months(spark, pickups_path, _PICKUP_SCHEMA)
        pickups = existing.filter(~col("month").isin(months)).union(incoming)
        with scratch_folder(spark, "cab-history") as scratch_dir:
            earliest_changes = _find_earliest_changes(
                filter_by_months(existing, months), incoming
            )
            changed_drivers, driver_count = store_and_count(
                earliest_changes, f"{scratch_dir}/news"
            )
            if not driver_count:
                return
            periods = self._periods.read(spark).join(
                changed_drivers, _DRIVER_KEY, "left_semi"
            )
            snapshot = store(periods, f"{scratch_dir}/before")
            start_before_change = when(
                col("valid_from") < col("news"), col("valid_from")
            )
            rebuild_from = (
                changed_drivers.join(snapshot, _DRIVER_KEY, "left")
                .groupBy(_DRIVER_KEY)
                .agg(coalesce(F.max(start_before_change), F.min("news")).alias("since"))
            )
            rebuild_from = store(rebuild_from, f"{scratch_dir}/reopened")
            old_periods = (
                snapshot.join(rebuild_from, _DRIVER_KEY)
                .filter("valid_from >= since")
                .select(*_PERIOD_COLUMNS)
            )
            new_periods = build_cab_periods(
                pickups.join(rebuild_from, _DRIVER_KEY).filter(
                    "pickup_datetime >= since"
                )
            )
            # An old period is deleted unless a new one starts at the same time.
            tombstones = old_periods.withColumn(DELETED_COLUMN, lit(True))
            versions = new_periods.withColumn(DELETED_COLUMN, lit(False)).union(
                tombstones
            )
            latest = F.min(
                struct(DELETED_COLUMN, "medallion", "valid_to", "pickups")
            ).alias("latest")
            changes = versions.groupBy(_DRIVER_KEY, "valid_from").agg(latest)
            batch_id = self._periods.next_batch(spark)
            self._periods.apply(
                changes.select(_DRIVER_KEY, "valid_from", "latest.*"), batch_id
            )
        write_months(incoming, pickups_path, months)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per period; ``valid_to`` is null for a driver's current period."""
        return self._periods.read(spark).select(*_PERIOD_COLUMNS)
