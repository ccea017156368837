"""Point-in-time features for each ride: recent activity of its driver and its pickup area.

A ride enters the history when it ends, not when it starts, regardless of which file delivered it.
This prevents data leakage: a model trained on these columns sees only what is known at serving time.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from cabledger.feeds import RIDE_KEY
from cabledger.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_micros,
    to_micros,
)
from cabledger.functions.grid import DISTRICT_GRID, grid_cell_columns, is_valid_point
from cabledger.functions.values import has_plausible_duration, is_finite
from cabledger.operators.skew import find_hot_keys
from cabledger.operators.trailing import TrailingSum, compute_trailing_sums
from cabledger.sources.monthly import read_months, write_months
from cabledger.workspace import broadcast_if_small, scratch_folder, store

_RIDE_COLUMNS = (*RIDE_KEY, "pickup_longitude", "pickup_latitude", "fare_amount")
_CELL_KEY = ("cell_x", "cell_y")
_DRIVER_FEATURES = ("driver_rides_30d", "driver_avg_fare_30d")
_CELL_FEATURES = ("cell_rides_1h", "cell_avg_fare_7d")

# Ride columns carried through the shuffles in addition to the driver and ``time``.
_PASSTHROUGH_COLUMNS = tuple(
    name for name in _RIDE_COLUMNS if name not in ("hack_license", "pickup_datetime")
)


def _add_pickup_cell(rides: DataFrame) -> DataFrame:
    """Add the pickup grid cell.

    Invalid points get cell (0, 0) so their rides are kept; that cell's features don't apply to them.
    """
    cell_columns = grid_cell_columns("pickup", DISTRICT_GRID)
    return rides.withColumns(
        {
            name: when(is_valid_point("pickup"), value).otherwise(0)
            for name, value in cell_columns.items()
        }
    )


def _add_driver_features(rides: DataFrame, history: DataFrame) -> DataFrame:
    return compute_trailing_sums(
        rides,
        history,
        ["hack_license"],
        keep=[*_PASSTHROUGH_COLUMNS, *_CELL_FEATURES],
        driver_rides_30d=TrailingSum(lit(1), 30 * MICROS_PER_DAY),
        fares=TrailingSum(col("fare_amount"), 30 * MICROS_PER_DAY),
    ).withColumn("driver_avg_fare_30d", try_divide("fares", "driver_rides_30d"))


def _add_cell_features(rides: DataFrame, history: DataFrame) -> DataFrame:
    return compute_trailing_sums(
        rides,
        history.filter(is_valid_point("pickup")),
        _CELL_KEY,
        keep=[*_PASSTHROUGH_COLUMNS, "hack_license"],
        cell_rides_1h=TrailingSum(lit(1), MICROS_PER_HOUR),
        rides=TrailingSum(lit(1), 7 * MICROS_PER_DAY),
        fares=TrailingSum(col("fare_amount"), 7 * MICROS_PER_DAY),
    ).withColumn("cell_avg_fare_7d", try_divide("fares", "rides"))


def _add_history_features(
    rides: DataFrame, history: DataFrame, scratch_dir: str
) -> DataFrame:
    """Add the driver and cell features to each ride.

    For a hot key (a stuck meter repeating a pickup), they are computed once and joined back.
    """
    columns = [*_RIDE_COLUMNS, *_DRIVER_FEATURES, *_CELL_FEATURES]

    def add_features(rides: DataFrame) -> DataFrame:
        enriched = _add_driver_features(_add_cell_features(rides, history), history)
        return enriched.withColumn("pickup_datetime", from_micros("time")).select(
            *columns
        )

    hot_keys = find_hot_keys(
        rides, rides.limit(0), ["hack_license", "pickup_datetime", *_CELL_KEY]
    )
    if hot_keys is None:
        return add_features(rides)
    # Materialise, or Spark would redo the deduplication for each use and reuse no later shuffle.
    deduplicated = (
        hot_keys.within(rides).select(*rides.columns).dropDuplicates(hot_keys.keys)
    )
    representatives = store(deduplicated, f"{scratch_dir}/stand-ins")
    with_features = _add_pickup_cell(
        store(
            add_features(hot_keys.without(rides).unionByName(representatives)),
            f"{scratch_dir}/known",
        )
    )
    hot_features = hot_keys.within(with_features).select(
        *hot_keys.keys, *_DRIVER_FEATURES, *_CELL_FEATURES
    )
    hot_rides = rides.join(
        broadcast_if_small(hot_features, hot_keys.count), hot_keys.keys
    )
    return (
        hot_keys.without(with_features)
        .select(*columns)
        .union(hot_rides.select(*columns))
    )


def publish_with_history(
    rides: DataFrame, path: str, months: Collection[int]
) -> DataFrame:
    """Write the merged rides of ``months`` with four feature columns, and return the whole table.

    ``driver_rides_30d`` and ``driver_avg_fare_30d`` cover the driver's last 30 days. For the rides
    picked up in the same district cell, ``cell_rides_1h`` covers an hour and ``cell_avg_fare_7d``
    seven days. A window includes its start and excludes the pickup time. An empty window has
    count 0 and a null mean, and both cell columns are null for an invalid point.

    The history is all input rides, of any month, with a plausible duration and a finite fare.
    """
    spark = rides.sparkSession
    masked_cell_features = {
        name: when(is_valid_point("pickup"), col(name)) for name in _CELL_FEATURES
    }
    with scratch_folder(spark, "recent-history") as scratch_dir:
        staged = store(
            rides.select(*_RIDE_COLUMNS, "trip_time_in_secs"), f"{scratch_dir}/rides"
        )
        with_cells = _add_pickup_cell(staged).withColumn(
            "time", to_micros("pickup_datetime")
        )
        end_micros = (
            col("time") + col("trip_time_in_secs").cast("long") * MICROS_PER_SECOND
        )
        history = with_cells.filter(has_plausible_duration() & is_finite("fare_amount"))
        history = history.withColumn("time", end_micros)
        enriched = _add_history_features(with_cells, history, scratch_dir).withColumns(
            masked_cell_features
        )
        write_months(enriched, path, months)
    return read_months(spark, path, enriched.schema.toNullable().toDDL()).select(
        *enriched.columns
    )
