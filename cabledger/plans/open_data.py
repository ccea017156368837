"""Publish rides as open data, k-anonymised so that no driver can be re-identified.

Cab and driver IDs are dropped, and pickup time and location are generalised level by level until
enough distinct drivers share them. If no level meets the threshold, both are suppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, floor, lit

from cabledger.feeds import FARES
from cabledger.functions.clock import truncate_to_day, hour_floor, truncate_to_month
from cabledger.functions.grid import DISTRICT_GRID, grid_cell_columns, is_valid_point
from cabledger.operators.stacking import union_tables
from cabledger.workspace import scratch_folder, store

MIN_DRIVERS = 5
SUPPRESSED_LEVEL = 4

_MEASURES = ("trip_time_in_secs", "trip_distance", *FARES.measures)
# The finest-grained grouping key. The keys of all other levels are derived from it.
_FINE_CELL_KEY = ["hour", "spot_x", "spot_y"]
_ANONYMITY_GROUP_KEY = ["period_start", "cell_x", "cell_y"]


def _levels() -> dict[int, list[Column]]:
    """Return each level's group key: hour or day per 0.01-degree cell, or month per 0.1-degree."""
    x, y = col("spot_x"), col("spot_y")
    coarse_cell = [floor(coord / 10).cast("int") for coord in (x, y)]
    return {
        1: [col("hour"), x, y],
        2: [truncate_to_day("hour"), x, y],
        3: [truncate_to_month("hour").cast("timestamp_ntz"), *coarse_cell],
    }


def _assign_generalisation_levels(
    driver_cells: DataFrame, min_drivers: int, scratch_dir: str
) -> DataFrame:
    """Return the ``level`` and group of each publishable fine cell, by distinct driver count."""
    assignments = []
    for level, group_columns in _levels().items():
        unassigned = driver_cells.withColumns(
            dict(zip(_ANONYMITY_GROUP_KEY, group_columns))
        )
        driver_counts = unassigned.groupBy(*_ANONYMITY_GROUP_KEY).agg(
            count_distinct("hack_license").alias("drivers")
        )
        eligible_groups = store(
            driver_counts.filter(col("drivers") >= min_drivers),
            f"{scratch_dir}/groups-{level}",
        )
        cells = (
            unassigned.select(*_FINE_CELL_KEY, *_ANONYMITY_GROUP_KEY)
            .join(eligible_groups, _ANONYMITY_GROUP_KEY, "left_semi")
            .distinct()
        )
        assignments.append(cells.withColumn("level", lit(level)))
        driver_cells = store(
            unassigned.join(eligible_groups, _ANONYMITY_GROUP_KEY, "left_anti"),
            f"{scratch_dir}/visits-{level}",
        )
    return store(union_tables(assignments), f"{scratch_dir}/spots")


def publish_anonymised_rides(
    rides: DataFrame, path: str, min_drivers: int = MIN_DRIVERS
) -> DataFrame:
    """Overwrite the dataset at ``path`` with one anonymised row per ride, and return it.

    Levels are based on distinct drivers per cell, so duplicate rows do not affect them. The files
    are sorted by the published values, so that row order leaks no information.
    """
    spark = rides.sparkSession
    fine_cell_columns = {
        "hour": hour_floor("pickup_datetime"),
        **grid_cell_columns("pickup", DISTRICT_GRID, "spot"),
    }
    projected = rides.withColumns(fine_cell_columns).select(
        *_FINE_CELL_KEY,
        "hack_license",
        *_MEASURES,
        is_valid_point("pickup").alias("is_valid"),
    )
    with scratch_folder(spark, "open-rides") as scratch_dir:
        projected = store(projected, f"{scratch_dir}/rides")
        valid_rides = projected.filter("is_valid")
        driver_cells = store(
            valid_rides.select(*_FINE_CELL_KEY, "hack_license").distinct(),
            f"{scratch_dir}/visits",
        )
        cell_levels = _assign_generalisation_levels(
            driver_cells, min_drivers, scratch_dir
        )
        anonymised = union_tables(
            [
                valid_rides.join(cell_levels, _FINE_CELL_KEY, "left"),
                projected.filter("NOT is_valid"),
            ]
        ).select(
            coalesce("level", lit(SUPPRESSED_LEVEL)).alias("level"),
            *_ANONYMITY_GROUP_KEY,
            *_MEASURES,
        )
        rebalanced = anonymised.hint(
            "rebalance", *anonymised.columns
        ).sortWithinPartitions(*anonymised.columns)
        rebalanced.write.mode("overwrite").parquet(path)
    return spark.read.schema(anonymised.schema).parquet(path)
