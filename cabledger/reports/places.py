"""Where rides begin and end. Points off the globe or with a zero coordinate are left out."""

from __future__ import annotations

from collections.abc import Collection
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from cabledger.feeds import TRIPS
from cabledger.functions import alias_columns
from cabledger.functions.clock import MICROS_PER_SECOND, format_minute_of_day, to_micros
from cabledger.functions.grid import (
    BLOCK_GRID,
    DISTRICT_GRID,
    STREET_GRID,
    grid_cell_columns,
    is_valid_point,
)
from cabledger.functions.slots import slot_minute
from cabledger.functions.values import is_finite
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.operators.quantiles import percentile, compute_cumulative_frequencies
from cabledger.operators.tally import aggregate_rides
from cabledger.operators.timeline import asof_join
from cabledger.sources.tables import create_local_df

TOP_CELLS = 5
DENSE_ONE_IN = 1_000
MAX_WAIT_SECS = 7_200

CELL_KEY = ("cell_x", "cell_y")
Cell = tuple[int, int]


def _aggregate_revenue_by_cell(trips: DataFrame, fares: DataFrame) -> DataFrame:
    groups = aggregate_rides(
        trips.filter(is_valid_point("pickup")).withColumns(
            grid_cell_columns("pickup", BLOCK_GRID)
        ),
        fares.filter(is_finite("total_amount")),
        trip_by=CELL_KEY,
        fare_sums={"revenue": "total_amount"},
    )
    return groups.withColumn("slot", slot_minute("pickup_datetime"))


def build_pickup_heatmap(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Rides, drivers and revenue per pickup cell, with its busiest slot, the earliest on ties."""
    # One pass gives each cell a row per slot, without a driver, and a row per driver.
    parts = (
        _aggregate_revenue_by_cell(trips, fares)
        .groupingSets(
            [[*CELL_KEY, "slot"], [*CELL_KEY, "hack_license"]],
            *CELL_KEY,
            "slot",
            "hack_license",
        )
        .agg(F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"))
    )
    per_slot = "FILTER (WHERE slot IS NOT NULL)"
    busiest = expr(f"min_by(slot, struct(-rides, slot)) {per_slot}")
    return parts.groupBy(*CELL_KEY).agg(
        expr(f"sum(rides) {per_slot}").alias("rides"),
        count("hack_license").alias("drivers"),
        expr(f"sum(revenue) {per_slot}").alias("revenue"),
        format_minute_of_day(busiest).alias("peak_slot"),
    )


def find_busiest_cells(
    trips: DataFrame, fares: DataFrame, top: int = TOP_CELLS
) -> DataFrame:
    """The ``top`` pickup cells of each slot by rides, and what a ride there pays."""
    cells = (
        _aggregate_revenue_by_cell(trips, fares)
        .groupBy("slot", *CELL_KEY)
        .agg(
            F.sum("rides").alias("rides"),
            expr("sum(revenue) / sum(rides) AS avg_total"),
        )
    )
    place = row_number().over(
        Window.partitionBy("slot").orderBy(desc("rides"), *CELL_KEY)
    )
    return (
        cells.withColumn("place", place)
        .filter(col("place") <= top)
        .select(
            format_minute_of_day("slot").alias("pickup_time"),
            "place",
            *CELL_KEY,
            "rides",
            "avg_total",
        )
    )


def _group_adjacent_cells(cells: Collection[Cell]) -> list[list[Cell]]:
    """The cells, grouped by shared edges and corners. Each group begins with its lowest."""
    unvisited = set(cells)
    groups = []
    while unvisited:
        group = [min(unvisited)]
        unvisited.remove(group[0])
        for x, y in group:
            touching = unvisited.intersection(
                product((x - 1, x, x + 1), (y - 1, y, y + 1))
            )
            unvisited -= touching
            group.extend(touching)
        groups.append(group)
    return groups


def find_dense_areas(trips: DataFrame, one_in: int = DENSE_ONE_IN) -> DataFrame:
    """The cells with at least one in ``one_in`` pickups, joined into areas where they touch.

    An area is named after its lowest cell. However large the input, no more than ``one_in``
    cells can be dense, so they are joined up locally.
    """
    located = filter_complete_rows(trips, TRIPS).filter(is_valid_point("pickup"))
    counts = (
        located.withColumns(grid_cell_columns("pickup", STREET_GRID))
        .groupingSets([list(CELL_KEY), []], *CELL_KEY)
        .agg(count("*").alias("pickups"))
    )
    leading = counts.orderBy(desc("pickups")).take(one_in + 1)
    total = leading[0].pickups if leading else 0
    dense = {(x, y): n for x, y, n in leading if x is not None and n * one_in >= total}
    rows = []
    for area in _group_adjacent_cells(dense):
        totals = (*area[0], len(area), sum(dense[cell] for cell in area))
        rows.extend((*cell, dense[cell], *totals) for cell in area)
    return create_local_df(
        trips.sparkSession,
        rows,
        "cell_x int, cell_y int, pickups bigint, area_x int, area_y int, "
        "area_cells bigint, area_pickups bigint",
    )


def compute_waits_by_cell(
    trips: DataFrame, max_wait_secs: int = MAX_WAIT_SECS
) -> DataFrame:
    """Per drop-off cell, how long it takes until the driver's next pickup.

    Incomplete rows count too. A drop-off with no pickup in ``max_wait_secs`` has no wait.
    """
    driven = trips.filter("hack_license IS NOT NULL")
    dropoffs = (
        driven.filter(col("dropoff_datetime").isNotNull() & is_valid_point("dropoff"))
        .groupBy(
            "hack_license",
            to_micros("dropoff_datetime").alias("time"),
            *alias_columns(grid_cell_columns("dropoff", DISTRICT_GRID)),
        )
        .count()
    )
    pickups = (
        driven.filter("pickup_datetime IS NOT NULL")
        .select("hack_license", to_micros("pickup_datetime").alias("time"))
        .distinct()
    )
    waits = asof_join(
        dropoffs, pickups, ["hack_license"], ahead=max_wait_secs * MICROS_PER_SECOND
    ).selectExpr(
        *CELL_KEY, "count", f"(after.time - time) / {MICROS_PER_SECOND} AS wait"
    )
    return (
        compute_cumulative_frequencies(
            waits, CELL_KEY, "wait", "count", dropoffs=col("count")
        )
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum("frequency").alias("waits"),
            expr("try_divide(sum(wait * frequency), sum(frequency)) AS avg_wait_secs"),
            percentile("wait", 0.5).alias("median_wait_secs"),
        )
    )
