"""Reverse geocode pickups to the nearest gazetteer centre, without an external service.

A grid index is built by repeatedly subdividing the city and pruning places that cannot be the
nearest neighbour of any point in a cell. Each ride is joined to its cell and compared with the
remaining candidates by exact distance. Positions are integer microdegree offsets from the city's
south-west corner.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    expr,
    floor,
    sqrt,
    struct,
    transform,
    when,
)

from cabledger.functions.grid import LONGITUDE_SCALE, to_microdegrees
from cabledger.workspace import broadcast_if_small, store_and_count

# The city's bounding box, in microdegrees.
WEST = -74_300_000
EAST = -73_600_000
SOUTH = 40_400_000
NORTH = 41_000_000
MILES_PER_DEGREE = 69

# The coarsest cell covers the whole city; the finest is about 400 metres wide.
_GRID_CELL_SIZES = (1 << 20, 1 << 18, 1 << 16, 1 << 14, 1 << 12)
# Integer weights for the relative lengths of one unit of longitude and one of latitude.
_EAST_STEP, _NORTH_STEP = Fraction(str(LONGITUDE_SCALE)).as_integer_ratio()
_PLACE_COLUMNS = ("place_id", "place", "borough")


def _grid_position(prefix: str = "") -> tuple[Column, Column]:
    return (
        to_microdegrees(f"{prefix}longitude") - WEST,
        to_microdegrees(f"{prefix}latitude") - SOUTH,
    )


def _build_candidate_index(places: DataFrame) -> DataFrame:
    """Return one row per finest-level cell (``_column``, ``_row``) and candidate nearest place."""
    x, y = _grid_position()
    centres = places.select(*_PLACE_COLUMNS, x.alias("x"), y.alias("y")).dropna(
        subset=["x", "y"]
    )
    candidates = centres.selectExpr(
        "struct(*) AS centre", "0L AS _column", "0L AS _row"
    )
    for parent_size, cell_size in zip(_GRID_CELL_SIZES, _GRID_CELL_SIZES[1:]):
        subdivisions = parent_size // cell_size
        for name in ("_column", "_row"):
            child_indices = f"explode(sequence({name} * {subdivisions}, ({name} + 1) * {subdivisions} - 1))"
            candidates = candidates.withColumn(name, expr(child_indices))
        dx = f"((_column + 0.5D) * {cell_size} - centre.x) * {LONGITUDE_SCALE}D"
        distance = f"hypot({dx}, (_row + 0.5D) * {cell_size} - centre.y)"
        # Pruning is safe: the difference between the distances to two places changes by less
        # than the cell's diagonal between its midpoint and any other point in it.
        candidates = (
            candidates.filter(f"_column * {cell_size} <= {EAST - WEST}")
            .filter(f"_row * {cell_size} <= {NORTH - SOUTH}")
            .selectExpr(
                "*",
                f"{distance} - min({distance}) OVER (PARTITION BY _column, _row) AS behind",
            )
            .filter(f"behind <= 1.5 * {cell_size}")
            .drop("behind")
        )
    return candidates


def geocode_pickups_by_nearest_centre(rides: DataFrame, places: DataFrame) -> DataFrame:
    """Add the nearest centre's ``place_id``, ``place``, ``borough`` and ``centre_miles``.

    ``places`` must have the first three columns plus the centre's ``longitude`` and ``latitude``.
    Every pickup in the city is matched regardless of distance, with ties broken by lowest id. All
    four columns are null if the pickup is outside the city or there are no places. The row count
    is preserved.
    """
    candidates, candidate_count = store_and_count(_build_candidate_index(places))
    index = candidates.groupBy("_column", "_row").agg(
        collect_list("centre").alias("_nearby")
    )
    x, y = _grid_position("pickup_")
    rides_with_position = rides.withColumns({"_x": x, "_y": y})
    x, y = col("_x"), col("_y")
    in_city = x.between(0, EAST - WEST) & y.between(0, NORTH - SOUTH)
    grid_column, grid_row = (
        when(in_city, floor(position / _GRID_CELL_SIZES[-1])) for position in (x, y)
    )

    def add_squared_distance(centre: Column) -> Column:
        offsets = (centre.x - x) * _EAST_STEP, (centre.y - y) * _NORTH_STEP
        dx, dy = (offset.cast("decimal(12)") for offset in offsets)
        squared_distance = (dx * dx + dy * dy).alias("squared")
        return struct(
            squared_distance, *(centre[name].alias(name) for name in _PLACE_COLUMNS)
        )

    nearest = col("_nearest")
    distance_miles = sqrt(nearest.squared) * (MILES_PER_DEGREE / (_NORTH_STEP * 1e6))
    return (
        rides_with_position.withColumns({"_column": grid_column, "_row": grid_row})
        .join(broadcast_if_small(index, candidate_count), ["_column", "_row"], "left")
        .withColumn("_nearest", array_min(transform("_nearby", add_squared_distance)))
        .withColumns(
            {
                **{name: nearest[name] for name in _PLACE_COLUMNS},
                "centre_miles": distance_miles,
            }
        )
        .select(*rides.columns, *_PLACE_COLUMNS, "centre_miles")
    )
