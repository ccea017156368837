"""Spatial binning on a regular longitude/latitude grid.

``endpoint`` is ``"pickup"`` or ``"dropoff"``. Coordinates are decimals, so cell boundaries are
exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Grid resolutions in cells per degree. A district cell is about a kilometre wide.
ZONE_GRID = 50
DISTRICT_GRID = 100
BLOCK_GRID = 200
STREET_GRID = 500

# Length of a degree of longitude relative to a degree of latitude in the fleet's service area.
LONGITUDE_SCALE = 0.76


def is_valid_point(endpoint: str) -> Column:
    """Check that both coordinates are in range and non-zero (meters report 0 for no GPS fix)."""
    return expr(
        f"{endpoint}_longitude <> 0 AND {endpoint}_longitude BETWEEN -180 AND 180 "
        f"AND {endpoint}_latitude <> 0 AND {endpoint}_latitude BETWEEN -90 AND 90"
    )


def grid_cell_columns(
    endpoint: str, cells_per_degree: int, prefix: str = "cell"
) -> dict[str, Column]:
    """Return the point's grid cell indices as ``<prefix>_x`` and ``<prefix>_y`` columns."""
    return {
        f"{prefix}_x": expr(f"int(floor({endpoint}_longitude * {cells_per_degree}))"),
        f"{prefix}_y": expr(f"int(floor({endpoint}_latitude * {cells_per_degree}))"),
    }


def zone_id(endpoint: str) -> Column:
    """Return the point's integer cell ID in the coarsest grid, or -1 if the point is invalid."""
    cell_x = f"floor(({endpoint}_longitude + 180) * {ZONE_GRID})"
    cell_y = f"floor(({endpoint}_latitude + 90) * {ZONE_GRID})"
    cell_id = expr(f"int({cell_x}) * {180 * ZONE_GRID + 1} + int({cell_y})")
    return when(is_valid_point(endpoint), cell_id).otherwise(-1)


def to_microdegrees(coordinate: str) -> Column:
    """Convert a coordinate to integer microdegrees for fast, exact comparisons."""
    return expr(f"bigint({coordinate} * 1000000)")
