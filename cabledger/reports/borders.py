"""Reverse geocode pickups with a point-in-polygon join against place boundaries.

Uses ray casting: a point is inside a ring if an eastward ray crosses the ring an odd number of
times. Only edges at the point's latitude can be crossed, so a grid index maps each cell to its
candidate polygons, each with only the edges in that cell's row. Coordinates are integer
microdegrees, which makes the test exact, even for points on an edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, explode, expr, lit, sequence, when

from cabledger.functions.clock import floor_to_multiple
from cabledger.functions.grid import is_valid_point, to_microdegrees
from cabledger.workspace import store

_CELL_SIZE = 2_000

# Twice the signed area of the edge-point triangle; positive if the point is west of the edge.
_CROSS_PRODUCT = "(e.x2 - e.x1) * (_y - e.y1) - (_x - e.x1) * (e.y2 - e.y1)"
_POINT_ON_EDGE = f"{_CROSS_PRODUCT} = 0 AND _y BETWEEN e.y1 AND e.y2 AND (_x - e.x1) * (_x - e.x2) <= 0"
_RAY_CROSSES_EDGE = f"{_CROSS_PRODUCT} > 0 AND _y >= e.y1 AND _y < e.y2"
_POINT_IN_POLYGON = f"size(filter(p.edges, e -> {_RAY_CROSSES_EDGE})) % 2 = 1 OR exists(p.edges, e -> {_POINT_ON_EDGE})"


def _extract_polygon_edges(places: DataFrame) -> DataFrame:
    """Return one row per polygon edge, oriented south to north.

    Null vertices are skipped, and rings with fewer than three distinct vertices are dropped.
    """
    vertices = """transform(
        filter(border, c -> c.longitude IS NOT NULL AND c.latitude IS NOT NULL),
        c -> struct(bigint(c.latitude * 1000000) AS y, bigint(c.longitude * 1000000) AS x))"""
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    vertex_pairs = f"zip_with(ring, {next_vertices}, (a, b) -> sort_array(array(a, b)))"
    return (
        places.selectExpr("place_id", "place", "borough", f"{vertices} AS ring")
        .filter("size(array_distinct(ring)) >= 3")
        .selectExpr("*", f"explode({vertex_pairs}) AS ends")
        .selectExpr(
            "struct(place_id, place, borough) AS name",
            "struct(ends[0].x AS x1, ends[0].y AS y1, ends[1].x AS x2, ends[1].y AS y2) AS edge",
        )
    )


def _build_grid_index(places: DataFrame) -> DataFrame:
    def explode_cell_range(lower: str, upper: str) -> Column:
        bounds = (
            floor_to_multiple(expr(bound), _CELL_SIZE) for bound in (lower, upper)
        )
        return explode(sequence(*bounds, lit(_CELL_SIZE)))

    polygon_cells = (
        _extract_polygon_edges(places)
        .withColumn("_row", explode_cell_range("edge.y1", "edge.y2"))
        .groupBy("name", "_row")
        .agg(
            collect_list("edge").alias("edges"),
            expr("min(least(edge.x1, edge.x2)) AS west"),
            expr("max(greatest(edge.x1, edge.x2)) AS east"),
        )
        .withColumn("_column", explode_cell_range("west", "east"))
    )
    crossable_edges = "filter(edges, e -> greatest(e.x1, e.x2) >= _column)"
    return polygon_cells.groupBy("_row", "_column").agg(
        expr(f"collect_list(struct(name, {crossable_edges} AS edges)) AS _candidates")
    )


def geocode_pickups_by_polygon(rides: DataFrame, places: DataFrame) -> DataFrame:
    """Add the ``place_id``, ``place`` and ``borough`` of the polygon containing each pickup.

    Boundary points count as inside. If several polygons match, the lowest id is used. The columns
    are null for invalid or unmatched points. The row count is preserved. The index is
    materialised, so Spark broadcasts it only if it is small enough.
    """
    x, y = (to_microdegrees(f"pickup_{name}") for name in ("longitude", "latitude"))
    grid_columns = {
        "_x": x,
        "_y": y,
        "_column": floor_to_multiple(x, _CELL_SIZE),
        "_row": floor_to_multiple(y, _CELL_SIZE),
    }
    matched_place = expr(
        f"array_min(filter(_candidates, p -> {_POINT_IN_POLYGON}).name)"
    )
    return (
        rides.withColumns(grid_columns)
        .join(store(_build_grid_index(places)), ["_row", "_column"], "left")
        .withColumn("_place", when(is_valid_point("pickup"), matched_place))
        .select(*rides.columns, "_place.*")
    )
