"""Cab stand placement by k-means clustering of all pickups in the city.

Pickups are counted per distinct position, and Spark's weighted k-means finds the initial centres.
Exact iterations of Lloyd's algorithm then run to convergence, usually in a single pass, and yield
each stand's pickup count and squared error. Only one row per stand is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from cabledger.feeds import TRIPS
from cabledger.functions.grid import LONGITUDE_SCALE, to_microdegrees
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.sources.tables import create_local_df
from cabledger.workspace import scratch_folder, store_and_count

DEFAULT_NUM_STANDS = 20
CITY_BOUNDS_FILTER = (
    "pickup_longitude BETWEEN -74.3 AND -73.6 AND pickup_latitude BETWEEN 40.4 AND 41.0"
)
STAND_SCHEMA = (
    "stand int, longitude double, latitude double, pickups bigint, squared_error double"
)

# A centre has converged when it is within this many degrees of the mean of its pickups.
CONVERGENCE_TOLERANCE_DEGREES = 0.0005

Point = tuple[float, float]

# Coordinates are offset from this origin because k-means distances lose precision far from zero.
_ORIGIN = (-74.0, 40.7)


def _fit_initial_centres(
    positions: DataFrame, num_stands: int, seed: int
) -> list[Point]:
    x_offset = (col("x") - _ORIGIN[0]) * LONGITUDE_SCALE
    y_offset = col("y") - _ORIGIN[1]
    points = positions.select(
        array_to_vector(array(x_offset, y_offset)).alias("features"), "pickups"
    )
    kmeans = KMeans(
        k=max(num_stands, 2), weightCol="pickups", initSteps=4, seed=seed, tol=2e-4
    )
    centres = (
        centre.tolist() for centre in kmeans.fit(points).clusterCenters()[:num_stands]
    )
    return [(x / LONGITUDE_SCALE + _ORIGIN[0], y + _ORIGIN[1]) for x, y in centres]


def _assign_to_centres(positions: DataFrame, centres: list[Point]) -> list[Row]:
    """Assign each pickup to its nearest centre (the first on ties) and aggregate per cluster."""
    dx_template = f"({LONGITUDE_SCALE}D * (x - {{0!r}}D))"
    sq_distance_template = (
        f"{dx_template} * {dx_template} + (y - {{1!r}}D) * (y - {{1!r}}D)"
    )
    distances = ", ".join(sq_distance_template.format(*centre) for centre in centres)
    cluster_stats = (
        positions.selectExpr("*", f"array({distances}) AS distances")
        .selectExpr("*", "array_min(distances) AS error")
        .groupBy(expr("array_position(distances, error) - 1").alias("centre"))
        .agg(
            F.sum("pickups").alias("pickups"),
            expr("sum(pickups * x) / sum(pickups) AS x"),
            expr("sum(pickups * y) / sum(pickups) AS y"),
            expr("sum(pickups * error) AS error"),
            expr("max(struct(error, x, y)) FILTER (WHERE error > 0) AS worst_served"),
            count("*").alias("positions"),
        )
    )
    return sorted(cluster_stats.collect())


def _refine_centres(
    positions: DataFrame, centres: list[Point], num_stands: int
) -> list[tuple]:
    """Run Lloyd's algorithm to convergence, reseeding missing centres at the farthest points."""
    best_error = math.inf
    while True:
        centres = sorted(centres)
        clusters = _assign_to_centres(positions, centres)
        means = [(row.x, row.y) for row in clusters]
        if (
            len(means) == num_stands
            and max(map(math.dist, means, centres)) <= CONVERGENCE_TOLERANCE_DEGREES
        ):
            return [
                (i + 1, *centres[i], row.pickups, row.error)
                for i, row in enumerate(clusters)
            ]
        error = sum(row.error for row in clusters)
        if error >= best_error:
            raise RuntimeError(
                "The stands no longer improve, yet they haven't settled."
            )
        best_error = error
        farthest_points = sorted(
            (row.worst_served for row in clusters if row.positions > 1), reverse=True
        )
        centres = means + [
            (point.x, point.y) for point in farthest_points[: num_stands - len(means)]
        ]


def propose_stands(
    trips: DataFrame, num_stands: int = DEFAULT_NUM_STANDS, seed: int = 0
) -> DataFrame:
    """Return ``num_stands`` cluster centres, numbered west to east, with their pickup counts.

    Fewer stands are returned only if there are fewer distinct pickup points.
    """
    spark = trips.sparkSession
    x, y = (
        to_microdegrees(f"pickup_{name}") / 1e6 for name in ("longitude", "latitude")
    )
    pickup_counts = (
        filter_complete_rows(trips, TRIPS)
        .filter(CITY_BOUNDS_FILTER)
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(count("*").alias("pickups"))
        .sortWithinPartitions("x", "y")
    )
    with scratch_folder(spark, "positions") as scratch_dir:
        positions, num_positions = store_and_count(pickup_counts, scratch_dir)
        num_stands = min(num_stands, num_positions)
        rows = (
            _refine_centres(
                positions, _fit_initial_centres(positions, num_stands, seed), num_stands
            )
            if num_stands
            else []
        )
    return create_local_df(spark, rows, STAND_SCHEMA)
