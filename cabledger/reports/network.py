"""Graph reports with district grid cells as nodes and trips as edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from cabledger.feeds import TRIPS
from cabledger.functions.grid import DISTRICT_GRID, grid_cell_columns, is_valid_point
from cabledger.functions.values import has_plausible_duration
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.operators.graph import page_rank, shortest_paths
from cabledger.operators.quantiles import (
    lower_quantile,
    percentile,
    compute_cumulative_frequencies,
)
from cabledger.workspace import truncate_lineage

HOURS_PER_PERIOD = 6


def _add_origin_destination_cells(trips: DataFrame) -> DataFrame:
    """Keep complete trips with valid endpoints and add their ``from`` and ``to`` cells."""
    return (
        filter_complete_rows(trips, TRIPS)
        .filter(is_valid_point("pickup") & is_valid_point("dropoff"))
        .withColumns(grid_cell_columns("pickup", DISTRICT_GRID, "from"))
        .withColumns(grid_cell_columns("dropoff", DISTRICT_GRID, "to"))
    )


def _cell_node(prefix: str) -> Column:
    return expr(f"struct({prefix}_x AS cell_x, {prefix}_y AS cell_y)")


def _build_trip_edges(trips: DataFrame) -> DataFrame:
    return _add_origin_destination_cells(trips).withColumns(
        {"source": _cell_node("from"), "target": _cell_node("to")}
    )


def aggregate_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and median duration by origin, destination and 6-hour period."""
    flow_key = ["from_x", "from_y", "to_x", "to_y", "from_hour"]
    period_start = (
        f"int(hour(pickup_datetime) div {HOURS_PER_PERIOD}) * {HOURS_PER_PERIOD}"
    )
    valid_trips = _add_origin_destination_cells(trips.filter(has_plausible_duration()))
    duration_frequencies = compute_cumulative_frequencies(
        valid_trips.withColumn("from_hour", expr(period_start)),
        flow_key,
        "trip_time_in_secs",
        few_values=True,
        passengers=expr("coalesce(passenger_count, 0)"),
    )
    return duration_frequencies.groupBy(*flow_key).agg(
        F.sum("frequency").alias("trips"),
        F.sum("passengers").alias("passengers"),
        percentile("trip_time_in_secs", 0.5).alias("median_secs"),
    )


def compute_cell_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each cell's departures, arrivals and PageRank, weighting edges by trip count."""
    edges = truncate_lineage(
        _build_trip_edges(trips)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    traffic = (
        edges.selectExpr("source AS node", "weight AS departures", "0L AS arrivals")
        .union(edges.selectExpr("target", "0L", "weight"))
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    ranked = traffic.join(page_rank(edges), "node")
    return ranked.select("node.*", "departures", "arrivals", "score")


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the busiest pickup cell to every reachable cell.

    An edge's cost is the lower median of its trip durations.
    """
    trip_edges = _build_trip_edges(trips.filter(has_plausible_duration()))
    weighted_edges = truncate_lineage(
        compute_cumulative_frequencies(
            trip_edges, ["source", "target"], "trip_time_in_secs", few_values=True
        )
        .groupBy("source", "target")
        .agg(
            F.sum("frequency").alias("trips"),
            lower_quantile("trip_time_in_secs", 1, 2).alias("cost"),
        )
    )
    source_node = (
        weighted_edges.groupBy(col("source").alias("node"))
        .agg(F.sum("trips").alias("pickups"))
        .orderBy(desc("pickups"), "node")
        .limit(1)
    )
    paths = shortest_paths(weighted_edges.filter("source <> target"), source_node)
    return paths.selectExpr("node.*", "cost AS travel_secs", "hops AS legs")
