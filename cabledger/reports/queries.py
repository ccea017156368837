"""Entry points that load tables from a data directory and run each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import RIDE_KEY
from cabledger.operators.merge import count_by_distinct_ride, merge_rides
from cabledger.operators.sampling import stratified_sample_from_counts
from cabledger.plans.layout import OutputPaths
from cabledger.reports import (
    borders,
    demand,
    geocoding,
    network,
    places,
    revenue,
    sketches,
    workforce,
)
from cabledger.sources.tables import (
    load_trips_and_fares,
    load_fares,
    load_places,
    load_trips,
)

SAMPLE_ONE_IN = 100


def pickup_slot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pickup time to the label and timestamp of its quarter-hour slot."""
    return demand.build_slot_labels(load_trips(spark, data_dir))


def slot_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, drivers and revenue by month and time slot."""
    return demand.slot_demand(*load_trips_and_fares(spark, data_dir))


def weekday_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average rides per weekday and slot."""
    return demand.compute_weekly_profile(*load_trips_and_fares(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips at each quarter-hour boundary to measure fleet load."""
    return demand.count_active_trips(load_trips(spark, data_dir))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with a similar origin, destination and pickup time to another driver's trip."""
    return demand.compute_poolable_share(load_trips(spark, data_dir))


def fare_percentiles_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ride price percentiles per slot."""
    return revenue.compute_price_percentiles(*load_trips_and_fares(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's daily rides and revenue with a week-over-week comparison."""
    return revenue.compute_daily_trend(*load_trips_and_fares(spark, data_dir))


def vendor_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, cabs and revenue by month and vendor, with subtotals."""
    return revenue.rollup_vendor_totals(*load_trips_and_fares(spark, data_dir))


def tips_by_payment_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tips by payment type and trip distance."""
    return revenue.summarise_tips(*load_trips_and_fares(spark, data_dir))


def refunds_with_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds with their original charges and flag mismatches."""
    return revenue.match_refunds_to_charges(load_fares(spark, data_dir))


def driver_monthly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's monthly rides, revenue and earnings per metered hour."""
    return workforce.compute_monthly_earnings(*load_trips_and_fares(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each driver's rides into shifts."""
    return workforce.sessionise_shifts(*load_trips_and_fares(spark, data_dir))


def cab_occupied_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cab's monthly occupied time, counting overlaps once."""
    return workforce.compute_occupied_time(load_trips(spark, data_dir))


def driver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver retention by monthly cohort."""
    return workforce.compute_cohort_retention(load_trips(spark, data_dir))


def driver_cab_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify fleets as connected components of the driver-cab graph."""
    return workforce.identify_fleets(load_trips(spark, data_dir))


def pickup_cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and revenue by pickup grid cell."""
    return places.build_pickup_heatmap(*load_trips_and_fares(spark, data_dir))


def busiest_cells_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup cells per slot."""
    return places.find_busiest_cells(*load_trips_and_fares(spark, data_dir))


def dense_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots by clustering adjacent cells with high pickup counts."""
    return places.find_dense_areas(load_trips(spark, data_dir))


def wait_after_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how long drivers wait for their next pickup, by drop-off cell."""
    return places.compute_waits_by_cell(load_trips(spark, data_dir))


def reverse_geocode_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ride with the gazetteer place whose centre is nearest to its pickup."""
    rides = merge_rides(*load_trips_and_fares(spark, data_dir))
    pickups = rides.select(*RIDE_KEY, "pickup_longitude", "pickup_latitude")
    return geocoding.geocode_pickups_by_nearest_centre(
        pickups, load_places(spark, data_dir)
    )


def pickup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ride with the gazetteer place whose polygon contains its pickup."""
    rides = merge_rides(*load_trips_and_fares(spark, data_dir))
    return borders.geocode_pickups_by_polygon(rides, load_places(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trips and travel times per 6-hour period."""
    return network.aggregate_flows(load_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells by PageRank on the trip graph."""
    return network.compute_cell_pagerank(load_trips(spark, data_dir))


def travel_times_from_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest cell, including multi-hop paths."""
    return network.compute_shortest_travel_times(load_trips(spark, data_dir))


def approx_active_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches and use them to estimate distinct drivers and cabs."""
    path = OutputPaths.at(spark, output_dir).activity_sketches
    sketches.store_activity_sketches(load_trips(spark, data_dir), path)
    return sketches.estimate_activity(spark, path)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's price quantiles, including the tails."""
    return sketches.estimate_fare_quantiles(load_fares(spark, data_dir))


def frequent_medallions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder medallions that account for a large share of the feed."""
    return sketches.find_frequent_medallions(load_trips(spark, data_dir))


def stratified_ride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 1% sample of rides, stratified by month and slot."""
    ride_counts = count_by_distinct_ride(*load_trips_and_fares(spark, data_dir))
    return stratified_sample_from_counts(
        ride_counts, "rides", ["month", "pickup_time"], SAMPLE_ONE_IN
    )
