"""Plausibility checks for invalid non-null values, which null filtering doesn't catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from cabledger.feeds import RIDE_KEY, TRIPS, Feed
from cabledger.functions.clock import (
    MICROS_PER_SECOND,
    from_micros,
    truncate_to_month,
    to_micros,
)
from cabledger.functions.grid import is_valid_point
from cabledger.functions.values import (
    has_plausible_duration,
    is_finite,
    is_positive_up_to,
    percentage,
)
from cabledger.operators.cleaning import filter_complete_rows, timed_trips
from cabledger.operators.copies import replicate_rows
from cabledger.operators.quantiles import lower_quantile, compute_cumulative_frequencies
from cabledger.operators.stacking import add_feed_name
from cabledger.operators.tally import aggregate_rides
from cabledger.operators.timeline import with_busy_until
from cabledger.workspace import truncate_lineage, store

MAX_MILES = 200
MAX_MILES_PER_HOUR = 80
MAX_DROPOFF_DRIFT_SECS = 60

FARE_COMPONENTS = ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount")
AMOUNT_TOLERANCE = 0.005

MAX_DISTANCE_BUCKET = 30
OUTLIER_SPREAD_MULTIPLIER = 3


def count_late_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Count each file's rows, including incomplete ones, by calendar month of pickup.

    Files have no year, so ``months_late`` ranges from 0 to 11.
    """
    counts = (
        df.filter("pickup_datetime IS NOT NULL")
        .groupBy("month", truncate_to_month("pickup_datetime").alias("pickup_month"))
        .agg(count("*").alias("row_count"))
    )
    file_total = F.sum("row_count").over(Window.partitionBy("month"))
    return add_feed_name(counts, feed).select(
        "*",
        expr("int(pmod(bigint(month) - month(pickup_month), 12)) AS months_late"),
        percentage("row_count", file_total).alias("row_pct"),
    )


def find_total_mismatches(fares: DataFrame) -> DataFrame:
    """Return fares whose total differs from the sum of its five components by over half a cent."""
    component_sum = " + ".join(f"double({name})" for name in FARE_COMPONENTS)
    return (
        fares.filter(is_finite(*FARE_COMPONENTS, "total_amount"))
        .selectExpr(*RIDE_KEY, "total_amount", f"{component_sum} AS component_sum")
        .filter(F.abs(col("total_amount") - col("component_sum")) > AMOUNT_TOLERANCE)
    )


def count_implausible_trips(trips: DataFrame) -> DataFrame:
    """Count the complete trips that violate each rule, and any rule, per month and vendor."""
    is_valid_duration = has_plausible_duration()
    is_valid_distance = is_positive_up_to("trip_distance", MAX_MILES)
    exceeds_max_speed = f"double(trip_distance) * 3600 > bigint(trip_time_in_secs) * {MAX_MILES_PER_HOUR}"
    metered_micros = col("trip_time_in_secs").cast("long") * MICROS_PER_SECOND
    drift_micros = (
        to_micros("dropoff_datetime") - to_micros("pickup_datetime") - metered_micros
    )
    rules = {
        "bad_position": ~is_valid_point("pickup"),
        "bad_duration": ~is_valid_duration,
        "bad_distance": ~is_valid_distance,
        "too_fast": is_valid_duration & is_valid_distance & expr(exceeds_max_speed),
        "bad_dropoff": F.abs(drift_micros) > MAX_DROPOFF_DRIFT_SECS * MICROS_PER_SECOND,
    }
    return (
        filter_complete_rows(trips, TRIPS)
        .withColumns(rules)
        .groupBy("month", "vendor_id")
        .agg(
            count("*").alias("trips"),
            *(count_if(rule).alias(rule) for rule in rules),
            count_if(expr(" OR ".join(rules))).alias("implausible"),
        )
    )


def find_overlapping_pickups(trips: DataFrame) -> DataFrame:
    """Return the pickups that overlap an earlier trip by the same medallion, across all files.

    Overlaps suggest shared IDs or faulty meters. Trips with the same start time are collapsed into
    one with the latest end time. A trip that starts exactly when another ends doesn't overlap it.
    """
    intervals = (
        timed_trips(trips).groupBy("medallion", "start").agg(F.max("end").alias("end"))
    )
    return (
        with_busy_until(intervals, ["medallion"])
        .filter("busy_until IS NOT NULL")
        .select(
            "medallion",
            from_micros("start").alias("pickup_datetime"),
            from_micros("end").alias("trip_end"),
            from_micros("busy_until").alias("busy_until"),
        )
    )


def fare_outliers(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the rides whose fare is more than 3 * IQR outside the quartiles for their distance.

    Distances are bucketed by whole miles, and the last bucket is open-ended.
    """
    ride_counts = aggregate_rides(
        trips.filter(is_finite("trip_distance") & (col("trip_distance") > 0)),
        fares.filter(is_finite("fare_amount")),
        trip_by=["trip_distance"],
        fare_by=["fare_amount"],
    )
    distance_bucket = expr(f"int(least(trip_distance, {MAX_DISTANCE_BUCKET}))")
    bucketed = store(ride_counts.withColumn("mile_band", distance_bucket))
    quartiles = (
        compute_cumulative_frequencies(bucketed, ["mile_band"], "fare_amount", "rides")
        .groupBy("mile_band")
        .agg(
            lower_quantile("fare_amount", 1, 4).cast("double").alias("q1"),
            lower_quantile("fare_amount", 3, 4).cast("double").alias("q3"),
        )
    )
    margin = f"{OUTLIER_SPREAD_MULTIPLIER} * (q3 - q1)"
    # Safe to broadcast: one row per bucket, so at most MAX_DISTANCE_BUCKET + 1 rows.
    outliers = bucketed.join(broadcast(quartiles), "mile_band").filter(
        f"fare_amount < q1 - {margin} OR fare_amount > q3 + {margin}"
    )
    columns = [*RIDE_KEY, "trip_distance", "fare_amount", "mile_band", "q1", "q3"]
    return replicate_rows(truncate_lineage(outliers.select(*columns, "rides")), "rides")
