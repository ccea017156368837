"""Reports on ride demand over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, minute, unix_date

from cabledger.feeds import FARES, TRIPS
from cabledger.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    format_time_of_day,
    to_date,
    floor_to_multiple,
    from_micros,
    hour_floor,
    iso_weekday,
    format_minute_of_day,
    to_micros,
)
from cabledger.functions.grid import to_microdegrees
from cabledger.functions.slots import (
    SLOT_MINUTES,
    band_offset,
    pickup_slot,
    slot_minute,
    slot_start,
)
from cabledger.functions.values import is_finite, percentage
from cabledger.operators.cleaning import filter_complete_rows, timed_trips
from cabledger.operators.proximity import find_points_with_neighbour
from cabledger.operators.tally import aggregate_rides
from cabledger.workspace import store

POOLING_MAX_SECS = 300
POOLING_MAX_MICRO_DEGREES = 10_000

_COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)


def build_slot_labels(trips: DataFrame) -> DataFrame:
    """Map each distinct pickup time to its slot label, slot timestamp and intermediate values."""
    pickup_ts = col("pickup_datetime")
    return (
        trips.select(pickup_ts)
        .filter(pickup_ts.isNotNull())
        .distinct()
        .select(
            pickup_ts,
            minute(pickup_ts).alias("pickup_minute"),
            hour_floor(pickup_ts).alias("hour_start"),
            band_offset(minute(pickup_ts)).alias("offset_minutes"),
            slot_start(pickup_ts).alias("slot_start"),
            pickup_slot(pickup_ts).alias("pickup_time"),
        )
    )


def slot_demand(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Aggregate rides, drivers and revenue by month and slot, excluding non-finite amounts."""
    ride_totals = aggregate_rides(
        trips,
        fares.filter(is_finite(*FARES.measures)),
        fare_sums={
            "fares": "fare_amount",
            "tips": "tip_amount",
            "revenue": "total_amount",
        },
    )
    slot_stats = ride_totals.groupBy(
        "month", slot_minute("pickup_datetime").alias("slot")
    ).agg(
        F.sum("rides").alias("rides"),
        count_distinct("hack_license").alias("drivers"),
        F.sum("revenue").alias("revenue"),
        expr("sum(fares) / sum(rides) AS avg_fare"),
        expr("sum(tips) / sum(rides) AS avg_tip"),
    )
    return slot_stats.select(
        "month",
        format_minute_of_day("slot").alias("pickup_time"),
        *slot_stats.columns[2:],
    )


def compute_weekly_profile(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Average rides per weekday and slot over the data's date range, including days with no rides.

    The weekday comes from the slot timestamp, so Sunday 23:55 belongs to Monday 00:00.
    """
    slot_counts = (
        aggregate_rides(trips, fares)
        .groupBy(slot_start("pickup_datetime").alias("slot"))
        .agg(F.sum("rides").alias("rides"))
        .withColumn("day", unix_date(to_date("slot")))
    )
    weekday_stats = slot_counts.groupBy(
        iso_weekday("slot").alias("weekday"),
        format_time_of_day("slot").alias("pickup_time"),
    ).agg(
        F.sum("rides").alias("rides"),
        F.max("rides").alias("max_rides"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    # An unpartitioned window is safe here because a week has only 672 slots.
    earlier_weeks = "(first_day - min(first_day) OVER ()) div 7"
    later_weeks = "(max(last_day) OVER () - first_day) div 7"
    return weekday_stats.withColumn(
        "days", expr(f"{earlier_weeks} + 1 + {later_weeks}")
    ).selectExpr(
        "weekday",
        "pickup_time",
        "rides",
        "days",
        "rides / days AS rides_per_day",
        "max_rides",
    )


def count_active_trips(trips: DataFrame) -> DataFrame:
    """Count active trips, cabs and drivers at each quarter-hour boundary with an active trip."""
    slot_micros = SLOT_MINUTES * MICROS_PER_MINUTE
    boundary_trips = (
        timed_trips(trips)
        .withColumn(
            "first_instant",
            floor_to_multiple(col("start") + (slot_micros - 1), slot_micros),
        )
        .filter("first_instant < end")
    )
    # A plausible trip lasts at most six hours, so it explodes into at most 24 rows.
    trip_instants = boundary_trips.withColumn(
        "instant", expr(f"explode(sequence(first_instant, end - 1, {slot_micros}L))")
    )
    active_counts = trip_instants.groupBy("instant").agg(
        count("*").alias("trips"),
        count_distinct("medallion").alias("cabs"),
        count_distinct("hack_license").alias("drivers"),
    )
    return active_counts.withColumn("instant", from_micros("instant"))


def compute_poolable_share(
    trips: DataFrame,
    max_secs: int = POOLING_MAX_SECS,
    max_micro_degrees: int = POOLING_MAX_MICRO_DEGREES,
) -> DataFrame:
    """Compute the monthly share of trips that could be pooled with another driver's trip.

    Two trips match, even across source files, if they start at most ``max_secs`` apart and each
    of their four coordinates differs by at most ``max_micro_degrees``. Trips with a missing or
    zero coordinate are excluded.
    """
    valid_trips = filter_complete_rows(trips, TRIPS).filter(
        " AND ".join(f"{c} <> 0" for c in _COORDINATE_COLUMNS)
    )
    points = store(
        valid_trips.groupBy(
            "month",
            "hack_license",
            to_micros("pickup_datetime").alias("time"),
            *(to_microdegrees(name).alias(name) for name in _COORDINATE_COLUMNS),
        ).agg(count("*").alias("copies"))
    )
    tolerances = {
        "time": max_secs * MICROS_PER_SECOND,
        **dict.fromkeys(_COORDINATE_COLUMNS, max_micro_degrees),
    }
    poolable = find_points_with_neighbour(points, tolerances, owner="hack_license")
    return (
        points.selectExpr("month", "copies AS trips", "0L AS poolable")
        .union(poolable.selectExpr("month", "0L", "copies"))
        .groupBy("month")
        .agg(F.sum("trips").alias("trips"), F.sum("poolable").alias("poolable"))
        .withColumn("poolable_pct", percentage("poolable", "trips"))
    )
