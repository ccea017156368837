"""Activity reports for drivers (keyed by ``hack_license``) and cabs (keyed by ``medallion``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from cabledger.feeds import TRIPS
from cabledger.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_micros,
    truncate_to_month,
    to_micros,
)
from cabledger.functions.values import (
    MAX_TRIP_SECS,
    has_plausible_duration,
    is_finite,
    percentage,
)
from cabledger.operators.cleaning import filter_complete_rows, timed_trips
from cabledger.operators.graph import connected_components
from cabledger.operators.quantiles import add_running_totals
from cabledger.operators.tally import count_rides_per_key, aggregate_rides
from cabledger.operators.timeline import (
    collapse_spans,
    with_busy_until,
    with_session_start,
)
from cabledger.workspace import truncate_lineage, store

MIN_SHIFT_BREAK = 4 * MICROS_PER_HOUR


def compute_monthly_earnings(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Compute each driver's monthly rides, earnings, hourly rate and rank by ride count."""
    ride_totals = aggregate_rides(
        trips.filter(has_plausible_duration()),
        fares.filter(is_finite("fare_amount", "tip_amount")),
        trip_sums={"metered_secs": "trip_time_in_secs"},
        fare_sums={"fares": "fare_amount", "tips": "tip_amount"},
    )
    driver_totals = truncate_lineage(
        ride_totals.groupBy("month", "hack_license").agg(
            F.sum("rides").alias("rides"),
            count_distinct("medallion").alias("cabs"),
            *(F.sum(name).alias(name) for name in ("fares", "tips", "metered_secs")),
        )
    )
    # Rank the few distinct ride counts to avoid sorting all of a month's drivers.
    ride_count_histogram = driver_totals.groupBy("month", "rides").count()
    ranks = add_running_totals(
        ride_count_histogram, ["month"], "rides", "count"
    ).selectExpr("month", "rides", "int(total - through + 1) AS rides_rank")
    return driver_totals.join(ranks, ["month", "rides"]).selectExpr(
        *driver_totals.columns,
        "(fares + tips) * 3600 / metered_secs AS earnings_per_hour",
        "rides_rank",
    )


def sessionise_shifts(
    trips: DataFrame, fares: DataFrame, min_break: int = MIN_SHIFT_BREAK
) -> DataFrame:
    """Sessionise each driver's rides into shifts, with rides, cabs and revenue per shift.

    Shifts can span source files. A shift ends when the next pickup is more than ``min_break``
    microseconds after all earlier rides have ended.
    """
    rides_per_key = count_rides_per_key(
        trips.filter(col("trip_time_in_secs").between(0, MAX_TRIP_SECS)),
        fares.filter(is_finite("total_amount")),
        longest_secs=F.max("trip_time_in_secs"),
        totals=F.sum("total_amount"),
    )
    ride_intervals = rides_per_key.withColumn(
        "start", to_micros("pickup_datetime")
    ).withColumn("end", expr(f"start + bigint(longest_secs) * {MICROS_PER_SECOND}"))
    cab_intervals = truncate_lineage(
        collapse_spans(
            ride_intervals,
            ["hack_license", "medallion"],
            min_break,
            rides=F.sum("rides"),
            revenue=expr("sum(totals * trip_rows)"),
        )
    )
    # A placeholder licence can appear in any number of cabs at once, so aggregate across cabs
    # before the window to avoid skew.
    driver_intervals = collapse_spans(
        cab_intervals.drop("spell"), ["hack_license"], min_break
    )
    shift_lookup = with_session_start(
        driver_intervals, ["hack_license"], min_break
    ).drop("start", "end")
    return (
        cab_intervals.join(shift_lookup, ["hack_license", "spell"])
        .groupBy("hack_license", from_micros("session_start").alias("shift_start"))
        .agg(
            from_micros(F.max("end")).alias("shift_end"),
            F.sum("rides").alias("rides"),
            count_distinct("medallion").alias("cabs"),
            F.sum("revenue").alias("revenue"),
        )
    )


def compute_occupied_time(trips: DataFrame) -> DataFrame:
    """Compute metered time and occupied time (overlaps counted once) per month and cab."""
    cab_month_key = ["month", "medallion"]
    trip_intervals = timed_trips(trips)
    metered_totals = trip_intervals.groupBy(*cab_month_key).agg(
        count("*").alias("trips"),
        count_distinct("hack_license").alias("drivers"),
        F.sum("trip_time_in_secs").alias("metered_secs"),
    )
    longest_per_start = trip_intervals.groupBy(*cab_month_key, "start").agg(
        F.max("end").alias("end")
    )
    non_overlapping_micros = "greatest(end - coalesce(busy_until, start), 0)"
    occupied_totals = (
        with_busy_until(longest_per_start, cab_month_key)
        .groupBy(*cab_month_key)
        .agg(
            expr(
                f"sum({non_overlapping_micros}) / {MICROS_PER_SECOND} AS occupied_secs"
            )
        )
    )
    return metered_totals.join(occupied_totals, cab_month_key)


def compute_cohort_retention(trips: DataFrame) -> DataFrame:
    """Compute monthly driver retention, with cohorts defined by first active calendar month."""
    driver_months = (
        filter_complete_rows(trips, TRIPS)
        .select("hack_license", truncate_to_month("pickup_datetime").alias("active"))
        .distinct()
        .withColumn("cohort", F.min("active").over(Window.partitionBy("hack_license")))
    )
    months_since = expr(
        "12 * (year(active) - year(cohort)) + month(active) - month(cohort)"
    )
    active_counts = driver_months.groupBy(
        "cohort", months_since.alias("months_since")
    ).agg(count("*").alias("active_drivers"))
    # All drivers in a cohort are active in its first month, so the maximum is the cohort size.
    counts_with_size = active_counts.withColumn(
        "cohort_size", F.max("active_drivers").over(Window.partitionBy("cohort"))
    )
    return counts_with_size.withColumn(
        "retained_pct", percentage("active_drivers", "cohort_size")
    )


def identify_fleets(trips: DataFrame) -> DataFrame:
    """Assign each cab and driver to a fleet, a connected component of the driver-cab graph.

    A fleet is identified by its smallest medallion.
    """
    edges = filter_complete_rows(trips, TRIPS).selectExpr(
        "concat('c', medallion) AS a", "concat('d', hack_license) AS b"
    )
    members = connected_components(edges).selectExpr(
        "if(startswith(node, 'c'), 'cab', 'driver') AS kind",
        "substring(node, 2) AS member",
        "component",
    )
    fleet_stats = store(
        members.groupBy("component").agg(
            expr("min(if(kind = 'cab', member, NULL)) AS fleet"),
            expr("count_if(kind = 'cab') AS cabs"),
            expr("count_if(kind = 'driver') AS drivers"),
        )
    )
    return members.join(fleet_stats, "component").drop("component")
