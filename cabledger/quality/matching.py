"""Join diagnostics: unmatched rows that are silently dropped, and fan-out from duplicate keys.

Every check counts both feeds per key in a single shuffle, without materialising the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lower, trim

from cabledger.feeds import FARES, RIDE_KEY, TRIP_KEY, TRIPS
from cabledger.functions.clock import MICROS_PER_SECOND, to_micros
from cabledger.operators.audit import AUDITED_COLUMN
from cabledger.operators.cleaning import (
    REJECT_FLAG,
    filter_complete_rows,
    flag_nulls,
    has_any_null,
)
from cabledger.operators.copies import replicate_rows
from cabledger.operators.stacking import union_trips_and_fares
from cabledger.operators.tally import count_rows_per_key
from cabledger.operators.timeline import asof_join
from cabledger.workspace import truncate_lineage

MAX_CLOCK_SKEW_SECS = 60

_ID_COLUMNS = ("medallion", "hack_license", "vendor_id")

# (feed, prefix of its count columns, prefix of the other side's count columns)
_JOIN_SIDES = ((TRIPS, "trip", "fare"), (FARES, "fare", "trip"))


def _count_valid_and_rejected_rows(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Count each feed's complete ``_rows`` and ``_rejects`` per month and trip key, even if null."""
    combined = union_trips_and_fares(
        flag_nulls(trips, TRIPS.required), flag_nulls(fares, FARES.required)
    )
    return combined.groupBy(*RIDE_KEY).agg(
        expr(f"count_if(is_trip AND NOT {REJECT_FLAG}) AS trip_rows"),
        expr(f"count_if(is_trip AND {REJECT_FLAG}) AS trip_rejects"),
        expr(f"count_if(NOT is_trip AND NOT {REJECT_FLAG}) AS fare_rows"),
        expr(f"count_if(NOT is_trip AND {REJECT_FLAG}) AS fare_rejects"),
    )


def reconcile_feeds(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Break down the raw row count per feed and month into incomplete, unmatched and matched.

    ``unaudited_rows`` counts the incomplete rows that the audit misses, and ``merged_rows`` is the
    month's row count in the merged table.
    """
    summary_structs = ", ".join(
        f"""struct(
            '{feed.name}' AS file,
            month,
            sum({side}_rows + {side}_rejects) AS raw_rows,
            sum({side}_rejects) AS incomplete_rows,
            sum(if({AUDITED_COLUMN} IS NULL, {side}_rejects, 0)) AS unaudited_rows,
            sum(if({other_side}_rows = 0, {side}_rows, 0)) AS unmatched_rows,
            sum(if({other_side}_rows > 0, {side}_rows, 0)) AS matched_rows,
            sum(trip_rows * fare_rows) AS merged_rows)"""
        for feed, side, other_side in _JOIN_SIDES
    )
    by_month = _count_valid_and_rejected_rows(trips, fares).groupBy("month")
    monthly_summaries = by_month.agg(
        expr(f"array({summary_structs})").alias("accounts")
    )
    return monthly_summaries.select(inline("accounts")).filter("raw_rows > 0")


def unmatched_rows(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the complete rows that have no match in the other feed, with the likely reason.

    The reason is ``partner_incomplete`` if cleaning dropped a matching row, else ``other_month``
    if a match exists in another month's file, else ``no_partner``.
    """
    keyed_feeds = [df.filter(~has_any_null(TRIP_KEY)) for df in (trips, fares)]
    # Window partitions stay small: a trip key has at most one row of counts per file.
    key_window = Window.partitionBy("pickup_datetime", *_ID_COLUMNS)
    key_counts = _count_valid_and_rejected_rows(*keyed_feeds).withColumns(
        {
            f"{side}_anywhere": F.max(f"{side}_rows").over(key_window)
            for _, side, _ in _JOIN_SIDES
        }
    )
    unmatched_cases = " ".join(
        f"""WHEN {side}_rows > 0 AND {other_side}_rows = 0 THEN struct(
            '{feed.name}' AS file,
            {side}_rows AS copies,
            CASE WHEN {other_side}_rejects > 0 THEN 'partner_incomplete'
                 WHEN {other_side}_anywhere > 0 THEN 'other_month'
                 ELSE 'no_partner' END AS reason)"""
        for feed, side, other_side in _JOIN_SIDES
    )
    unmatched = key_counts.withColumn(
        "found", expr(f"CASE {unmatched_cases} END")
    ).select("found.file", *RIDE_KEY, "found.reason", "found.copies")
    return replicate_rows(truncate_lineage(unmatched), "copies")


def find_duplicate_keys(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the keys with more than one complete trip or fare, and their row count after the join.

    The ``_versions`` columns count a key's distinct rows over the required columns, so exact
    duplicates count as one version.
    """
    combined = union_trips_and_fares(
        filter_complete_rows(trips, TRIPS), filter_complete_rows(fares, FARES)
    )
    versions = combined.groupBy(
        *RIDE_KEY, "is_trip", *TRIPS.measures, *FARES.measures
    ).count()
    key_counts = versions.groupBy(*RIDE_KEY).agg(
        expr("sum(if(is_trip, count, 0)) AS trip_rows"),
        expr("sum(if(is_trip, 0, count)) AS fare_rows"),
        expr("count_if(is_trip) AS trip_versions"),
        expr("count_if(NOT is_trip) AS fare_versions"),
    )
    return key_counts.filter("trip_rows > 1 OR fare_rows > 1").selectExpr(
        *RIDE_KEY,
        "trip_rows",
        "fare_rows",
        "trip_rows * fare_rows AS merged_rows",
        "trip_versions",
        "fare_versions",
    )


def fuzzy_match_fares(
    trips: DataFrame, fares: DataFrame, max_skew_secs: int = MAX_CLOCK_SKEW_SECS
) -> DataFrame:
    """Return the most likely fare for each unmatched trip key that has a candidate.

    The match is the nearest unmatched fare within ``max_skew_secs``, from any month, with the same
    IDs after trimming and lowercasing. Ties are broken by earlier pickup, then lower month, then
    higher total. One fare may match several trips.
    """
    normalized_id_columns = [f"loose_{name}" for name in _ID_COLUMNS]
    unmatched = truncate_lineage(
        count_rows_per_key(trips, fares, total_amount=F.max("total_amount"))
        .filter("trip_rows = 0 OR fare_rows = 0")
        .withColumns({f"loose_{name}": lower(trim(name)) for name in _ID_COLUMNS})
        .withColumn("time", to_micros("pickup_datetime"))
    )
    candidate_fares = (
        unmatched.filter("trip_rows = 0")
        .groupBy(*normalized_id_columns, "time", "pickup_datetime")
        .agg(
            expr(
                "max(struct(-bigint(month) AS earliness, total_amount, month)) AS best"
            )
        )
    )
    tolerance_micros = max_skew_secs * MICROS_PER_SECOND
    unmatched_trips = unmatched.filter("fare_rows = 0").select(
        *RIDE_KEY, *normalized_id_columns, "time"
    )
    joined = asof_join(
        unmatched_trips,
        candidate_fares,
        normalized_id_columns,
        back=tolerance_micros,
        ahead=tolerance_micros,
    )
    nearest_fare = (
        "if(before IS NULL OR after.time - time < time - before.time, after, before)"
    )
    return (
        joined.withColumn("fare", expr(nearest_fare))
        .filter("fare IS NOT NULL")
        .selectExpr(
            *RIDE_KEY,
            "fare.best.month AS fare_month",
            "fare.pickup_datetime AS fare_pickup_datetime",
            "fare.best.total_amount",
        )
    )
