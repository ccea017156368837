"""Join trips to fares.

A *ride* is a pair of a complete trip and a complete fare with the same month and trip key.
Strings must match exactly, m trips and n fares with the same key produce m * n rides, and
unmatched rows are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cabledger.feeds import FARES, RIDE_COLUMNS, RIDE_KEY, SHUFFLE_KEY, TRIPS
from cabledger.functions.slots import pickup_slot
from cabledger.operators.cleaning import filter_complete_rows, select_required_columns
from cabledger.operators.skew import skew_join
from cabledger.operators.tally import count_rides_per_key, aggregate_rides


def join_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner join trips and fares on month and trip key, keeping all columns of both."""
    joined_df = skew_join(trips, fares, SHUFFLE_KEY)
    return joined_df.select(*RIDE_KEY, *joined_df.columns[len(RIDE_KEY) :])


def project_merged(joined_df: DataFrame) -> DataFrame:
    """Select the merged table's columns. The pickup slot is added here to avoid shuffling it."""
    return joined_df.withColumn("pickup_time", pickup_slot("pickup_datetime")).select(
        *RIDE_COLUMNS
    )


def merge_rides(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Clean and join the raw feeds, returning one row per ride."""
    trips = select_required_columns(filter_complete_rows(trips, TRIPS), TRIPS)
    fares = select_required_columns(filter_complete_rows(fares, FARES), FARES)
    return project_merged(join_fares(trips, fares))


def count_by_distinct_ride(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return each distinct row of the merged table, with its occurrence count as ``rides``."""
    ride_counts = aggregate_rides(
        trips, fares, trip_by=TRIPS.measures, fare_by=FARES.measures
    )
    with_slot_df = ride_counts.withColumn("pickup_time", pickup_slot("pickup_datetime"))
    return with_slot_df.select(*RIDE_COLUMNS, "rides")


def merge_one_row_per_key(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the merged table deduplicated to one ride per month and trip key.

    Each ride combines the key's longest trip and highest fare; the other measures break ties.
    """
    deduplicated_df = count_rides_per_key(
        trips,
        fares,
        trip=F.max(when(col("is_trip"), struct(*TRIPS.measures))),
        fare=F.max(
            when(~col("is_trip"), struct("total_amount", "fare_amount", "tip_amount"))
        ),
    )
    return project_merged(deduplicated_df.select(*RIDE_KEY, "trip.*", "fare.*"))
