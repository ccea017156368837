"""Filter out rows with missing required values.

A row is rejected only if a required column is null. NaN, zero coordinates, negative amounts and
blank strings are all kept, so ``DataFrame.dropna`` (which also drops NaN) can't be used here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cabledger.feeds import FARES, TRIPS, Feed
from cabledger.functions.clock import MICROS_PER_SECOND, to_micros
from cabledger.functions.slots import pickup_slot
from cabledger.functions.values import has_plausible_duration

REJECT_FLAG = "to_drop"


def has_any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def select_required_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's required columns and ``month``."""
    return df.select(*feed.required, "month")


def flag_nulls(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Add the non-nullable reject flag, which is true if any required column is null."""
    return df.withColumn(REJECT_FLAG, has_any_null(required_cols))


def drop_flagged(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {REJECT_FLAG}")


def filter_complete_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows with no nulls in required columns, keeping all columns."""
    return df.filter(~has_any_null(feed.required))


def incomplete_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected rows, listing their null required columns in ``missing_columns``."""
    null_name_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in feed.required
    )
    rejected_df = df.filter(has_any_null(feed.required))
    return rejected_df.withColumn(
        "missing_columns", expr(f"concat_ws(',', {null_name_exprs})")
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """Return complete trips with columns pruned and the pickup slot added as ``pickup_time``."""
    slot = pickup_slot("pickup_datetime").alias("pickup_time")
    return filter_complete_rows(trips, TRIPS).select(*TRIPS.required, slot, "month")


def clean_fares(fares: DataFrame) -> DataFrame:
    """Return complete fares with columns pruned. The output keeps the reject flag, always false."""
    valid_df = drop_flagged(flag_nulls(fares, FARES.required))
    return valid_df.select(*FARES.required, REJECT_FLAG, "month")


def timed_trips(trips: DataFrame) -> DataFrame:
    """Return complete trips of plausible duration, with ``start`` and ``end`` in microseconds.

    ``end`` is derived from the metered duration, since drop-off times are optional and often wrong.
    """
    return (
        filter_complete_rows(trips, TRIPS)
        .filter(has_plausible_duration())
        .withColumn("start", to_micros("pickup_datetime"))
        .withColumn(
            "end", expr(f"start + bigint(trip_time_in_secs) * {MICROS_PER_SECOND}")
        )
    )
