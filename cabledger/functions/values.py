"""Predicates and helpers for numeric feed columns. Spark treats NaN as greater than any number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, floor, lit, log2, try_divide

from cabledger.functions import ColumnOrName, as_column

MAX_TRIP_SECS = 6 * 60 * 60
MAX_MODELLED_MILES = 100


def is_finite(*col_names: str) -> Column:
    """Check that none of the columns is NaN or infinite."""
    return expr(
        " AND ".join(f"abs({col_name}) < double('inf')" for col_name in col_names)
    )


def is_positive_up_to(col_name: str, upper_bound: float) -> Column:
    """Check that the column is in the range ``(0, upper_bound]``. NaN fails the check."""
    return expr(f"{col_name} > 0 AND {col_name} <= {upper_bound}")


def has_plausible_duration() -> Column:
    """Check that the metered trip duration is between one second and six hours."""
    return is_positive_up_to("trip_time_in_secs", MAX_TRIP_SECS)


def is_plausible_trip() -> Column:
    """Check that the trip's duration and distance are within the bounds for model training."""
    return has_plausible_duration() & is_positive_up_to(
        "trip_distance", MAX_MODELLED_MILES
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0.0 if ``total`` is 0 or either is null."""
    return coalesce(try_divide(part, total) * 100.0, lit(0.0))


def log_bucket(value: ColumnOrName, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket index of a finite value, or null if it is zero or negative."""
    return floor(log2(as_column(value)) * buckets_per_doubling)
