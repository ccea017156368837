"""Schemas and keys for the trip and fare feeds and the tables derived from them.

Throughout the library, feed DataFrames have an additional ``month`` column holding the source
file's number. It has no year component and is never derived from a timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

TRIP_KEY = ("medallion", "hack_license", "vendor_id", "pickup_datetime")

# Join key for trips and fares. Records only match within the same source file month.
RIDE_KEY = ("month", *TRIP_KEY)

# RIDE_KEY reordered for joins and aggregations. Spark sorts fastest when the leading column has
# high cardinality.
SHUFFLE_KEY = ("pickup_datetime", "month", "medallion", "hack_license", "vendor_id")


@dataclass(frozen=True)
class Feed:
    """Schema definition for a monthly input feed.

    ``fields`` lists the column names and types in file order. A row is complete when its trip
    key columns and all of its ``measures`` are non-null; other columns are optional.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    measures: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fields)

    @property
    def required(self) -> tuple[str, ...]:
        return (*TRIP_KEY, *self.measures)

    @property
    def schema(self) -> str:
        return self.schema_of(self.columns)

    def schema_of(self, columns: Iterable[str]) -> str:
        """Return the DDL schema string for the given columns."""
        column_types = dict(self.fields)
        return ", ".join(f"{name} {column_types[name]}" for name in columns)


# Schemas of the vendor CSV files.
TRIPS = Feed(
    name="trip_data",
    fields=(
        ("medallion", "string"),
        ("hack_license", "string"),
        ("vendor_id", "string"),
        ("rate_code", "int"),
        ("store_and_fwd_flag", "string"),
        ("pickup_datetime", "timestamp_ntz"),
        ("dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "int"),
        ("trip_time_in_secs", "int"),
        ("trip_distance", "float"),
        ("pickup_longitude", "decimal(9,6)"),
        ("pickup_latitude", "decimal(9,6)"),
        ("dropoff_longitude", "decimal(9,6)"),
        ("dropoff_latitude", "decimal(9,6)"),
    ),
    measures=(
        "trip_time_in_secs",
        "trip_distance",
        "pickup_longitude",
        "pickup_latitude",
    ),
)

FARES = Feed(
    name="trip_fare",
    fields=(
        ("medallion", "string"),
        ("hack_license", "string"),
        ("vendor_id", "string"),
        ("pickup_datetime", "timestamp_ntz"),
        ("payment_type", "string"),
        ("fare_amount", "float"),
        ("surcharge", "float"),
        ("mta_tax", "float"),
        ("tip_amount", "float"),
        ("tolls_amount", "float"),
        ("total_amount", "float"),
    ),
    measures=("fare_amount", "tip_amount", "total_amount"),
)

FEEDS = (TRIPS, FARES)

RIDE_COLUMNS = (*TRIPS.required, "pickup_time", *FARES.measures, "month")

CLEAN_TRIP_SCHEMA = f"{TRIPS.schema_of(TRIPS.required)}, pickup_time string, month int"
CLEAN_FARE_SCHEMA = f"{FARES.schema_of(FARES.required)}, to_drop boolean, month int"
RIDE_SCHEMA = (
    f"{TRIPS.schema_of(TRIPS.required)}, pickup_time string, "
    f"{FARES.schema_of(FARES.measures)}, month int"
)
AUDIT_SCHEMA = "file string, file_number string, total_rows bigint, rows_removed bigint, removed_pct double"
