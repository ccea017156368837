"""Streaming jobs that clean trips and deduplicate fares."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cabledger.feeds import CLEAN_TRIP_SCHEMA, FARES, TRIPS
from cabledger.operators.cleaning import clean_trips, filter_complete_rows
from cabledger.plans.layout import OutputPaths
from cabledger.sources.csv_feed import read_files
from cabledger.streaming.runner import start
from cabledger.streaming.tables import BATCH_COLUMN, AppendTable
from cabledger.workspace import stored_briefly

_FARE_DEDUP_COLUMNS = (
    "pickup_datetime",
    "medallion",
    "hack_license",
    "vendor_id",
    *FARES.measures,
)


def _clean_trips_table(output_dir: str) -> AppendTable:
    return AppendTable(OutputPaths(output_dir).clean(TRIPS), CLEAN_TRIP_SCHEMA)


def append_clean_trips(output_dir: str, trips: DataFrame, batch_id: int) -> None:
    _clean_trips_table(output_dir).append(clean_trips(trips), batch_id)


def start_clean_trips(
    trips: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append complete trips, with their time slots, to a table partitioned by month."""
    writer = trips.writeStream.foreachBatch(partial(append_clean_trips, output_dir))
    return start(writer, output_dir, interval)


def start_clean_trip_files(
    files: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Like ``start_clean_trips``, but for paths from ``watch_files``. Rows stay in the JVM."""

    def read_and_append(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            append_clean_trips(
                output_dir, read_files(batch_df.sparkSession, paths, TRIPS), batch_id
            )

    return start(files.writeStream.foreachBatch(read_and_append), output_dir, interval)


def read_clean_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    return _clean_trips_table(output_dir).read(spark).drop(BATCH_COLUMN)


def _distinct_fares_table(output_dir: str) -> AppendTable:
    schema = f"{FARES.schema_of(FARES.required)}, pickup_month int"
    return AppendTable(f"{output_dir}/distinct_fares", schema, "pickup_month")


def append_new_fares(output_dir: str, fares: DataFrame, batch_id: int) -> None:
    """Append the batch's distinct complete fares that no earlier batch has written."""
    table = _distinct_fares_table(output_dir)
    pickup_month = expr(
        "100 * year(pickup_datetime) + month(pickup_datetime) AS pickup_month"
    )
    distinct_df = (
        filter_complete_rows(fares, FARES)
        .select(*_FARE_DEDUP_COLUMNS, pickup_month)
        .distinct()
    )
    with stored_briefly(distinct_df) as batch_df:
        months = [
            row.pickup_month
            for row in batch_df.select("pickup_month").distinct().collect()
        ]
        existing_df = table.read(fares.sparkSession, months).filter(
            f"{BATCH_COLUMN} < {batch_id}"
        )
        # An anti join alone can't broadcast its left side, and would shuffle all stored fares.
        duplicates_df = existing_df.join(batch_df, batch_df.columns, "left_semi")
        table.append(
            batch_df.join(duplicates_df, batch_df.columns, "left_anti"), batch_id
        )


def start_distinct_fares(
    fares: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate complete fares across all files and batches, writing each fare once.

    Fares are duplicates if their required columns match. The output table serves as the
    deduplication state. Duplicates share a pickup time, so each batch is checked only against the
    partitions for its own pickup months.
    """
    writer = fares.writeStream.foreachBatch(partial(append_new_fares, output_dir))
    return start(writer, output_dir, interval)


def read_distinct_fares(spark: SparkSession, output_dir: str) -> DataFrame:
    return _distinct_fares_table(output_dir).read(spark).select(*FARES.required)
