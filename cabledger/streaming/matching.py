"""Streaming join of trips and fares, regardless of arrival order or lateness.

A stream-stream join without a watermark would keep every row in the state store indefinitely and
process each key in a single task. Instead, incoming rows are stored in month partitions. Each
micro-batch looks up matching rows in the months it touches and joins them with a skew-aware batch
join that distributes hot keys across tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from cabledger.feeds import FARES, RIDE_KEY, RIDE_SCHEMA, SHUFFLE_KEY, TRIP_KEY, TRIPS
from cabledger.functions.clock import from_micros, to_micros
from cabledger.operators.cleaning import filter_complete_rows, select_required_columns
from cabledger.operators.merge import project_merged
from cabledger.operators.skew import skew_join
from cabledger.operators.stacking import union_trips_and_fares
from cabledger.plans.layout import OutputPaths
from cabledger.streaming.runner import start
from cabledger.streaming.tables import (
    BATCH_COLUMN,
    DELETED_COLUMN,
    AppendTable,
    KeyedTable,
)
from cabledger.workspace import stored_briefly

_KEY_SCHEMA = TRIPS.schema_of(TRIP_KEY)


def arrivals(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Union the complete rows of both feeds into one stream so that they share micro-batches."""
    return union_trips_and_fares(
        select_required_columns(filter_complete_rows(trips, TRIPS), TRIPS),
        select_required_columns(filter_complete_rows(fares, FARES), FARES),
    )


def _rides_table(output_dir: str) -> AppendTable:
    return AppendTable(OutputPaths(output_dir).merged, RIDE_SCHEMA)


def find_stored_matches(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the stored rows that share a join key with a new row from the other feed.

    The batch's pickup time range is pushed down to the Parquet scan and a small batch is
    broadcast, so the stored months aren't shuffled even if they contain hot keys.
    """
    bounds = new_df.agg(
        to_micros(F.min("pickup_datetime")), to_micros(F.max("pickup_datetime"))
    )
    in_range = col("pickup_datetime").between(
        *(from_micros(lit(bound)) for bound in bounds.first())
    )
    lookup_keys = new_df.select(*SHUFFLE_KEY, (~col("is_trip")).alias("is_trip"))
    return stored_df.filter(in_range).join(
        lookup_keys, lookup_keys.columns, "left_semi"
    )


def _join_new_rides(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Join new trips to all their fares and stored trips to their new fares, in a single join."""

    def union_with_new_trip_flag(
        new_trip_rows: DataFrame, stored_trip_rows: DataFrame
    ) -> DataFrame:
        flagged_df = new_trip_rows.withColumn("trip_is_new", lit(True))
        return flagged_df.unionByName(
            stored_trip_rows.withColumn("trip_is_new", lit(False))
        )

    join_key = [*SHUFFLE_KEY, "trip_is_new"]
    trips = (
        union_with_new_trip_flag(new_df, stored_df)
        .filter("is_trip")
        .select(*join_key, *TRIPS.measures)
    )
    fares = (
        union_with_new_trip_flag(new_df.unionByName(stored_df), new_df)
        .filter("NOT is_trip")
        .select(*join_key, *FARES.measures)
    )
    return project_merged(skew_join(trips, fares, join_key))


def append_new_rides(output_dir: str, arrived: DataFrame, batch_id: int) -> None:
    """Append the rides whose later-arriving side, trip or fare, is in this batch."""
    schema = f"{TRIPS.schema_of(TRIPS.required)}, {FARES.schema_of(FARES.measures)}"
    received_table = AppendTable(
        f"{output_dir}/received", f"{schema}, is_trip boolean, month int"
    )
    months = received_table.append(arrived, batch_id)
    if not months:
        return
    new_df = received_table.read_batch(arrived.sparkSession, months, batch_id)
    if not batch_id:
        _rides_table(output_dir).append(
            _join_new_rides(new_df, new_df.limit(0)), batch_id
        )
        return
    stored_df = received_table.read(arrived.sparkSession, months).filter(
        f"{BATCH_COLUMN} < {batch_id}"
    )
    with stored_briefly(find_stored_matches(stored_df, new_df)) as matches_df:
        _rides_table(output_dir).append(_join_new_rides(new_df, matches_df), batch_id)


def start_live_merge(
    trips: DataFrame, fares: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each ride to the merged table as soon as both its trip and fare have arrived."""
    writer = arrivals(trips, fares).writeStream.foreachBatch(
        partial(append_new_rides, output_dir)
    )
    return start(writer, output_dir, interval)


def read_live_merge(spark: SparkSession, output_dir: str) -> DataFrame:
    return _rides_table(output_dir).read(spark).drop(BATCH_COLUMN)


def _awaiting_fare_table(output_dir: str) -> KeyedTable:
    schema = f"month int, {_KEY_SCHEMA}, trips bigint"
    return KeyedTable(f"{output_dir}/awaiting_fare", schema, RIDE_KEY)


def update_awaiting(output_dir: str, arrived: DataFrame, batch_id: int) -> None:
    """Upsert the batch's trip keys that have no fare yet, and delete those that now have one."""
    schema = f"{_KEY_SCHEMA}, trips bigint, fares bigint, month int"
    counts_table = AppendTable(f"{output_dir}/tallies", schema)
    batch_counts = arrived.groupBy(*SHUFFLE_KEY).agg(
        expr("count_if(is_trip) AS trips"), expr("count_if(NOT is_trip) AS fares")
    )
    months = counts_table.append(batch_counts, batch_id)
    if not months:
        return
    new_df = counts_table.read_batch(arrived.sparkSession, months, batch_id)
    stored_df = counts_table.read(arrived.sparkSession, months).filter(
        f"{BATCH_COLUMN} < {batch_id}"
    )
    key_totals = (
        new_df.unionByName(stored_df.join(new_df, list(SHUFFLE_KEY), "left_semi"))
        .groupBy(*SHUFFLE_KEY)
        .agg(
            F.sum("trips").alias("trips"),
            expr(f"sum(fares) > 0 AS {DELETED_COLUMN}"),
            expr(
                f"sum(fares) FILTER (WHERE {BATCH_COLUMN} < {batch_id}) = 0 AS was_listed"
            ),
        )
    )
    changes = key_totals.filter(f"was_listed OR NOT {DELETED_COLUMN}").drop(
        "was_listed"
    )
    _awaiting_fare_table(output_dir).apply(changes, batch_id)


def start_awaiting_fare(
    trips: DataFrame, fares: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of keys that have complete trips but no complete fare in the same month."""
    writer = arrivals(trips, fares).writeStream.foreachBatch(
        partial(update_awaiting, output_dir)
    )
    return start(writer, output_dir, interval)


def read_awaiting_fare(spark: SparkSession, output_dir: str) -> DataFrame:
    return _awaiting_fare_table(output_dir).read(spark)
