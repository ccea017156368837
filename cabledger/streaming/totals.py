"""Streaming aggregations with one state row per file, slot or cab, kept in Spark's state store.

Each micro-batch emits the aggregates it updated, which are upserted into the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from cabledger.feeds import AUDIT_SCHEMA, FARES, TRIPS
from cabledger.functions.slots import slot_start
from cabledger.functions.values import is_finite
from cabledger.operators.audit import audit_feeds
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.streaming.runner import start
from cabledger.streaming.tables import KeyedTable

_POSITION_COLUMNS = ("pickup_longitude", "pickup_latitude")


def _start_upsert_stream(
    totals_df: DataFrame, table: KeyedTable, output_dir: str, interval: str | None
) -> StreamingQuery:
    writer = totals_df.writeStream.outputMode("update").foreachBatch(table.apply)
    return start(writer, output_dir, interval)


def _audit_table(output_dir: str) -> KeyedTable:
    return KeyedTable(f"{output_dir}/audit", AUDIT_SCHEMA, ("file", "file_number"))


def start_live_audit(
    trips: DataFrame, fares: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates each file's audit row as its records arrive."""
    audit_df = audit_feeds({TRIPS: trips, FARES: fares})
    return _start_upsert_stream(
        audit_df, _audit_table(output_dir), output_dir, interval
    )


def read_live_audit(spark: SparkSession, output_dir: str) -> DataFrame:
    return _audit_table(output_dir).read(spark)


def _slot_demand_table(output_dir: str) -> KeyedTable:
    schema = "slot_start timestamp_ntz, vendor_id string, trips bigint, miles double"
    return KeyedTable(f"{output_dir}/slot_demand", schema, ("slot_start", "vendor_id"))


def start_slot_demand(
    trips: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count complete trips and sum finite miles by slot start and vendor, including late data."""
    miles = when(is_finite("trip_distance"), col("trip_distance")).otherwise(0.0)
    demand_df = (
        filter_complete_rows(trips, TRIPS)
        .groupBy(slot_start("pickup_datetime").alias("slot_start"), "vendor_id")
        .agg(count("*").alias("trips"), F.sum(miles).alias("miles"))
    )
    return _start_upsert_stream(
        demand_df, _slot_demand_table(output_dir), output_dir, interval
    )


def read_slot_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    return _slot_demand_table(output_dir).read(spark)


def _last_pickups_table(output_dir: str) -> KeyedTable:
    schema = "medallion string, trips bigint, last_pickup timestamp_ntz"
    return KeyedTable(
        f"{output_dir}/last_pickups",
        f"{schema}, {TRIPS.schema_of(_POSITION_COLUMNS)}",
        ("medallion",),
    )


def start_last_pickups(
    trips: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track each cab's count of complete trips and its latest pickup by event time.

    Late data never moves the pickup back. Ties are broken by highest longitude, then latitude.
    """
    pickup = struct(col("pickup_datetime").alias("last_pickup"), *_POSITION_COLUMNS)
    last_pickups_df = (
        filter_complete_rows(trips, TRIPS)
        .groupBy("medallion")
        .agg(count("*").alias("trips"), F.max(pickup).alias("latest"))
        .select("medallion", "trips", "latest.*")
    )
    return _start_upsert_stream(
        last_pickups_df, _last_pickups_table(output_dir), output_dir, interval
    )


def read_last_pickups(spark: SparkSession, output_dir: str) -> DataFrame:
    return _last_pickups_table(output_dir).read(spark)
