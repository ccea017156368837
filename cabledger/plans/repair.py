"""Repair incomplete rows by imputing missing values that can be derived from other data.

Only nulls are filled, and only from the original delivered values, so no repair depends on
another and rides built from complete rows are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when

from cabledger.feeds import FARES, TRIPS, Feed
from cabledger.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from cabledger.functions.values import MAX_TRIP_SECS, has_plausible_duration, is_finite
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.operators.merge import join_fares
from cabledger.operators.stacking import add_feed_name
from cabledger.plans.layout import OutputPaths
from cabledger.sources.monthly import list_months, read_months, write_months
from cabledger.workspace import (
    broadcast_if_small,
    scratch_folder,
    store,
    store_and_count,
)

AMOUNT_COMPONENTS = (
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
)
REPAIRED_SCHEMA = (
    f"{TRIPS.schema_of(TRIPS.required)}, {FARES.schema_of(FARES.measures)}, "
    "repaired boolean, month int"
)
REPAIR_LOG_SCHEMA = "file string, rows_repaired bigint, rows_removed bigint, month int"


def find_single_vendor_medallions(trips: DataFrame) -> DataFrame:
    """Return each ``medallion`` whose trips have exactly one vendor, with that ``sole_vendor``."""
    by_medallion = trips.filter("medallion IS NOT NULL").groupBy("medallion")
    vendors = by_medallion.agg(
        F.min("vendor_id").alias("sole_vendor"), F.max("vendor_id").alias("last")
    )
    return vendors.filter("sole_vendor = last").drop("last")


def impute_vendors(df: DataFrame, vendors: DataFrame) -> DataFrame:
    """Fill null vendors by medallion, joining only those rows to avoid shuffling the rest."""
    imputed = df.filter("vendor_id IS NULL").join(vendors, "medallion", "left")
    imputed = imputed.withColumn("vendor_id", col("sole_vendor")).drop("sole_vendor")
    return df.filter("vendor_id IS NOT NULL").unionByName(imputed)


def impute_times(trips: DataFrame) -> DataFrame:
    """Derive a missing duration or pickup time from the other two, if the duration is plausible."""
    dropoff_micros = to_micros("dropoff_datetime")
    elapsed_secs = call_function(
        "div", dropoff_micros - to_micros("pickup_datetime"), lit(MICROS_PER_SECOND)
    )
    derived_duration = when(elapsed_secs.between(1, MAX_TRIP_SECS), elapsed_secs).cast(
        "int"
    )
    metered_secs = when(has_plausible_duration(), col("trip_time_in_secs")).cast("long")
    derived_pickup = from_micros(dropoff_micros - metered_secs * MICROS_PER_SECOND)
    return trips.withColumns(
        {
            "trip_time_in_secs": coalesce("trip_time_in_secs", derived_duration),
            "pickup_datetime": coalesce("pickup_datetime", derived_pickup),
        }
    )


def impute_amounts(fares: DataFrame) -> DataFrame:
    """Impute a fare's single missing amount, rounded to cents, so that the total reconciles."""
    imputed_columns = {}
    for name in FARES.measures:
        other_columns = [
            column for column in (*AMOUNT_COMPONENTS, "total_amount") if column != name
        ]
        sum_sql = " + ".join(
            f"double({column})"
            for column in other_columns
            if column in AMOUNT_COMPONENTS
        )
        value = expr(
            sum_sql if name == "total_amount" else f"double(total_amount) - ({sum_sql})"
        )
        imputed_columns[name] = coalesce(
            name, when(is_finite(*other_columns), F.round(value, 2)).cast("float")
        )
    return fares.withColumns(imputed_columns)


def _is_incomplete(feed: Feed) -> str:
    return " OR ".join(f"{name} IS NULL" for name in feed.required)


def _apply_repairs(df: DataFrame, feed: Feed, vendors: DataFrame) -> DataFrame:
    """Return the repaired required columns, with ``flawed`` marking originally incomplete rows."""
    flagged = df.withColumn("flawed", expr(_is_incomplete(feed)))
    imputed = impute_times(flagged) if feed == TRIPS else impute_amounts(flagged)
    return impute_vendors(imputed, vendors).select(*feed.required, "flawed", "month")


def _build_repair_log_entries(repaired_df: DataFrame, feed: Feed) -> DataFrame:
    totals = repaired_df.groupBy("month").agg(
        expr(f"count_if(flawed AND NOT ({_is_incomplete(feed)})) AS rows_repaired"),
        expr(f"count_if({_is_incomplete(feed)}) AS rows_removed"),
    )
    return add_feed_name(totals, feed)


def publish_repaired(
    trips: DataFrame, fares: DataFrame, paths: OutputPaths
) -> DataFrame:
    """Repair both feeds, overwrite their months in the repaired rides table, and return it.

    A ride is ``repaired`` if its trip or its fare was incomplete as delivered. The repair log
    records, for each feed and month, how many rows were repaired and how many are still removed.
    """
    spark = trips.sparkSession
    columns = (*TRIPS.required, *FARES.measures, "month")
    with scratch_folder(spark, "repair") as scratch_dir:
        vendors = broadcast_if_small(
            *store_and_count(
                find_single_vendor_medallions(trips), f"{scratch_dir}/vendors"
            )
        )
        trips, fares = _apply_repairs(trips, TRIPS, vendors), _apply_repairs(
            fares, FARES, vendors
        )
        repair_log = store(
            _build_repair_log_entries(trips, TRIPS).union(
                _build_repair_log_entries(fares, FARES)
            ),
            f"{scratch_dir}/log",
        )
        months = list_months(repair_log)
        rides = join_fares(
            filter_complete_rows(trips, TRIPS),
            filter_complete_rows(fares, FARES).withColumnRenamed(
                "flawed", "fare_flawed"
            ),
        ).selectExpr(*columns, "flawed OR fare_flawed AS repaired")
        write_months(rides, paths.repaired, months)
        write_months(repair_log, paths.repair_log, months)
    return read_months(spark, paths.repaired, REPAIRED_SCHEMA).select(
        *columns, "repaired"
    )


def read_repair_log(spark: SparkSession, paths: OutputPaths) -> DataFrame:
    return read_months(spark, paths.repair_log, REPAIR_LOG_SCHEMA)
