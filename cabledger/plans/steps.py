"""The individual steps of the monthly job, run on the tables in a data directory.

Use these to inspect each step's intermediate output when debugging a published figure.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, minute

from cabledger.feeds import CLEAN_FARE_SCHEMA, FARES, FEEDS, TRIP_KEY, TRIPS, Feed
from cabledger.functions import clock, alias_columns, slots
from cabledger.functions.values import percentage
from cabledger.operators import audit, cleaning, merge
from cabledger.operators.stacking import union_tables, add_feed_name
from cabledger.plans import publish
from cabledger.plans.layout import OutputPaths
from cabledger.sources import manifest
from cabledger.sources.audit_log import read_audit, write_audit
from cabledger.sources.landing import parse_file_month
from cabledger.sources.monthly import list_months, read_months, write_months
from cabledger.sources.tables import (
    load_trips_and_fares,
    load_fares,
    load_feed,
    load_feeds,
    load_lines,
    load_listing,
    load_trips,
)

PICKUP = "pickup_datetime"

FIRST_QUARTER = (1, 2, 3)


def _load_flagged_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    pruned = cleaning.select_required_columns(load_feed(spark, data_dir, feed), feed)
    return cleaning.flag_nulls(pruned, feed.required)


def _aggregate_per_file(
    spark: SparkSession, data_dir: str, *aggregations: Column
) -> DataFrame:
    return (
        audit.union_flagged_feeds(load_feeds(spark, data_dir))
        .groupBy("file", "month")
        .agg(*aggregations)
    )


def _select_pickup_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return load_trips(spark, data_dir).select(PICKUP, *alias_columns(columns))


def month_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landed file's lines and parse the month from its name (null if unrecognised)."""

    def summarize_files(feed: Feed) -> DataFrame:
        lines = add_feed_name(load_lines(spark, data_dir, feed), feed)
        line_counts = lines.groupBy("file", "file_name").agg(count("*").alias("lines"))
        return line_counts.withColumn("month", parse_file_month("file_name", feed))

    return union_tables(map(summarize_files, FEEDS))


def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months that a run would process for each landing directory."""
    feed_files = manifest.build_feed_manifest(load_listing(spark, data_dir))
    return manifest.get_month_range(feed_files).select("base", "month")


def prune_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight trip columns that the job requires."""
    return cleaning.select_required_columns(load_trips(spark, data_dir), TRIPS)


def prune_fare_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the join key and the three required amount columns from the fares."""
    return cleaning.select_required_columns(load_fares(spark, data_dir), FARES)


def flag_trip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips that have a null in a required column."""
    return _load_flagged_feed(spark, data_dir, TRIPS)


def flag_fare_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fares that have a null in a required column."""
    return _load_flagged_feed(spark, data_dir, FARES)


def filter_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the flagged trips."""
    return cleaning.drop_flagged(_load_flagged_feed(spark, data_dir, TRIPS))


def tag_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each row of both feeds with the audit row that it belongs to."""
    tagged = audit.tag_provenance(
        audit.union_flagged_feeds(load_feeds(spark, data_dir))
    )
    return tagged.select("file", "file_number", *TRIP_KEY, cleaning.REJECT_FLAG)


def count_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a non-null medallion in each file."""
    return _aggregate_per_file(spark, data_dir, audit.total_rows())


def count_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged rows with a non-null medallion in each file."""
    return _aggregate_per_file(spark, data_dir, audit.rows_removed())


def guarded_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's audited rejection rate with its true rate, including null medallions."""
    return _aggregate_per_file(
        spark,
        data_dir,
        percentage(audit.rows_removed(), audit.total_rows()).alias("removed_pct"),
        percentage(audit.rows_removed("month"), audit.total_rows("month")).alias(
            "true_pct"
        ),
    )


def union_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the audit rows of both feeds."""
    return audit.audit_feeds(load_feeds(spark, data_dir))


def minute_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the minute from each pickup timestamp."""
    return _select_pickup_columns(spark, data_dir, pickup_minute=minute(PICKUP))


def truncate_to_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each pickup timestamp to the hour."""
    return _select_pickup_columns(spark, data_dir, hour_start=clock.hour_floor(PICKUP))


def minute_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset in minutes from the start of each pickup's hour to its time slot."""
    return _select_pickup_columns(
        spark, data_dir, offset_minutes=slots.band_offset(minute(PICKUP))
    )


def add_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the slot offset to each pickup's hour to get the slot's start timestamp."""
    return _select_pickup_columns(spark, data_dir, slot_start=slots.slot_start(PICKUP))


def format_clock_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pickup's actual time of day as ``HH:mm``."""
    return _select_pickup_columns(
        spark, data_dir, clock_label=clock.format_time_of_day(PICKUP)
    )


def pickup_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pickup with its time slot."""
    return _select_pickup_columns(
        spark, data_dir, pickup_time=slots.pickup_slot(PICKUP)
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that enter the merge: complete rows, required columns and time slot."""
    return cleaning.clean_trips(load_trips(spark, data_dir))


def join_trip_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the complete trips and fares, keeping all columns from both sides."""
    trips, fares = load_trips_and_fares(spark, data_dir)
    return merge.join_fares(
        cleaning.filter_complete_rows(trips, TRIPS),
        cleaning.filter_complete_rows(fares, FARES),
    )


def project_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides in the merged table's schema, without publishing them."""
    return merge.merge_rides(*load_trips_and_fares(spark, data_dir))


def sink_month_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean fares partitioned by month, then overwrite the latest partition."""
    path = OutputPaths.at(spark, output_dir).clean(FARES)
    fares = load_fares(spark, data_dir)
    months = list_months(fares)
    for batch in (months, months[-1:]):
        write_months(cleaning.clean_fares(fares), path, batch)
    return read_months(spark, path, CLEAN_FARE_SCHEMA)


def scan_month_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[int] = FIRST_QUARTER,
) -> DataFrame:
    """Write all clean fares by month, then read ``months`` without listing other partitions."""
    path = OutputPaths.at(spark, output_dir).clean(FARES)
    fares = load_fares(spark, data_dir)
    write_months(cleaning.clean_fares(fares), path, list_months(fares))
    return read_months(spark, path, CLEAN_FARE_SCHEMA, months)


def sink_audit_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the audit rows to the audit log, one feed at a time."""
    path = OutputPaths.at(spark, output_dir).audit
    for feed, df in load_feeds(spark, data_dir).items():
        write_audit(audit.null_audit({feed: df}), path)
    return read_audit(spark, path)


def sink_audit_reset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the trips' audit rows, then reset the log and write those of both feeds."""
    path = OutputPaths.at(spark, output_dir).audit
    feeds = load_feeds(spark, data_dir)
    write_audit(audit.null_audit({TRIPS: feeds[TRIPS]}), path)
    write_audit(audit.null_audit(feeds), path, reset=True)
    return read_audit(spark, path)


def merge_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the earlier months in one batch, then publish the latest month incrementally."""
    output = OutputPaths.at(spark, output_dir)
    trips, fares = load_trips_and_fares(spark, data_dir)
    months = list_months(trips, fares)
    for batch in (months[:-1], months[-1:]):
        publish.publish_months(trips, fares, output, batch)
    return publish.read_rides(spark, output)
