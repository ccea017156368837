"""Entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import FEEDS
from cabledger.operators import merge
from cabledger.operators.stacking import union_tables
from cabledger.plans.layout import OutputPaths
from cabledger.quality import csv_checks, drift, matching, nulls, plausibility
from cabledger.sources.tables import (
    load_trips_and_fares,
    load_fares,
    load_feed,
    load_feeds,
    load_lines,
    load_resent_feeds,
    load_trips,
)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find header names that differ from the fixed schema, which is applied by position."""
    return union_tables(
        csv_checks.detect_header_drift(load_lines(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def csv_line_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the CSV lines that are malformed rather than incomplete, with their raw text."""
    path = OutputPaths.at(spark, output_dir).damaged_lines
    malformed = union_tables(
        csv_checks.damaged_lines(load_lines(spark, data_dir, feed), feed)
        for feed in FEEDS
    )
    malformed.write.mode("overwrite").parquet(path)
    return spark.read.schema(malformed.schema).parquet(path).drop("line_text")


def quarantine_incomplete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that cleaning rejects, and list each row's missing columns."""
    output = OutputPaths.at(spark, output_dir)
    quarantined = {
        feed: nulls.quarantine(
            load_feed(spark, data_dir, feed), feed, output.quarantine(feed)
        )
        for feed in FEEDS
    }
    return union_tables(
        nulls.describe_rejected_rows(df, feed) for feed, df in quarantined.items()
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls by column to show which columns cause each file's rejected rows."""
    return union_tables(
        nulls.profile_nulls(load_feed(spark, data_dir, feed), feed) for feed in FEEDS
    )


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag original and resent files with a high rejection rate or an anomalous row count."""
    return drift.classify_deliveries(
        load_feeds(spark, data_dir), load_resent_feeds(spark, data_dir)
    )


def measure_drift_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly distribution drift of each vendor's durations, distances and amounts."""
    return union_tables(
        drift.compute_distribution_drift(load_feed(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def merge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw row counts with the merged table."""
    return matching.reconcile_feeds(*load_trips_and_fares(spark, data_dir))


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the complete trips and fares that the merge drops, with the likely reason."""
    return matching.unmatched_rows(*load_trips_and_fares(spark, data_dir))


def repeated_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate join keys that inflate row counts and revenue in the merged table."""
    return matching.find_duplicate_keys(*load_trips_and_fares(spark, data_dir))


def merge_one_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds, deduplicating to one ride per join key."""
    return merge.merge_one_row_per_key(*load_trips_and_fares(spark, data_dir))


def recover_unmatched_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match fares that missed the join due to case, padding, clock skew or file month."""
    return matching.fuzzy_match_fares(*load_trips_and_fares(spark, data_dir))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each monthly file's rows that belong to other calendar months."""
    return union_tables(
        plausibility.count_late_rows(load_feed(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fares whose total isn't the sum of their components."""
    return plausibility.find_total_mismatches(load_fares(spark, data_dir))


def implausible_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible coordinates, durations, distances and speeds per month and vendor."""
    return plausibility.count_implausible_trips(load_trips(spark, data_dir))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips that start before an earlier trip by the same medallion has ended."""
    return plausibility.find_overlapping_pickups(load_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rides whose fare is an outlier for their distance."""
    return plausibility.fare_outliers(*load_trips_and_fares(spark, data_dir))
