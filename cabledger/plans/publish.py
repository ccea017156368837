"""Publish the clean and merged tables. Every step is idempotent."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, month, year

from cabledger.feeds import (
    CLEAN_FARE_SCHEMA,
    CLEAN_TRIP_SCHEMA,
    FARES,
    RIDE_SCHEMA,
    TRIPS,
    Feed,
)
from cabledger.operators.audit import null_audit
from cabledger.operators.cleaning import clean_fares, clean_trips
from cabledger.operators.merge import merge_rides
from cabledger.plans.layout import OutputPaths
from cabledger.plans.pacing import MAX_ROWS_PER_BATCH, batch_months
from cabledger.sources.audit_log import (
    append_entries,
    read_audit,
    delete_entries_for_files,
)
from cabledger.sources.monthly import (
    filter_by_months,
    read_months,
    count_rows_per_month,
    write_months,
)

_CLEANERS_BY_FEED = {
    TRIPS: (clean_trips, CLEAN_TRIP_SCHEMA),
    FARES: (clean_fares, CLEAN_FARE_SCHEMA),
}


class LossError(Exception):
    """Raised when cleaning would remove more of a file's rows than the threshold allows."""


def audit_files(
    feeds: Mapping[Feed, DataFrame],
    months: Collection[int] = (),
    max_removed_pct: float | None = None,
) -> list[Row]:
    """Compute the audit log entries, one per feed and month, before anything is published.

    Raises ``LossError``, naming the files, if any would lose more than ``max_removed_pct``.
    """
    entries = null_audit(feeds, months).collect()
    entries.sort(key=lambda entry: (int(entry.file_number), entry.file))
    violations = [
        f"{entry.file} file {entry.file_number} would lose {entry.removed_pct:.1f} % of its rows"
        for entry in entries
        if max_removed_pct is not None and entry.removed_pct > max_removed_pct
    ]
    if violations:
        raise LossError("\n".join(violations))
    return entries


def publish_clean_feed(df: DataFrame, feed: Feed, paths: OutputPaths) -> DataFrame:
    """Write a feed's complete rows by month, log the removed row counts, and return the table."""
    spark = df.sparkSession
    clean_fn, schema = _CLEANERS_BY_FEED[feed]
    entries = audit_files({feed: df})
    delete_entries_for_files(spark, entries, paths.audit)
    write_months(
        clean_fn(df), paths.clean(feed), [int(entry.file_number) for entry in entries]
    )
    append_entries(spark, entries, paths.audit)
    return read_months(spark, paths.clean(feed), schema)


def publish_months(
    trips: DataFrame, fares: DataFrame, paths: OutputPaths, months: Collection[int]
) -> None:
    """Overwrite the ``months`` partitions of the merged table, in one join and one write."""
    rides = merge_rides(
        filter_by_months(trips, months), filter_by_months(fares, months)
    )
    write_months(rides, paths.merged, months)


def publish_rides(
    trips: DataFrame,
    fares: DataFrame,
    paths: OutputPaths,
    rows_per_step: int = MAX_ROWS_PER_BATCH,
) -> None:
    """Overwrite every month of the merged table present in either feed, in size-limited batches."""
    for batch in batch_months(count_rows_per_month(trips, fares), rows_per_step):
        publish_months(trips, fares, paths, batch)


def publish_audited(
    feeds: Mapping[Feed, DataFrame],
    paths: OutputPaths,
    max_removed_pct: float | None = None,
) -> list[int]:
    """Publish like ``publish_rides``, replace the months' audit entries, and return the months.

    Nothing is written if a file would lose more than ``max_removed_pct``. An interrupted run leaves
    the months missing from the audit log, never with stale entries from their old files.
    """
    spark = feeds[TRIPS].sparkSession
    entries = audit_files(feeds, max_removed_pct=max_removed_pct)
    delete_entries_for_files(spark, entries, paths.audit)
    rows_by_month = Counter()
    for entry in entries:
        rows_by_month[int(entry.file_number)] += entry.total_rows
    for batch in batch_months(rows_by_month, MAX_ROWS_PER_BATCH):
        publish_months(feeds[TRIPS], feeds[FARES], paths, batch)
    append_entries(spark, entries, paths.audit)
    return sorted(rows_by_month)


def read_rides(
    spark: SparkSession, paths: OutputPaths, months: Collection[int] | None = None
) -> DataFrame:
    """Read the published merged table, optionally restricted to ``months``."""
    return read_months(spark, paths.merged, RIDE_SCHEMA, months)


def get_month_status(spark: SparkSession, paths: OutputPaths) -> DataFrame:
    """Count the audit rows, retained trips and fares, and published rides per audited month."""
    rows_kept_sql = "sum(total_rows - rows_removed) FILTER (WHERE file = '{}')"
    audit_counts = (
        read_audit(spark, paths.audit)
        .groupBy(col("file_number").cast("int").alias("month"))
        .agg(
            count("*").alias("audit_rows"),
            expr(rows_kept_sql.format(TRIPS.name)).alias("trips_kept"),
            expr(rows_kept_sql.format(FARES.name)).alias("fares_kept"),
        )
    )
    published_counts = (
        read_rides(spark, paths).groupBy("month").agg(count("*").alias("merged_rows"))
    )
    return audit_counts.join(published_counts, "month", "left").fillna(
        0, ["merged_rows"]
    )


def repartition_by_pickup_month(rides: DataFrame, paths: OutputPaths) -> DataFrame:
    """Rewrite all rides partitioned by pickup year and month, and return the new table.

    File numbers carry no year, and files contain late-arriving rows. Each ride's source file
    number is preserved as ``file_number``.
    """
    partition_columns = ("pickup_year", "pickup_month")
    repartitioned = rides.withColumnRenamed("month", "file_number").withColumns(
        {
            "pickup_year": year("pickup_datetime"),
            "pickup_month": month("pickup_datetime"),
        }
    )
    # Rebalancing compacts the scattered late rows and splits large months into evenly sized files.
    writer = repartitioned.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        paths.merged_by_pickup
    )
    return rides.sparkSession.read.schema(repartitioned.schema).parquet(
        paths.merged_by_pickup
    )


def summarise_repartitioning(repartitioned: DataFrame) -> DataFrame:
    """Summarise each calendar month: rides, rides from other months' files, and pickup range."""
    return repartitioned.groupBy("pickup_year", "pickup_month").agg(
        count("*").alias("rides"),
        expr("count_if(file_number <> pickup_month)").alias("moved_rides"),
        count_distinct("file_number").alias("source_files"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
