"""File manifests and completeness checks for multiple landing folders, built from a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    regexp_extract,
    regexp_replace,
    when,
)

from cabledger.feeds import FARES, TRIPS
from cabledger.operators.copies import replicate_rows
from cabledger.sources.landing import MONTH_SUFFIX_PATTERN
from cabledger.workspace import truncate_lineage

# The folder under a site's base path that contains one subfolder per feed.
LANDING_FOLDER = "original_dataset"

_FEED_FILE_PATTERN = rf"(?s)\A(.+)/{LANDING_FOLDER}/({TRIPS.name}|{FARES.name})/\2{MONTH_SUFFIX_PATTERN}\z"


def collapse_part_files(listing: DataFrame) -> DataFrame:
    """Aggregate the part files of each multi-part delivery into a single listing row."""
    delivery_path = regexp_replace(
        "file_path", rf"({MONTH_SUFFIX_PATTERN})/[^/]+\z", "$1"
    )
    return listing.groupBy(delivery_path.alias("file_path")).agg(
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )


def build_feed_manifest(listing: DataFrame) -> DataFrame:
    """Return the valid feed files in a listing, with the base path, feed and month of each.

    A valid file is non-empty and named exactly ``BASE/original_dataset/FEED/FEED_N.csv``.
    """
    path = col("file_path")
    return listing.filter(
        (col("size_bytes") > 0) & path.rlike(_FEED_FILE_PATTERN)
    ).select(
        path,
        regexp_extract(path, _FEED_FILE_PATTERN, 1).alias("base"),
        regexp_extract(path, _FEED_FILE_PATTERN, 2).alias("feed"),
        regexp_extract(path, _FEED_FILE_PATTERN, 3).try_cast("int").alias("month"),
        "size_bytes",
    )


def _count_files_per_month(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("base", "month").agg(
        count_if(col("feed") == TRIPS.name).alias("trip_files"),
        count_if(col("feed") == FARES.name).alias("fare_files"),
    )


def get_month_range(manifest: DataFrame) -> DataFrame:
    """Return one row per base path and month, from its lowest to its highest trip file month.

    ``base_ready`` is true if every month in the range has exactly one file per feed.
    """
    trip_months_df = _count_files_per_month(manifest).filter("trip_files > 0")
    ranges_df = trip_months_df.groupBy("base").agg(
        F.min("month").alias("first_month"),
        expr("bigint(max(month) - min(month) + 1)").alias("months"),
        expr("count_if(trip_files = 1 AND fare_files = 1)").alias("good_months"),
    )
    readiness_df = ranges_df.withColumn("base_ready", expr("good_months = months"))
    return replicate_rows(
        truncate_lineage(readiness_df), "months", number="offset"
    ).selectExpr("base", "int(first_month + offset) AS month", "base_ready")


def check_month_range(manifest: DataFrame) -> DataFrame:
    """Classify each month in each base path's range as ``ok``, ``missing`` or ``ambiguous``."""
    file_counts_df = (
        get_month_range(manifest)
        .join(_count_files_per_month(manifest), ["base", "month"], "left")
        .fillna(0, ["trip_files", "fare_files"])
    )
    status = (
        when(expr("least(trip_files, fare_files) = 0"), "missing")
        .when(expr("greatest(trip_files, fare_files) > 1"), "ambiguous")
        .otherwise("ok")
    )
    return file_counts_df.select(
        "base",
        "month",
        "trip_files",
        "fare_files",
        status.alias("status"),
        "base_ready",
    )
