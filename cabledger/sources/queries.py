"""Landing folder validation queries that run on the file listing in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabledger.sources.manifest import check_month_range, build_feed_manifest
from cabledger.sources.tables import load_listing


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid feed files, with the feed and month parsed from each file name."""
    return build_feed_manifest(load_listing(spark, data_dir))


def month_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landing folder has exactly one trip file and one fare file per month."""
    return check_month_range(build_feed_manifest(load_listing(spark, data_dir)))
