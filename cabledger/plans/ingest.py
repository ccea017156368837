"""Convert CSV deliveries to typed Parquet so that they are parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import FEEDS, Feed
from cabledger.operators.cleaning import select_required_columns
from cabledger.sources.csv_feed import read_feed
from cabledger.sources.landing import find_deliveries
from cabledger.sources.monthly import read_months, write_months
from cabledger.sources.tables import table_path


def ingest_feed(spark: SparkSession, feed_dir: str, feed: Feed, path: str) -> DataFrame:
    """Stage the required columns of every delivery in ``feed_dir``, and return the staged table.

    No rows are filtered out. Only the partitions of the delivered months are overwritten.
    """
    deliveries = find_deliveries(spark, feed_dir, feed)
    write_months(
        select_required_columns(read_feed(spark, deliveries, feed), feed),
        path,
        deliveries.keys(),
    )
    return read_months(spark, path, f"{feed.schema_of(feed.required)}, month int")


def import_tables(spark: SparkSession, input_dir: str, data_dir: str) -> None:
    """Convert both feeds, with all their columns, to the tables that the reports read."""
    for feed in FEEDS:
        deliveries = find_deliveries(spark, f"{input_dir}/{feed.name}", feed)
        df = read_feed(spark, deliveries, feed).withColumnRenamed(
            "month", "file_number"
        )
        write_months(
            df, table_path(data_dir, feed.name), deliveries.keys(), "file_number"
        )
