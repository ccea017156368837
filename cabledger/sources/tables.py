"""Loaders for the Parquet tables in a data folder, each stored as ``<data_dir>/<name>.parquet``.

================================  ==============================================================
``trip_data``, ``trip_fare``      a feed's columns, typed but not cleaned, and ``file_number``
``trip_resent``, ``fare_resent``  redeliveries of whole files, with the same schema
``trip_csv``, ``fare_csv``        raw lines: ``file_name``, ``line_no``, ``line_text``
``feed_files``                    file listing: ``file_path``, ``size_bytes``, ``modified_at``
``places``                        place lookup: ``place_id``, ``place``, ``borough``, ``border``,
                                  and the ``longitude`` and ``latitude`` of the centre
================================  ==============================================================
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabledger.feeds import FARES, FEEDS, TRIPS, Feed

RESENT_TABLES = {TRIPS: "trip_resent", FARES: "fare_resent"}
LINE_TABLES = {TRIPS: "trip_csv", FARES: "fare_csv"}

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_feed(
    spark: SparkSession, data_dir: str, feed: Feed, table: str | None = None
) -> DataFrame:
    """Load a feed's typed rows, renaming ``file_number`` to ``month``."""
    reader = spark.read.schema(f"{feed.schema}, file_number int")
    df = reader.parquet(table_path(data_dir, table or feed.name))
    return df.withColumnRenamed("file_number", "month")


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_feed(spark, data_dir, TRIPS)


def load_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_feed(spark, data_dir, FARES)


def load_trips_and_fares(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load both feeds as a ``(trips, fares)`` tuple."""
    return load_trips(spark, data_dir), load_fares(spark, data_dir)


def load_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Load the original deliveries, keyed by feed."""
    return {feed: load_feed(spark, data_dir, feed) for feed in FEEDS}


def load_resent_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Load the resent deliveries, keyed by feed."""
    return {
        feed: load_feed(spark, data_dir, feed, RESENT_TABLES[feed]) for feed in FEEDS
    }


def load_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(
        table_path(data_dir, LINE_TABLES[feed])
    )


def load_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LISTING_SCHEMA).parquet(table_path(data_dir, "feed_files"))


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "places"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    if not rows:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in struct_type
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )
