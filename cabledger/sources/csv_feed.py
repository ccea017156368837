"""Batch and streaming readers that parse a feed's CSV deliveries into typed rows.

The first line of a file is always treated as the header, even if it is blank. Fields map to the
feed's columns by position. An empty, missing or unparseable field becomes null without affecting
other fields, extra fields are ignored, and blank lines are skipped. Files are split by size, so a
large month is read by many tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    from_csv,
    inline,
    regexp_extract,
)
from pyspark.sql.streaming import DataStreamReader

from cabledger.feeds import Feed
from cabledger.sources.files import read_leading_bytes
from cabledger.sources.landing import MONTH_SUFFIX_PATTERN, Deliveries
from cabledger.sources.tables import create_local_df

# In quoted fields, a quote is escaped by doubling it and a backslash is a literal character.
CSV_PARSE_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
NON_BLANK_PATTERN = r"[^\x00-\x20]"

_BLANK_FIRST_LINE_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?[\x00-\x20]*?[\r\n]")


def _month(feed: Feed, path_column: str = "_metadata.file_path") -> Column:
    pattern = rf"/{feed.name}{MONTH_SUFFIX_PATTERN}(?:/[^/]+)?\z"
    return regexp_extract(path_column, pattern, 1).try_cast("int").alias("month")


def read_feed(
    spark: SparkSession,
    deliveries: Deliveries,
    feed: Feed,
    months: Iterable[int] | None = None,
) -> DataFrame:
    """Read all columns of the deliveries plus ``month``, optionally limited to ``months``."""
    selected_months = deliveries if months is None else months
    paths = [
        delivery.path
        for month in selected_months
        for delivery in deliveries.get(month, ())
    ]
    return read_files(spark, paths, feed)


def read_files(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read all feed columns plus ``month`` from the given delivery or part file paths."""
    # Spark treats the first non-blank line as the header, even if it is a data row.
    paths_by_header = defaultdict(list)
    for path, leading_bytes in read_leading_bytes(spark, paths):
        paths_by_header[not _BLANK_FIRST_LINE_PATTERN.match(leading_bytes)].append(path)
    if not paths_by_header:
        return create_local_df(spark, [], f"{feed.schema}, month int")
    scans = (
        spark.read.schema(feed.schema)
        .options(**CSV_PARSE_OPTIONS, header=has_header)
        .csv(files)
        for has_header, files in paths_by_header.items()
    )
    return reduce(DataFrame.union, (scan.select("*", _month(feed)) for scan in scans))


def _build_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def watch_files(
    spark: SparkSession, folder: str, feed: Feed, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each of the feed's files as it arrives in ``folder``.

    No file is opened. Each path is emitted once, so a file must be complete when it appears under
    its final name.
    """
    listing_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    reader = (
        _build_stream_reader(spark, max_files_per_batch)
        .format("binaryFile")
        .schema(listing_schema)
    )
    files = reader.load(f"{folder}/{feed.name}_*.csv").select("path")
    return files.filter(_month(feed, "path").isNotNull())


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file.

    The ``opened`` column holds a hash of the file path in a file's first split and is null in
    later splits. A stream has no row numbers and its files can't be inspected in advance, so an
    Arrow UDF detects file boundaries. Only the hash is sent to Python; the text stays in the JVM.
    """

    def flag_non_header_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            hashes = np.append(previous_hash, batch.fill_null(0).to_numpy())
            previous_hash = hashes[-1]
            yield pa.array((hashes[1:] == 0) | (hashes[1:] == hashes[:-1]))

    # Mark the UDF nondeterministic so later filters aren't pushed below it; it must see every line.
    is_non_header = arrow_udf(flag_non_header_lines, "boolean").asNondeterministic()
    flagged_df = lines.withColumn("is_later", is_non_header("opened"))
    return flagged_df.filter("is_later").drop("opened", "is_later")


def watch_feed(
    spark: SparkSession, folder: str, feed: Feed, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of deliveries arriving in ``folder``, parsed as in ``read_feed``.

    Use this for jobs that need rows rather than file paths. Each file is read once, so it must be
    complete when it appears under its final name.
    """
    reader = _build_stream_reader(spark, max_files_per_batch)
    file_hash = expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), NULL)"
    )
    lines = reader.text(f"{folder}/{feed.name}_*.csv").select(
        "value", _month(feed), file_hash.alias("opened")
    )
    data_lines = _drop_header_lines(lines.filter("month IS NOT NULL")).filter(
        col("value").rlike(NON_BLANK_PATTERN)
    )
    parsed_fields = from_csv("value", feed.schema, CSV_PARSE_OPTIONS)
    return data_lines.select(inline(array(parsed_fields)), "month")
