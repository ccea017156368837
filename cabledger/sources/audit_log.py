"""The audit log: a small Parquet table with one row per feed and month.

A month's entries are deleted before its data is modified and written once it is complete, so
the log also tracks completed months. It assumes a single writer.

Spark deletes a table before overwriting it. New log content is therefore first written to a
sibling spare table, which is the fallback if an interruption leaves the log without a data file.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from cabledger.feeds import AUDIT_SCHEMA, FEEDS
from cabledger.sources.files import get_entry_sizes
from cabledger.sources.tables import create_local_df

_DATA_FILE_PATTERN = re.compile(r"[^_.].*\.parquet")


def _spare(path: str) -> str:
    return f"{path.rstrip('/')}_spare"


def _resolve_log_path(spark: SparkSession, path: str) -> str | None:
    return next(
        (
            candidate
            for candidate in (path, _spare(path))
            if get_entry_sizes(spark, candidate, _DATA_FILE_PATTERN)
        ),
        None,
    )


def _save(audit: DataFrame, path: str, mode: str) -> None:
    """Write the rows to a single file so that they become visible atomically."""
    audit.coalesce(1).write.mode(mode).parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Read the audit log, or return an empty DataFrame if none has been written."""
    log_path = _resolve_log_path(spark, path)
    if log_path is None:
        return create_local_df(spark, [], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(log_path)


def write_audit(audit: DataFrame, path: str, reset: bool = False) -> None:
    """Append rows to the log, or overwrite the log if ``reset`` is set."""
    spark = audit.sparkSession
    log_path = _resolve_log_path(spark, path)
    if log_path == _spare(path):
        _save(read_audit(spark, path), path, "overwrite")
    if log_path and reset:
        _save(audit, _spare(path), "overwrite")
        _save(spark.read.schema(AUDIT_SCHEMA).parquet(_spare(path)), path, "overwrite")
    else:
        _save(audit, path, "append")
    if log_path == _spare(path) or (log_path and reset):
        # Truncate the spare table, or deleting the log would restore stale entries from it.
        _save(create_local_df(spark, [], AUDIT_SCHEMA), _spare(path), "overwrite")


def delete_entries(
    spark: SparkSession, path: str, is_stale: Callable[[Row], bool]
) -> None:
    """Delete the entries matching ``is_stale``. The log is rewritten only if any match."""
    existing_entries = (
        read_audit(spark, path).collect() if _resolve_log_path(spark, path) else []
    )
    retained_entries = [entry for entry in existing_entries if not is_stale(entry)]
    if len(retained_entries) < len(existing_entries):
        write_audit(
            create_local_df(spark, retained_entries, AUDIT_SCHEMA), path, reset=True
        )


def delete_entries_for_files(
    spark: SparkSession, entries: Sequence[Row], path: str
) -> None:
    """Delete existing log entries for the same files as ``entries``."""
    file_keys = {(entry.file, entry.file_number) for entry in entries}
    delete_entries(
        spark, path, lambda entry: (entry.file, entry.file_number) in file_keys
    )


def append_entries(spark: SparkSession, entries: Sequence[Row], path: str) -> None:
    write_audit(create_local_df(spark, entries, AUDIT_SCHEMA), path)


def upsert_audit(spark: SparkSession, entries: Sequence[Row], path: str) -> None:
    """Upsert entries into the log, replacing any existing ones for the same files."""
    delete_entries_for_files(spark, entries, path)
    append_entries(spark, entries, path)


def get_completed_months(spark: SparkSession, path: str) -> set[int]:
    """Return the months for which every feed has been audited."""
    feeds_by_month = defaultdict(set)
    for entry in read_audit(spark, path).select("file", "file_number").collect():
        feeds_by_month[int(entry.file_number)].add(entry.file)
    required_feeds = {feed.name for feed in FEEDS}
    return {month for month, feeds in feeds_by_month.items() if feeds >= required_feeds}
