"""The monthly job: load the vendors' CSV files into the merged table and write its audit log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from cabledger.feeds import FARES, FEEDS, TRIPS, Feed
from cabledger.operators.cleaning import select_required_columns
from cabledger.plans.layout import OutputPaths
from cabledger.plans.pacing import MAX_CSV_BYTES_PER_BATCH, batch_months
from cabledger.plans.publish import audit_files, publish_months
from cabledger.sources.audit_log import (
    append_entries,
    get_completed_months,
    delete_entries,
)
from cabledger.sources.csv_feed import read_feed
from cabledger.sources.landing import (
    Deliveries,
    LandingError,
    find_deliveries,
    get_pending_months,
)
from cabledger.workspace import scratch_folder, store

log = logging.getLogger(__name__)


def run_monthly_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    incremental: bool = False,
    redo: Collection[int] = (),
    max_removed_pct: float | None = None,
    bytes_per_step: int = MAX_CSV_BYTES_PER_BATCH,
    months_per_step: int | None = None,
    on_published: Callable[[list[int]], None] | None = None,
) -> list[int]:
    """Clean, merge, publish and audit the deliveries in ``input_dir``; return the months processed.

    ``input_dir`` contains the directories ``trip_data`` and ``trip_fare``, and is never modified.
    Months range from the lowest to the highest trip delivery. If any month is missing a file,
    ``LandingError`` is raised before anything is written.

    A full run resets the audit log and processes every month. An ``incremental`` run processes only
    the months missing from the log, which also resumes an interrupted run of either kind: a month's
    audit entries are written last, and republishing it overwrites its rows. It also reprocesses the
    months in ``redo``, for files corrected after publication. Their log entries are deleted before
    any is published, so a plain incremental run resumes an interrupted redo as well.

    Months are processed in batches of at most ``bytes_per_step`` and ``months_per_step``; a larger
    month gets its own batch. A file that would lose more than ``max_removed_pct`` of its rows
    raises ``LossError`` before its batch is published. ``on_published`` is called with a batch's
    months before they are logged; if it raises, the run aborts and they remain pending.
    """
    paths = OutputPaths(output_dir)
    deliveries = {
        feed: find_deliveries(spark, f"{input_dir}/{feed.name}", feed) for feed in FEEDS
    }
    if not incremental and not deliveries[TRIPS]:
        raise LandingError(f"no {TRIPS.name} files in {input_dir}/{TRIPS.name}")
    completed_months = (
        get_completed_months(spark, paths.audit) if incremental else set()
    )
    months = get_pending_months(deliveries, completed_months.difference(redo))
    bytes_by_month = {
        month: sum(
            delivery.size_bytes
            for feed in FEEDS
            for delivery in deliveries[feed][month]
        )
        for month in months
    }

    def is_stale(entry: Row) -> bool:
        return not incremental or int(entry.file_number) in bytes_by_month

    for batch in batch_months(bytes_by_month, bytes_per_step, months_per_step):
        with scratch_folder(spark, "staged") as scratch_dir:
            feeds = _stage_feeds(spark, deliveries, batch, scratch_dir)
            entries = audit_files(feeds, batch, max_removed_pct)
            if batch[0] == months[0]:
                delete_entries(spark, paths.audit, is_stale)
            publish_months(feeds[TRIPS], feeds[FARES], paths, batch)
            if on_published:
                on_published(batch)
        append_entries(spark, entries, paths.audit)
        log.info("finished months %s", batch)
    return months


def _stage_feeds(
    spark: SparkSession,
    deliveries: Mapping[Feed, Deliveries],
    months: list[int],
    staging_dir: str,
) -> dict[Feed, DataFrame]:
    """Parse and stage the months' files once, so that the merge and the audit see the same rows."""
    return {
        feed: store(
            select_required_columns(
                read_feed(spark, feed_deliveries, feed, months), feed
            ),
            f"{staging_dir}/{feed.name}",
        )
        for feed, feed_deliveries in deliveries.items()
    }
