"""Entry points that run the publishing jobs on the tables in a data directory.

Each writes to ``output_dir``, or to a new directory under ``spark.checkpoint.dir`` if none is
given, and returns the result read back from there.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import FARES, FEEDS, TRIPS
from cabledger.operators.merge import merge_rides
from cabledger.operators.stacking import union_tables
from cabledger.plans import (
    open_data,
    publish,
    recent_history,
    repair,
    resend,
    retention,
)
from cabledger.plans.cab_history import CabHistory
from cabledger.plans.layout import OutputPaths
from cabledger.plans.warehouse import Warehouse
from cabledger.sources.audit_log import read_audit, upsert_audit
from cabledger.sources.monthly import filter_by_months, list_months
from cabledger.sources.tables import (
    load_trips_and_fares,
    load_fares,
    load_feeds,
    load_resent_feeds,
    load_trips,
)

DEFAULT_REQUESTED_MONTHS = (6, 7, 8, 40)
LAST_INITIAL_MONTH = 10


def clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete trips by month, each with its pickup slot, and log removed row counts."""
    return publish.publish_clean_feed(
        load_trips(spark, data_dir), TRIPS, OutputPaths.at(spark, output_dir)
    )


def clean_fares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete fares by month and log removed row counts."""
    return publish.publish_clean_feed(
        load_fares(spark, data_dir), FARES, OutputPaths.at(spark, output_dir)
    )


def null_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log how many rows are removed for missing values from each feed's monthly files."""
    paths = OutputPaths.at(spark, output_dir)
    upsert_audit(spark, publish.audit_files(load_feeds(spark, data_dir)), paths.audit)
    return read_audit(spark, paths.audit)


def merge_trips_fares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the complete trips to their fares and publish the rides by month."""
    paths = OutputPaths.at(spark, output_dir)
    publish.publish_rides(*load_trips_and_fares(spark, data_dir), paths)
    return publish.read_rides(spark, paths)


def read_published_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[int] = DEFAULT_REQUESTED_MONTHS,
) -> DataFrame:
    """Publish all rides, then read back ``months`` without scanning the other partitions."""
    paths = OutputPaths.at(spark, output_dir)
    publish.publish_rides(*load_trips_and_fares(spark, data_dir), paths)
    return publish.read_rides(spark, paths, months)


def refile_by_pickup_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repartition the rides by calendar month of pickup and count those that changed partition."""
    rides = merge_rides(*load_trips_and_fares(spark, data_dir))
    repartitioned = publish.repartition_by_pickup_month(
        rides, OutputPaths.at(spark, output_dir)
    )
    return publish.summarise_repartitioning(repartitioned)


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, removed and added rows for each resent file."""
    original = load_feeds(spark, data_dir)
    resent = load_resent_feeds(spark, data_dir)
    return union_tables(
        resend.compare_deliveries(original[feed], resent[feed], feed) for feed in FEEDS
    )


def republish_resent_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the original deliveries, then overwrite the months that were resent."""
    paths = OutputPaths.at(spark, output_dir)
    original = load_feeds(spark, data_dir)
    publish.publish_audited(original, paths)
    resend.republish_resent(original, load_resent_feeds(spark, data_dir), paths)
    return publish.read_rides(spark, paths)


def upsert_resent_fares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete fares, then upsert the resent fares by key."""
    paths = OutputPaths.at(spark, output_dir)
    resend.store_fares(load_fares(spark, data_dir), paths)
    resend.upsert_fares(load_resent_feeds(spark, data_dir)[FARES], paths)
    return resend.read_current_fares(spark, paths)


def repair_and_publish_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute derivable missing values and publish the rides with a ``repaired`` flag."""
    return repair.publish_repaired(
        *load_trips_and_fares(spark, data_dir), OutputPaths.at(spark, output_dir)
    )


def publish_open_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rides without IDs, generalising time and location until five drivers share them."""
    rides = merge_rides(*load_trips_and_fares(spark, data_dir))
    return open_data.publish_anonymised_rides(
        rides, OutputPaths.at(spark, output_dir).open_rides
    )


def driver_cab_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the driver-cab history from the first ten files, then add later files one at a time."""
    history = CabHistory(OutputPaths.at(spark, output_dir).cab_history)
    trips = load_trips(spark, data_dir)
    history.add_files(trips.filter(f"month <= {LAST_INITIAL_MONTH}"))
    for month in list_months(trips.filter(f"month > {LAST_INITIAL_MONTH}")):
        history.add_files(filter_by_months(trips, [month]))
    return history.read(spark)


def erase_departed_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all rides, then redact the IDs of drivers with no rides in the last six months."""
    paths = OutputPaths.at(spark, output_dir)
    publish.publish_rides(*load_trips_and_fares(spark, data_dir), paths)
    retention.redact_departed_drivers(spark, paths)
    if missed_months := retention.redact_departed_drivers(spark, paths):
        raise RuntimeError(
            f"A second erasure still found departed drivers in months {missed_months}."
        )
    return publish.read_rides(spark, paths)


def load_ride_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a star schema with the first ten months, then each later one, and retry the last."""
    warehouse = Warehouse(OutputPaths.at(spark, output_dir).warehouse)
    feeds = load_trips_and_fares(spark, data_dir)
    months = list_months(*feeds)
    batches = [[month for month in months if month <= LAST_INITIAL_MONTH]]
    batches += [[month] for month in months if month > LAST_INITIAL_MONTH]
    for batch in filter(None, [*batches, batches[-1]]):
        warehouse.load(
            merge_rides(*(filter_by_months(feed, batch) for feed in feeds)), batch
        )
    return warehouse.rides(spark)


def ride_recent_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each ride with trailing ride and fare features per driver and area, as of pickup."""
    feeds = load_trips_and_fares(spark, data_dir)
    path = OutputPaths.at(spark, output_dir).recent_history
    return recent_history.publish_with_history(
        merge_rides(*feeds), path, list_months(*feeds)
    )
