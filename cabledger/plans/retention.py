"""Data retention: redact the IDs of departed drivers from the published rides.

The rides and their revenue are kept, so totals don't change. The job only modifies the published
table, so it must be rerun after a month is republished from its source files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    when,
)

from cabledger.plans.layout import OutputPaths
from cabledger.plans.pacing import MAX_ROWS_PER_BATCH, batch_months
from cabledger.plans.publish import read_rides
from cabledger.sources.monthly import list_months, count_rows_per_month, write_months
from cabledger.workspace import broadcast_if_small, scratch_folder, store_and_count

RETENTION_MONTHS = 6

_ID_COLUMNS = ("medallion", "hack_license")


def find_departed_drivers(rides: DataFrame, since: int) -> DataFrame:
    """Return each ``departed`` licence (no rides in or after ``since``) and its active ``months``."""
    by_driver = rides.groupBy(col("hack_license").alias("departed"))
    driver_months = by_driver.agg(collect_set("month").alias("months"))
    return driver_months.filter(
        col("departed").isNotNull() & (array_max("months") < since)
    )


def redact_driver_ids(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Set the licence and medallion to null on the rides of the ``departed`` drivers."""
    joined = rides.join(drivers, expr("hack_license = departed"), "left")
    redacted_ids = {name: when(isnull("departed"), col(name)) for name in _ID_COLUMNS}
    return joined.withColumns(redacted_ids).select(*rides.columns)


def redact_departed_drivers(
    spark: SparkSession, output: OutputPaths, retention_months: int = RETENTION_MONTHS
) -> list[int]:
    """Redact drivers with no rides in the ``retention_months`` highest-numbered non-empty months.

    Only the months containing their rides are rewritten, and those months are returned. The old
    files are overwritten and the temporary driver list is deleted, so no copy of the IDs remains.
    Rerunning completes an interrupted run, and a run that finds no departed drivers is a no-op.
    """
    if retention_months < 1:
        raise ValueError("The retention period is at least one month.")
    published = read_rides(spark, output)
    row_counts = count_rows_per_month(published)
    if len(row_counts) <= retention_months:
        return []
    with scratch_folder(spark, "departed") as scratch_dir:
        departed = find_departed_drivers(
            published, since=sorted(row_counts)[-retention_months]
        )
        departed, driver_count = store_and_count(departed, scratch_dir)
        affected_months = list_months(departed.select(explode("months").alias("month")))
        drivers = broadcast_if_small(departed.select("departed"), driver_count)
        for batch in batch_months(
            {month: row_counts[month] for month in affected_months}, MAX_ROWS_PER_BATCH
        ):
            write_months(
                redact_driver_ids(read_rides(spark, output, batch), drivers),
                output.merged,
                batch,
            )
    return affected_months
