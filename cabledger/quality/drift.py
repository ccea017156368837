"""Detect files that pass row-level checks but are anomalous relative to the feed's other files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from cabledger.feeds import FARES, TRIPS, Feed
from cabledger.operators.audit import audit_feeds
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.operators.stacking import add_feed_name

HEAVY_LOSS_PCT = 10

# A file is short or long if its row count differs from the median by more than this factor.
SIZE_ANOMALY_FACTOR = 2

# Measures monitored for distribution drift, mapped to the upper bound of their first positive bin.
MONITORED_MEASURES = {
    TRIPS: {"trip_time_in_secs": 30, "trip_distance": 0.25},
    FARES: {"fare_amount": 1, "tip_amount": 0.25, "total_amount": 1},
}
_NUM_LOG_BINS = 10


def classify_deliveries(
    original: Mapping[Feed, DataFrame], resent: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Assign each file a ``verdict`` of ``heavy_loss``, ``short``, ``long`` or ``ok``.

    ``usual_rows`` is the median row count of the feed's original deliveries. Unlike the audit log,
    the counts include rows with a null medallion.
    """
    original_files = audit_feeds(original, counted="month").withColumn(
        "resent", lit(False)
    )
    resent_files = audit_feeds(resent, counted="month").withColumn("resent", lit(True))
    # There is only one row per file here, so each feed fits in a single window partition.
    median_rows = median(expr("if(resent, NULL, total_rows)")).over(
        Window.partitionBy("file")
    )
    verdict = (
        when(col("removed_pct") > HEAVY_LOSS_PCT, "heavy_loss")
        .when(col("total_rows") * SIZE_ANOMALY_FACTOR < col("usual_rows"), "short")
        .when(col("total_rows") > col("usual_rows") * SIZE_ANOMALY_FACTOR, "long")
        .otherwise("ok")
    )
    return (
        original_files.union(resent_files)
        .withColumn("usual_rows", median_rows)
        .withColumn("verdict", verdict)
    )


def _log_bin(measure: str, first_bound: float) -> Column:
    """Return the bin index: 0 for values <= 0, then doubling bounds, with NaN in the last bin."""
    bounds = (0, *(first_bound * 2**n for n in range(_NUM_LOG_BINS)))
    return expr(" + ".join(f"int({measure} > {bound}D)" for bound in bounds))


def compute_distribution_drift(df: DataFrame, feed: Feed) -> DataFrame:
    """Compare each vendor's monthly distribution of each measure with that of its other months.

    ``shifted_pct`` is the total variation distance: the percentage of the month's complete rows
    that would have to change bins for the two histograms to match. It is null if the vendor has no
    other month. This catches unit changes, such as meters switching to kilometres or cents, where
    each individual row still looks plausible.
    """
    bins = [
        struct(
            lit(measure).alias("measure"), _log_bin(measure, first_bound).alias("bin")
        )
        for measure, first_bound in MONITORED_MEASURES[feed].items()
    ]
    bin_counts = (
        filter_complete_rows(df, feed)
        .select("month", "vendor_id", inline(array(*bins)))
        .groupBy("month", "vendor_id", "measure", "bin")
        .count()
    )

    def sum_counts(*partition_by: str) -> Column:
        """Sum the counts over a window. Each partition has at most one row per file and bin."""
        return F.sum("count").over(
            Window.partitionBy("vendor_id", "measure", *partition_by)
        )

    month_share = col("count") / sum_counts("month")
    baseline_share = try_divide(
        sum_counts("bin") - col("count"), sum_counts() - sum_counts("month")
    )
    drift = (
        bin_counts.withColumn("excess", month_share - baseline_share)
        .groupBy("month", "vendor_id", "measure")
        .agg(
            F.sum("count").alias("row_count"),
            expr("100 * sum(if(excess < 0, 0, excess)) AS shifted_pct"),
        )
    )
    return add_feed_name(drift, feed)
