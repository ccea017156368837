"""Approximate aggregations using fixed-size sketches, where exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from cabledger.feeds import FARES, TRIPS
from cabledger.functions.values import is_finite
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.sources.monthly import list_months, read_months, write_months

ACTIVITY_SCHEMA = "trips bigint, drivers binary, cabs binary, month int"

# 2 ** 14 registers give a standard error below 1% and take about 8 KB.
_HLL_BITS = 14

FARE_PERCENTS = (1, 25, 50, 75, 99)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

FREQUENT_SHARE = 0.005

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 64


def store_activity_sketches(trips: DataFrame, path: str) -> None:
    """Write each month's complete trip count and HyperLogLog sketches of its drivers and cabs."""
    # Hash the ids first because the sketch ignores empty strings.
    monthly_sketches = (
        filter_complete_rows(trips, TRIPS)
        .groupBy("month")
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64("hack_license"), _HLL_BITS).alias("drivers"),
            hll_sketch_agg(xxhash64("medallion"), _HLL_BITS).alias("cabs"),
        )
    )
    write_months(monthly_sketches, path, list_months(trips))


def estimate_activity(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct drivers and cabs per month and overall (``all``) from stored sketches."""
    stored_sketches = read_months(spark, path, ACTIVITY_SCHEMA)
    monthly = stored_sketches.selectExpr(
        "string(month) AS period", "trips", "drivers", "cabs"
    )
    overall = stored_sketches.selectExpr(
        "'all'",
        "coalesce(sum(trips), 0)",
        "hll_union_agg(drivers)",
        "hll_union_agg(cabs)",
    )
    return monthly.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in ("drivers", "cabs")}
    )


def estimate_fare_quantiles(fares: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of finite totals. Each is an observed value, not interpolated."""
    probabilities = [percent / 100 for percent in FARE_PERCENTS]
    monthly_quantiles = (
        filter_complete_rows(fares, FARES)
        .filter(is_finite("total_amount"))
        .groupBy("month")
        .agg(
            count("*").alias("fares"),
            percentile_approx("total_amount", probabilities, _QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .withColumn("percent", lit(list(FARE_PERCENTS)))
    )
    return monthly_quantiles.selectExpr(
        "month", "fares", "inline(arrays_zip(percent, amount))"
    ).selectExpr("month", "percent", "fares", "double(amount) AS amount")


def find_frequent_medallions(
    trips: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return medallions with at least ``min_share`` of all rows, and their estimated row counts.

    The frequent-items sketch has an error below ``0.1 * min_share``. Filtering at
    ``0.9 * min_share`` therefore gives no false negatives, and no false positives below
    ``0.8 * min_share``.
    """
    max_items_tracked = math.ceil(50 / min_share)
    top_k = math.ceil(1 / (0.8 * min_share))
    partial_sketches = (
        trips.filter("medallion IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(medallion, {max_items_tracked}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_trips"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_trips"
        )
        .selectExpr("item AS medallion", "count AS trips", "total_trips")
        .filter(col("trips") >= col("total_trips") * (0.9 * min_share))
    )
