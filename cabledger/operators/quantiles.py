"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory. This module instead
counts rows per distinct value and uses cumulative frequencies to find each value's ranks within
its group. A quantile is then a regular aggregate::

    frequencies = compute_cumulative_frequencies(rides, ["slot"], "total")
    frequencies.groupBy("slot").agg(percentile("total", 0.9))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, floor, lit, signum, when

from cabledger.functions.values import log_bucket
from cabledger.workspace import truncate_lineage

_BUCKETS_PER_DOUBLING = 16

# Exceeds the absolute log bucket of any double, so positive and negative buckets never overlap.
_SIGN_OFFSET = 20_000


def _monotonic_bucket(value_col: str) -> Column:
    """Return a coarse bucket that is non-decreasing in the value; null and zero map to 0."""
    magnitude = log_bucket(F.abs(value_col), _BUCKETS_PER_DOUBLING) + _SIGN_OFFSET
    return coalesce(signum(value_col).cast("long") * magnitude, lit(0))


def add_running_totals(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str, count_col: str
) -> DataFrame:
    """Add the inclusive running sum of ``count_col`` as ``through``, and the group's ``total``.

    Each group is processed by a single task, so groups must be small.
    """
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    return counts_df.select(
        "*",
        F.sum(count_col)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("through"),
        F.sum(count_col)
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("total"),
    )


def compute_cumulative_frequencies(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    *,
    few_values: bool = False,
    **sums: Column,
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, which must be finite or null.

    ``frequency`` is the value's row count, weighted by ``weight_col`` if given, and 0 for null.
    ``through`` is the cumulative frequency (the value's highest rank in its group), and ``total``
    is the group's total frequency. ``sums`` are additional columns to sum per value.

    Set ``few_values`` if the values come from a small, fixed range. Otherwise running totals are
    computed in two stages, across value buckets and within each bucket, so that no window
    partition holds more than one bucket's values.
    """
    frequency = when(col(value_col).isNull(), 0).otherwise(
        col(weight_col) if weight_col else 1
    )
    counts_df = df.groupBy(*group_cols, value_col).agg(
        F.sum(frequency).alias("frequency"),
        *(F.sum(column).alias(name) for name, column in sums.items()),
    )
    if few_values:
        return add_running_totals(counts_df, group_cols, value_col, "frequency")

    counts_df = truncate_lineage(
        counts_df.withColumn("_band", _monotonic_bucket(value_col))
    )
    bucket_keys = [*group_cols, "_band"]
    buckets_df = counts_df.groupBy(*bucket_keys).agg(
        F.sum("frequency").alias("_in_band")
    )
    buckets_df = add_running_totals(
        buckets_df, group_cols, "_band", "_in_band"
    ).selectExpr(*bucket_keys, "through - _in_band AS _before_band", "total")
    local_totals_df = add_running_totals(
        counts_df, bucket_keys, value_col, "frequency"
    ).drop("total")
    return (
        local_totals_df.join(buckets_df, bucket_keys)
        .withColumn("through", expr("through + _before_band"))
        .drop("_band", "_before_band")
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate cumulative frequencies to the value at the 1-based ascending ``rank``."""
    return F.min(when(col("through") >= rank, col(value_col)))


def lower_quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate cumulative frequencies to the value at rank ceil(n * numerator / denominator)."""
    rank = expr(f"(total * {numerator} + {denominator - 1}) div {denominator}")
    return value_at_rank(value_col, rank)


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate cumulative frequencies to a linearly interpolated percentile."""
    index = expr(f"(total - 1) * {fraction!r}D")
    lower = value_at_rank(value_col, floor(index) + 1).cast("double")
    upper = value_at_rank(value_col, ceil(index) + 1).cast("double")
    return lower + (upper - lower) * F.max(index - floor(index))
