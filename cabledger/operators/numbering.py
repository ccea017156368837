"""Consecutive row numbers for tables and groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from cabledger.workspace import store


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    path: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers as ``output_col``, sorted by ``order_by`` within ``group_cols``.

    Rows are range-partitioned and the partitions are numbered in parallel. Only a partition's first
    group can start in an earlier one, so the offset table has at most one row per partition. Range
    boundaries come from a sample, so the partitioned data is materialized (at ``path``, if given)
    and the result reads from that table. Ties are numbered in arbitrary order.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialized_df = store(partitioned_df, path)
    offset_key = struct("_range", *group_cols)
    offset_window = Window.partitionBy(lit(0), *group_cols).orderBy("_range")
    offset = F.sum("_rows").over(offset_window) - col("_rows")
    offsets_df = (
        materialized_df.groupBy("_range", *group_cols)
        .agg(count("*").alias("_rows"))
        .select(offset_key.alias("_share"), offset.alias("_before"))
        .filter("_before > 0")
    )
    local_row_number = row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    )
    return (
        materialized_df.withColumn("_within", local_row_number)
        .join(broadcast(offsets_df), offset_key == col("_share"), "left")
        .withColumn(output_col, expr("coalesce(_before, 0) + _within"))
        .drop("_range", "_within", "_share", "_before")
    )
