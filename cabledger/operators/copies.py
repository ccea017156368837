"""Replicate rows according to a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame

_COPIES_PER_CHUNK = 100_000


def replicate_rows(
    df: DataFrame, count_col: str, number: str | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column.

    ``number`` names an optional output column with each copy's zero-based index. Large counts are
    split into chunks and repartitioned across the cluster; all other rows are exploded without a
    shuffle. ``df`` is scanned twice, once for each case.
    """
    df = df.filter(f"{count_col} > 0")
    small_df = df.filter(f"{count_col} <= {_COPIES_PER_CHUNK}").selectExpr(
        "*", "0L AS _first_copy"
    )
    chunked_df = (
        df.filter(f"{count_col} > {_COPIES_PER_CHUNK}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK}L)) AS _first_copy",
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    last_copy_expr = f"least(_first_copy + {_COPIES_PER_CHUNK}, {count_col}) - 1"
    replicated_df = small_df.unionByName(chunked_df).selectExpr(
        "*", f"explode(sequence(_first_copy, {last_copy_expr})) AS _copy"
    )
    replicated_df = (
        replicated_df.withColumnRenamed("_copy", number) if number else replicated_df
    )
    return replicated_df.drop(count_col, "_first_copy", "_copy")
