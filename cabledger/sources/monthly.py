"""Partition-level reads and overwrites of Parquet tables partitioned by ``month=N``."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from cabledger.sources.files import list_partition_values
from cabledger.sources.tables import create_local_df


def count_rows_per_month(*dfs: DataFrame) -> dict[int, int]:
    """Count rows per month across all DataFrames. The result has one entry per delivered file."""
    months_df = reduce(DataFrame.union, (df.select("month") for df in dfs))
    return dict(months_df.groupBy("month").count().collect())


def list_months(*dfs: DataFrame) -> list[int]:
    return sorted(count_rows_per_month(*dfs))


def filter_by_months(
    df: DataFrame, months: Collection[int], column: str = "month"
) -> DataFrame:
    """Filter to the given months using a predicate that Spark pushes down to the file scan."""
    month_list = ", ".join(str(int(month)) for month in sorted(months))
    return df.filter(f"{column} IN ({month_list})" if month_list else "false")


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in ``df``, committing once all tasks succeed."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def write_months(
    df: DataFrame, path: str, months: Collection[int], column: str = "month"
) -> None:
    """Overwrite the partitions for ``months`` with ``df``, leaving other partitions untouched.

    An existing partition in ``months`` is truncated if ``df`` has no rows for it.
    """
    spark = df.sparkSession
    df = filter_by_months(df, months, column)
    existing_months = set(months).intersection(
        list_partition_values(spark, path, column)
    )
    if not existing_months:
        overwrite_partitions(df, path, column)
        return
    written_months = Observation()
    overwrite_partitions(
        df.observe(written_months, collect_set(column).alias("all")), path, column
    )
    empty_df = create_local_df(spark, [], df.drop(column).schema)
    for month in sorted(existing_months.difference(written_months.get["all"])):
        empty_df.write.mode("overwrite").parquet(f"{path}/{column}={month}")


def read_months(
    spark: SparkSession,
    path: str,
    schema: str,
    months: Collection[int] | None = None,
    column: str = "month",
) -> DataFrame:
    """Read the given months of a table (all by default) without listing other partitions' files.

    A missing partition or table yields no rows.
    """
    existing_months = list_partition_values(spark, path, column)
    partition_paths = [
        f"{path}/{column}={month}"
        for month in existing_months
        if months is None or month in months
    ]
    if not partition_paths:
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(schema)
    if months is None:
        return reader.parquet(path)
    return reader.option("basePath", path).parquet(*partition_paths)
