"""Union several tables, usually one per feed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cabledger.feeds import Feed


def add_feed_name(df: DataFrame, feed: Feed) -> DataFrame:
    """Prepend a ``file`` column containing the feed's name."""
    return df.select(lit(feed.name).alias("file"), "*")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_trips_and_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Union both feeds, marking each row's source with ``is_trip``.

    Columns specific to one feed are null in the other's rows, so aggregates ignore them there.
    """
    return union_tables(
        [
            trips.withColumn("is_trip", lit(True)),
            fares.withColumn("is_trip", lit(False)),
        ]
    )
