"""Aggregate rides without materializing the trip-fare join.

A stuck meter can emit the same row many times, and joining the duplicates produces their Cartesian
product. Counts and sums don't need those pairs: each feed is pre-aggregated per key before the
shuffle, so a single row represents the m * n rides of m trips and n fares.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cabledger.feeds import FARES, RIDE_KEY, SHUFFLE_KEY, TRIPS
from cabledger.functions import ColumnOrName, as_column, alias_columns
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.operators.skew import find_hot_keys, skew_join
from cabledger.operators.stacking import union_trips_and_fares
from cabledger.workspace import truncate_lineage

SumColumns = Mapping[str, ColumnOrName]


def count_rows_per_key(
    trips: DataFrame, fares: DataFrame, /, **aggregates: Column
) -> DataFrame:
    """Count complete rows per month and trip key, as ``trip_rows`` and ``fare_rows``.

    ``aggregates`` are extra columns, computed per key over the output of ``union_trips_and_fares``.
    """
    combined_df = union_trips_and_fares(
        filter_complete_rows(trips, TRIPS), filter_complete_rows(fares, FARES)
    )
    return combined_df.groupBy(*SHUFFLE_KEY).agg(
        expr("count_if(is_trip) AS trip_rows"),
        expr("count_if(NOT is_trip) AS fare_rows"),
        *alias_columns(aggregates),
    )


def count_rides_per_key(
    trips: DataFrame, fares: DataFrame, /, **aggregates: Column
) -> DataFrame:
    """Filter ``count_rows_per_key`` to keys present in both feeds and add their ``rides`` count."""
    matched_df = count_rows_per_key(trips, fares, **aggregates).filter(
        "trip_rows > 0 AND fare_rows > 0"
    )
    return matched_df.selectExpr("*", "trip_rows * fare_rows AS rides")


class _JoinSide(NamedTuple):
    rows: DataFrame
    by: Sequence[str]
    totals: Mapping[str, Column]

    def grouped(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*SHUFFLE_KEY, *self.by).agg(*alias_columns(self.totals))


def _paired_groups(*sides: _JoinSide) -> DataFrame:
    """Aggregate each side, then join every trip group to every fare group with the same key.

    Non-hot keys have too few rows to benefit from pre-aggregation, so one shuffle serves both the
    aggregation and the join. Hot keys are pre-aggregated before the shuffle and then skew-joined.
    """
    hot_keys = find_hot_keys(*(side.rows for side in sides), SHUFFLE_KEY)
    trips, fares = (
        side.grouped(
            (hot_keys.without(side.rows) if hot_keys else side.rows).repartition(
                *SHUFFLE_KEY
            )
        )
        for side in sides
    )
    non_hot_df = trips.join(fares, list(SHUFFLE_KEY))
    if not hot_keys:
        return non_hot_df
    hot_aggregates = (
        truncate_lineage(side.grouped(hot_keys.within(side.rows))) for side in sides
    )
    return non_hot_df.unionByName(skew_join(*hot_aggregates, SHUFFLE_KEY))


def aggregate_rides(
    trips: DataFrame,
    fares: DataFrame,
    *,
    trip_by: Sequence[str] = (),
    fare_by: Sequence[str] = (),
    trip_sums: SumColumns | None = None,
    fare_sums: SumColumns | None = None,
) -> DataFrame:
    """Aggregate rides by month, trip key and the ``trip_by`` and ``fare_by`` columns.

    Each group has a ``rides`` count and the sums, over those rides, of the trip and fare columns
    given in ``trip_sums`` and ``fare_sums``.
    """
    trip_aggs = {
        name: F.sum(as_column(column)) for name, column in (trip_sums or {}).items()
    }
    fare_aggs = {
        name: F.sum(as_column(column)) for name, column in (fare_sums or {}).items()
    }
    if trip_by or fare_by:
        grouped_df = _paired_groups(
            _JoinSide(
                filter_complete_rows(trips, TRIPS),
                trip_by,
                {"trip_rows": count("*"), **trip_aggs},
            ),
            _JoinSide(
                filter_complete_rows(fares, FARES),
                fare_by,
                {"fare_rows": count("*"), **fare_aggs},
            ),
        )
    else:
        grouped_df = count_rides_per_key(trips, fares, **trip_aggs, **fare_aggs)
    return grouped_df.selectExpr(
        *RIDE_KEY,
        *trip_by,
        *fare_by,
        "trip_rows * fare_rows AS rides",
        *(f"{name} * fare_rows AS {name}" for name in trip_aggs),
        *(f"{name} * trip_rows AS {name}" for name in fare_aggs),
    )
