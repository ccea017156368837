"""Tariff estimation by least-squares regression of fares on miles and minutes, with an intercept.

With two regressors, the fit needs only ten sufficient statistics, computed in one shuffle for any
number of rides. Only plausible trips and positive fares up to ``MAX_FARE`` are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from cabledger.functions.values import is_plausible_trip, is_positive_up_to
from cabledger.operators.tally import count_rows_per_key

MAX_FARE = 500
MIN_RIDES = 10

# Variation below this fraction of a sum of squares is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-11

# Sums are named after their factors: m for miles, t for minutes and f for the fare.
_TRIP_SUMS = ("m", "t", "mm", "mt", "tt")
_FARE_SUMS = ("f", "ff")
_CROSS_SUMS = ("mf", "tf")


def _compute_regression_sums(
    trips: DataFrame, fares: DataFrame, group_col: str
) -> DataFrame:
    """Compute regression sums over valid ``rides`` and totals of unmatched trips, per group."""
    trips = trips.filter(is_plausible_trip()).selectExpr(
        "*", "double(trip_distance) AS m", "trip_time_in_secs / 60 AS t"
    )
    valid_fare = when(
        is_positive_up_to("fare_amount", MAX_FARE), expr("double(fare_amount)")
    )
    sums_per_key = count_rows_per_key(
        trips,
        fares.withColumn("f", valid_fare),
        fitted_fares=count("f"),
        **{name: expr(f"sum({' * '.join(name)})") for name in _TRIP_SUMS + _FARE_SUMS},
    )
    agg_exprs = [
        "sum(trip_rows * fitted_fares) AS rides",
        *(f"sum({name} * fitted_fares) AS {name}" for name in _TRIP_SUMS),
        *(f"sum({name} * trip_rows) AS {name}" for name in _FARE_SUMS),
        *(f"sum({' * '.join(name)}) AS {name}" for name in _CROSS_SUMS),
        "sum(if(fare_rows = 0, trip_rows, 0)) AS missing_trips",
        "sum(if(fare_rows = 0, m, 0)) AS missing_miles",
        "sum(if(fare_rows = 0, t, 0)) AS missing_minutes",
    ]
    return sums_per_key.groupBy(group_col).agg(*map(expr, agg_exprs))


def _solve_least_squares(sums: DataFrame) -> DataFrame:
    """Add the coefficients and ``rmse``; all are null when there is no unique solution."""
    centred_sums = (
        f"{a}{b} - try_divide({a} * {b}, rides) AS c_{a}{b}"
        for a, b in ("mm", "mt", "tt", "mf", "tf", "ff")
    )
    determinant = "c_mm * c_tt - c_mt * c_mt"
    is_full_rank = (
        f"c_mm > {_NUMERICAL_TOLERANCE} * mm AND c_tt > {_NUMERICAL_TOLERANCE} * tt "
        f"AND {determinant} > {_NUMERICAL_TOLERANCE} * greatest(mm * c_tt, tt * c_mm)"
    )
    residual_sum_of_squares = "c_ff - per_mile * c_mf - per_minute * c_tf"
    return (
        sums.selectExpr("*", *centred_sums)
        .selectExpr("*", f"if({is_full_rank}, {determinant}, NULL) AS determinant")
        .selectExpr(
            "*",
            "(c_mf * c_tt - c_tf * c_mt) / determinant AS per_mile",
            "(c_tf * c_mm - c_mf * c_mt) / determinant AS per_minute",
        )
        .selectExpr(
            "*",
            "try_divide(f - per_mile * m - per_minute * t, rides) AS base_charge",
            f"sqrt(try_divide(abs({residual_sum_of_squares}), rides)) AS rmse",
        )
    )


def fit_vendor_tariffs(
    trips: DataFrame, fares: DataFrame, min_rides: int = MIN_RIDES
) -> DataFrame:
    """Fit each vendor's base charge, price per mile and price per minute.

    Vendors with fewer than ``min_rides`` rides or no unique solution are omitted.
    """
    return (
        _solve_least_squares(_compute_regression_sums(trips, fares, "vendor_id"))
        .filter(f"rides >= {min_rides} AND determinant IS NOT NULL")
        .select("vendor_id", "rides", "base_charge", "per_mile", "per_minute", "rmse")
    )


def missing_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Count plausible trips with no fare per month and price them with the fleet-wide tariff."""
    # An unpartitioned window is safe here because there is only one row per monthly file.
    all_months = Window.partitionBy()
    fleet_sums = _compute_regression_sums(trips, fares, "month").withColumns(
        {
            name: F.sum(name).over(all_months)
            for name in ("rides", *_TRIP_SUMS, *_FARE_SUMS, *_CROSS_SUMS)
        }
    )
    estimate_sql = "base_charge * missing_trips + per_mile * missing_miles + per_minute * missing_minutes"
    return (
        _solve_least_squares(fleet_sums)
        .filter("missing_trips > 0")
        .selectExpr("month", "missing_trips", f"{estimate_sql} AS estimated_fares")
    )
