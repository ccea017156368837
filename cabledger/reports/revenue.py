"""Price and revenue reports. Refunds are included as negative amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    grouping_id,
    lit,
    unix_date,
    when,
)

from cabledger.feeds import FARES, TRIP_KEY
from cabledger.functions.clock import to_date, format_minute_of_day
from cabledger.functions.slots import slot_minute
from cabledger.functions.values import is_finite, percentage
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.operators.quantiles import percentile, compute_cumulative_frequencies
from cabledger.operators.stacking import union_tables
from cabledger.operators.tally import aggregate_rides
from cabledger.workspace import store

PRICE_PERCENTILES = (10, 50, 90, 99)

# Lower bounds of the trip distance buckets.
DISTANCE_BUCKET_MILES = (0, 1, 2, 5, 10, 20)


def compute_price_percentiles(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Compute exact percentiles of finite ride totals per slot."""
    price_counts = aggregate_rides(
        trips, fares.filter(is_finite("total_amount")), fare_by=["total_amount"]
    )
    prices_with_slot = price_counts.withColumn("slot", slot_minute("pickup_datetime"))
    return (
        compute_cumulative_frequencies(
            prices_with_slot, ["slot"], "total_amount", "rides"
        )
        .groupBy(format_minute_of_day("slot").alias("pickup_time"))
        .agg(
            F.sum("frequency").alias("rides"),
            *(
                percentile("total_amount", p / 100).alias(f"p{p}")
                for p in PRICE_PERCENTILES
            ),
        )
    )


def compute_daily_trend(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return daily vendor totals with rolling 7-day and cumulative revenue and prior-week rides."""
    ride_totals = aggregate_rides(
        trips,
        fares.filter(is_finite("total_amount")),
        fare_sums={"revenue": "total_amount"},
    )
    daily_totals = ride_totals.groupBy(
        "vendor_id", to_date("pickup_datetime").alias("pickup_date")
    ).agg(F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"))
    vendor_window = Window.partitionBy("vendor_id").orderBy(unix_date("pickup_date"))
    rides_week_before = F.sum("rides").over(vendor_window.rangeBetween(-7, -7))
    return daily_totals.select(
        "*",
        F.sum("revenue").over(vendor_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(vendor_window).alias("revenue_to_date"),
        coalesce(rides_week_before, lit(0)).alias("rides_week_before"),
    )


def rollup_vendor_totals(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Total rides, cabs, revenue and tips by month and vendor, with subtotals and a grand total."""
    ride_totals = aggregate_rides(
        trips,
        fares.filter(is_finite(*FARES.measures)),
        fare_sums={"revenue": "total_amount", "tips": "tip_amount"},
    )
    sum_exprs = {name: F.sum(name).alias(name) for name in ("rides", "revenue", "tips")}
    # Pre-aggregate per cab because the cube expands each row into four.
    cab_totals = ride_totals.groupBy("month", "vendor_id", "medallion").agg(
        *sum_exprs.values()
    )
    level = expr("array('month_vendor', 'month', 'vendor', 'total')")[
        grouping_id().cast("int")
    ]
    # A cube over empty input has no grand total row, so add a placeholder row to guarantee one.
    placeholder_row = trips.sparkSession.range(1).selectExpr("0L AS rides")
    return (
        union_tables([cab_totals, placeholder_row])
        .cube("month", "vendor_id")
        .agg(
            level.alias("level"),
            count_distinct("medallion").alias("cabs"),
            *sum_exprs.values(),
        )
        .filter("rides > 0 OR level = 'total'")
        .select("level", "month", "vendor_id", "rides", "cabs", "revenue", "tips")
    )


def summarise_tips(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Summarise tip frequency and tip percentage by payment type and distance bucket.

    Payment types are upper-cased and trimmed; missing values become ``UNKNOWN``.
    """
    bucket_cases = " ".join(
        f"WHEN trip_distance >= {m} THEN {m}" for m in reversed(DISTANCE_BUCKET_MILES)
    )
    normalised_payment = "coalesce(nullif(upper(trim(payment_type)), ''), 'UNKNOWN')"
    ride_totals = aggregate_rides(
        trips.filter(is_finite("trip_distance"))
        .withColumn("from_miles", expr(f"CASE {bucket_cases} END"))
        .filter("from_miles IS NOT NULL"),
        fares.filter(is_finite("fare_amount", "tip_amount") & (col("fare_amount") > 0)),
        trip_by=["from_miles"],
        fare_by=["payment_type"],
        fare_sums={
            "tipped": expr("int(tip_amount > 0)"),
            "tips": "tip_amount",
            "fares": "fare_amount",
        },
    )
    return ride_totals.groupBy(
        expr(normalised_payment).alias("payment"), "from_miles"
    ).agg(
        F.sum("rides").alias("rides"),
        F.sum("tipped").alias("tipped_rides"),
        percentage(F.sum("tips"), F.sum("fares")).alias("tip_pct"),
    )


def match_refunds_to_charges(fares: DataFrame) -> DataFrame:
    """Join each refund (negative total) to its charge on the trip key, across source files.

    Only the largest refund and charge per key are kept, each with its earliest month, so duplicate
    rows do not affect the result. ``status`` is ``full``, ``partial``, ``excess`` or ``no_charge``.
    """

    def get_largest_per_key(df: DataFrame, amount_col: str) -> DataFrame:
        largest = expr("min(struct(-abs(total_amount) AS negated, month)) AS best")
        return (
            df.groupBy(*TRIP_KEY)
            .agg(largest)
            .selectExpr(
                *TRIP_KEY,
                f"-best.negated AS {amount_col}",
                f"best.month AS {amount_col}_month",
            )
        )

    join_key = list(TRIP_KEY)
    valid_fares = filter_complete_rows(fares, FARES).filter(is_finite("total_amount"))
    refunds = store(
        get_largest_per_key(valid_fares.filter("total_amount < 0"), "refund")
    )
    charges = get_largest_per_key(
        valid_fares.filter("total_amount > 0").join(refunds, join_key, "left_semi"),
        "charge",
    )
    status = (
        when(expr("charge IS NULL"), "no_charge")
        .when(expr("refund < charge"), "partial")
        .when(expr("refund > charge"), "excess")
        .otherwise("full")
    )
    return refunds.join(charges, join_key, "left").withColumn("status", status)
