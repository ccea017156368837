"""Forecasts of city-wide trips per slot, using a weekly seasonal profile scaled to recent demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    sqrt,
    unix_date,
    when,
)

from cabledger.feeds import TRIPS
from cabledger.functions.clock import MICROS_PER_MINUTE, to_date, from_micros, to_micros
from cabledger.functions.slots import SLOT_MINUTES, SLOTS_PER_DAY, slot_start
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.workspace import truncate_lineage

HORIZON_DAYS = 28
RECENT_WEEKS = 8
# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_WEEKS = 52
# A slot's count is capped at this multiple of its median, plus an allowance for low-volume slots.
OUTLIER_FACTOR = 2.0
OUTLIER_MIN_TRIPS = 5.0
# Minimum number of non-empty slots in a week, as a fraction of the best-covered week's. Weeks
# below it reflect a feed outage or bad timestamps rather than real demand.
MIN_COVERAGE = 0.25

# Each slot's mean is shrunk towards the daily profile shared by all days, with this weight in weeks.
_PRIOR_WEEKS = 4

# Adding this to a count before taking the square root approximately stabilizes its variance.
_ANSCOMBE_OFFSET = 3 / 8

_SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY
_SLOT_MICROS = SLOT_MINUTES * MICROS_PER_MINUTE


def _build_slot_series(counts: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``slot_of_week`` and ``trips`` to the given slots, filling missing counts with zero."""
    return slots.join(counts, "slot", "left").selectExpr(
        *slots.columns,
        f"pmod(slot, {_SLOTS_PER_WEEK}) AS slot_of_week",
        "coalesce(trips, 0) AS trips",
    )


def _get_covered_slots(counts: DataFrame, start: int, min_coverage: float) -> DataFrame:
    """Return each ``slot`` of the weeks before ``start`` that meet ``min_coverage``.

    Slots begin at the first trip in those weeks. ``age`` counts weeks back from the latest one.
    """
    weeks = (
        counts.filter(col("slot") < start)
        .groupBy(expr(f"({start} - 1 - slot) div {_SLOTS_PER_WEEK}").alias("week"))
        .agg(count("*").alias("filled"), F.min("slot").alias("first"))
    )
    # Unpartitioned windows are safe here because there is only one row per week.
    return (
        weeks.withColumn("fullest", expr("max(filled) OVER ()"))
        .filter(col("filled") >= min_coverage * col("fullest"))
        .selectExpr(
            "week - min(week) OVER () AS age",
            f"greatest({start} - (week + 1) * {_SLOTS_PER_WEEK}, min(first) OVER ()) AS first",
            f"{start} - week * {_SLOTS_PER_WEEK} - 1 AS last",
        )
        .selectExpr("explode(sequence(first, last)) AS slot", "age")
    )


def _estimate_weekly_profile(
    history: DataFrame,
    half_life_weeks: float,
    outlier_factor: float,
    outlier_min_trips: float,
) -> DataFrame:
    """Return a ``forecast`` for each ``slot_of_week`` present in the history."""
    age = col("age")
    slot_window = Window.partitionBy("slot_of_week")
    in_upper_half = 2 * F.sum("weight").over(slot_window.orderBy("trips")) >= F.sum(
        "weight"
    ).over(slot_window)
    weighted_median = F.min(when(col("in_upper_half"), col("trips"))).over(slot_window)
    slot_stats = (
        history.withColumn("weight", F.pow(0.5, age / half_life_weeks))
        .withColumn("in_upper_half", in_upper_half)
        # Cap outliers so that a one-off event or stuck meter isn't forecast to recur every week.
        .withColumn(
            "trips",
            least("trips", weighted_median * outlier_factor + outlier_min_trips),
        )
        .groupBy("slot_of_week")
        .agg(
            F.sum("weight").alias("weeks"),
            expr("sum(weight * trips) / sum(weight) AS usual"),
            avg(when(age < RECENT_WEEKS, col("trips"))).alias("recent"),
        )
    )
    # These windows are small: they contain at most one week of slots.
    day_mean = f"avg(usual) OVER (PARTITION BY slot_of_week div {SLOTS_PER_DAY})"
    time_mean = f"avg(usual) OVER (PARTITION BY slot_of_week % {SLOTS_PER_DAY})"
    prior_mean = f"try_divide({day_mean} * {time_mean}, avg(usual) OVER ())"
    level = "try_divide(sum(recent) OVER (), sum(usual) OVER ())"
    smoothed_mean = (
        f"(weeks * usual + {_PRIOR_WEEKS} * {prior_mean}) / (weeks + {_PRIOR_WEEKS})"
    )
    return slot_stats.selectExpr(
        "slot_of_week", f"{level} * {smoothed_mean} AS forecast"
    )


def _count_trips_per_slot(trips: DataFrame) -> DataFrame:
    """Count complete ``trips`` per non-empty ``slot`` and record the ``latest`` pickup time."""
    slot_number = call_function(
        "div", to_micros(slot_start("pickup_datetime")), lit(_SLOT_MICROS)
    )
    return truncate_lineage(
        filter_complete_rows(trips, TRIPS)
        .groupBy(slot_number.alias("slot"))
        .agg(count("*").alias("trips"), F.max("pickup_datetime").alias("latest"))
    )


def _get_slot_range(last_day: int | None, days: int) -> range:
    """Return the slots of ``days`` days ending on epoch day ``last_day``; empty if it is None."""
    if last_day is None:
        return range(0)
    return range((last_day + 1 - days) * SLOTS_PER_DAY, (last_day + 1) * SLOTS_PER_DAY)


def _forecast_slots(
    counts: DataFrame,
    horizon: range,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    outlier_factor: float = OUTLIER_FACTOR,
    outlier_min_trips: float = OUTLIER_MIN_TRIPS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return actual ``trips`` per horizon slot and a ``forecast`` based on pre-horizon data."""
    history = _build_slot_series(
        counts, _get_covered_slots(counts, horizon.start, min_coverage)
    )
    weekly_profile = _estimate_weekly_profile(
        history, half_life_weeks, outlier_factor, outlier_min_trips
    )
    return (
        _build_slot_series(
            counts, counts.sparkSession.range(horizon.start, horizon.stop).toDF("slot")
        )
        .join(weekly_profile, "slot_of_week", "left")
        .select(
            from_micros(col("slot") * _SLOT_MICROS).alias("slot_start"),
            "trips",
            coalesce("forecast", lit(0.0)).alias("forecast"),
        )
    )


def backtest_forecast(
    trips: DataFrame,
    days: int = HORIZON_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    outlier_factor: float = OUTLIER_FACTOR,
    outlier_min_trips: float = OUTLIER_MIN_TRIPS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return actual ``trips`` and a ``forecast`` for each slot of the last ``days`` days.

    The forecast uses only data before this holdout period and is 0 for slots without history.
    Weeks below ``min_coverage`` are excluded, so outages and bad timestamps don't lower it.
    """
    counts = _count_trips_per_slot(trips)
    horizon = _get_slot_range(
        counts.agg(unix_date(to_date(F.max("latest")))).first()[0], days
    )
    return _forecast_slots(
        counts,
        horizon,
        half_life_weeks,
        outlier_factor,
        outlier_min_trips,
        min_coverage,
    )


def _get_covered_days(counts: DataFrame) -> DataFrame:
    """Return each ``day`` that meets ``MIN_COVERAGE``, measured the same way as for weeks."""
    slots_per_day = counts.groupBy(
        floor(col("slot") / SLOTS_PER_DAY).alias("day")
    ).count()
    max_slots = slots_per_day.agg(F.max("count")).first()[0] or 0
    return slots_per_day.filter(col("count") >= MIN_COVERAGE * max_slots).select("day")


def _anscombe_transform(count_col: str) -> Column:
    return sqrt(col(count_col) + _ANSCOMBE_OFFSET)


def forecast_with_intervals(
    trips: DataFrame, days: int = HORIZON_DAYS, chance: float = 0.9
) -> DataFrame:
    """Return a ``forecast`` per ``slot_start`` for the ``days`` days after the feed ends.

    ``low`` and ``high`` bound a prediction interval with approximate coverage probability
    ``chance``. It is calibrated on the residuals of a backtest over the last ``days`` days.
    Residuals are measured on a square-root scale, so the interval is wider for high-volume slots.

    Days below ``MIN_COVERAGE`` are ignored when finding the end of the feed and computing
    residuals, so a meter with a wrong clock has no effect. A short history gives wide intervals,
    and empty input gives an empty result.
    """
    if not 0 < chance < 1:
        raise ValueError("chance must lie between 0 and 1.")
    counts = _count_trips_per_slot(trips)
    covered_days = _get_covered_days(counts)
    holdout = _get_slot_range(covered_days.agg(F.max("day")).first()[0], days)
    backtest_df = _forecast_slots(counts, holdout).withColumn(
        "day", unix_date(to_date("slot_start"))
    )
    abs_residual = F.abs(_anscombe_transform("trips") - _anscombe_transform("forecast"))
    margin = (
        backtest_df.join(covered_days, "day")
        .agg(percentile(abs_residual, chance))
        .first()[0]
        or 0.0
    )
    low, high = (
        F.round(
            greatest(_anscombe_transform("forecast") + delta, lit(0.0)) ** 2
            - _ANSCOMBE_OFFSET
        ).cast("long")
        for delta in (-margin, margin)
    )
    forecast_df = _forecast_slots(
        counts, range(holdout.stop, holdout.stop + len(holdout))
    )
    return forecast_df.select(
        "slot_start", "forecast", low.alias("low"), high.alias("high")
    )
