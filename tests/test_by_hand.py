"""Tie-breaking and boundary tests for checks and reports, hand-computed on synthetic rows."""

import math
from datetime import date

from cabledger.feeds import FARES
from cabledger.quality import csv_checks, matching, plausibility
from cabledger.reports import demand, places, revenue, workforce
from cabledger.sources.tables import LINE_SCHEMA, create_local_df
from tests.rows import (
    at,
    count_values,
    to_csv_line,
    fare,
    make_fares_df,
    trip,
    make_trips_df,
)


def make_fare_lines(spark, *texts, file_name="trip_fare_1.csv"):
    return create_local_df(
        spark, [(file_name, n, text) for n, text in enumerate(texts, 1)], LINE_SCHEMA
    )


def rides(spark, *changes):
    """Build matching trip and fare DataFrames with a distinct medallion for each ride."""
    trips, fares = (
        [
            make_row(**{"medallion": f"CAB{n}", **overrides})
            for n, overrides in enumerate(changes)
        ]
        for make_row in (trip, fare)
    )
    return make_trips_df(spark, *trips), make_fares_df(spark, *fares)


def test_detects_malformed_lines(spark):
    def make_line(**changes):
        return to_csv_line(fare(**changes), FARES)

    lines = make_fare_lines(
        spark,
        "",
        make_line() + ",extra",
        " ",
        make_line(payment_type='"A,B"', tip_amount=None),
        make_line(surcharge="n/a"),
        make_line(fare_amount="$12", total_amount="?"),
        "CAB,ANA",
        make_line(medallion='"ab\\"', hack_license='"a""b,c"'),
        make_line(medallion='"ab\\"', hack_license='"a""b,c"', tolls_amount="x"),
    )
    columns = "line_no", "cell_count", "first_bad_column", "rejected"
    assert set(count_values(csv_checks.damaged_lines(lines, FARES), *columns)) == {
        (2, 12, None, False),
        (5, 11, "surcharge", False),
        (6, 11, "fare_amount", True),
        (7, 2, None, True),
        (9, 11, "tolls_amount", False),
    }


def test_detects_header_drift(spark):
    columns = list(FARES.columns)
    headers = {
        "trip_fare_1.csv": [f" {name.upper()} " for name in columns],
        "trip_fare_2.csv": [*columns[:4], "Paid By ", *columns[5:10]],
        "trip_fare_3.csv": [*columns, "note"],
        "trip_fare_4.csv.bak": ["stray"],
    }
    lines = create_local_df(
        spark, [(n, 1, ",".join(h)) for n, h in headers.items()], LINE_SCHEMA
    )
    assert set(map(tuple, csv_checks.detect_header_drift(lines, FARES).collect())) == {
        ("trip_fare_2.csv", 5, "payment_type", "Paid By"),
        ("trip_fare_2.csv", 11, "total_amount", None),
        ("trip_fare_3.csv", 12, None, "note"),
    }


def test_unmatched_rows_get_first_applicable_reason(spark):
    trips = [trip(medallion=cab) for cab in ("PAID", "BOTH", "LATE", "NONE", "NONE")]
    fares = [
        fare(medallion="PAID"),
        fare(medallion="BOTH", tip_amount=None),
        fare(medallion="BOTH", month=2),
        fare(medallion="LATE", month=2),
        fare(medallion="NONE", month=2, tip_amount=None),
    ]
    unmatched_df = matching.unmatched_rows(
        make_trips_df(spark, *trips), make_fares_df(spark, *fares)
    )
    assert count_values(unmatched_df, "file", "medallion", "reason") == {
        ("trip_data", "BOTH", "partner_incomplete"): 1,
        ("trip_data", "LATE", "other_month"): 1,
        ("trip_data", "NONE", "no_partner"): 2,
        ("trip_fare", "BOTH", "other_month"): 1,
        ("trip_fare", "LATE", "other_month"): 1,
    }


def test_fuzzy_match_ranks_by_time_gap_pickup_time_month_then_highest_total(spark):
    candidates = {
        "A": [(-60, 1, 1)],
        "B": [(61, 1, 1)],
        "C": [(5, 1, 1), (-6, 1, 2)],
        "D": [(5, 1, 1), (-5, 2, 2)],
        "E": [(0, 3, 9), (0, 2, 3)],
        "F": [(1, 1, 4), (1, 1, math.nan)],
    }
    fares = [
        fare(
            medallion=f" {cab.lower()}",
            pickup_datetime=at(seconds=offset),
            month=month,
            total_amount=total,
        )
        for cab, cab_candidates in candidates.items()
        for offset, month, total in cab_candidates
    ]
    trips = make_trips_df(spark, *(trip(medallion=cab) for cab in [*candidates, "A"]))
    matched_df = matching.fuzzy_match_fares(trips, make_fares_df(spark, *fares))
    totals = matched_df.selectExpr("medallion", "string(total_amount) AS total")
    assert sorted(map(tuple, totals.collect())) == [
        ("A", "1.0"),
        ("C", "1.0"),
        ("D", "2.0"),
        ("E", "3.0"),
        ("F", "NaN"),
    ]


def test_fare_at_iqr_bound_is_not_an_outlier(spark):
    # Q1 and Q3 are the 4th and 10th of these 13 values (10 and 12), so the bounds are 4 and 18.
    amounts = [3.5, 4, 10, 10, 11, 11, 11, 11, 12, 12, 18, 18.5, 18.5]
    changes = [
        {"fare_amount": a, "trip_distance": 30 + 9 * n} for n, a in enumerate(amounts)
    ]
    excluded = [
        {"fare_amount": 99, "trip_distance": miles} for miles in (29.9, 0, math.nan)
    ]
    outliers_df = plausibility.fare_outliers(*rides(spark, *changes, *excluded))
    assert count_values(outliers_df, "fare_amount", "mile_band", "q1", "q3") == {
        (3.5, 30, 10, 12): 1,
        (18.5, 30, 10, 12): 2,
    }


def test_rolling_window_spans_seven_calendar_days(spark):
    fare_totals = [(0, 1), (0, 2), (6, 10), (7, 100), (7, math.inf), (20, 1_000)]
    changes = [
        {"pickup_datetime": at(days=day), "total_amount": total}
        for day, total in fare_totals
    ]
    assert sorted(
        row[1:]
        for row in revenue.compute_daily_trend(*rides(spark, *changes)).collect()
    ) == [
        (date(2024, 1, 15), 2, 3, 3, 3, 0),
        (date(2024, 1, 21), 1, 10, 13, 13, 0),
        (date(2024, 1, 22), 1, 100, 110, 113, 2),
        (date(2024, 2, 4), 1, 1_000, 1_000, 1_113, 0),
    ]


def test_weekly_profile_counts_days_without_trips_and_wraps_at_midnight(spark):
    # The 15th is a Monday. The last ride (Sunday the 28th, 23:55) rounds up to a third Monday.
    times = [
        at(),
        at(minutes=7),
        at(days=7),
        at(days=1),
        at(days=13, hours=11, minutes=55),
    ]
    profile_df = demand.compute_weekly_profile(
        *rides(spark, *({"pickup_datetime": time} for time in times))
    )
    assert sorted(map(tuple, profile_df.collect())) == [
        (1, "00:00", 1, 3, 1 / 3, 1),
        (1, "12:00", 3, 3, 1.0, 2),
        (2, "12:00", 1, 2, 0.5, 1),
    ]


def test_retention_uses_calendar_months_and_counts_returning_drivers(spark):
    days = {"ANA": [-15, -15, -14], "BO": [-45, 17], "CY": [16]}
    trips = [
        trip(hack_license=driver, pickup_datetime=at(days=n))
        for driver in days
        for n in days[driver]
    ]
    assert sorted(
        map(
            tuple,
            workforce.compute_cohort_retention(make_trips_df(spark, *trips)).collect(),
        )
    ) == [
        (date(2023, 12, 1), 0, 2, 2, 100.0),
        (date(2023, 12, 1), 1, 1, 2, 50.0),
        (date(2023, 12, 1), 2, 1, 2, 50.0),
        (date(2024, 1, 1), 0, 1, 1, 100.0),
    ]


def test_wait_ends_strictly_after_dropoff_and_within_two_hours(spark):
    next_pickups = {
        "A": [0, 100, 200],
        "B": [7_200],
        "C": [7_201],
        "D": [300],
        "E": [400],
    }
    null_fields = {"dropoff_datetime": None, "vendor_id": None}
    trips = [trip(hack_license=driver) for driver in next_pickups] + [
        trip(
            hack_license=driver, pickup_datetime=at(seconds=600 + offset), **null_fields
        )
        for driver, offsets in next_pickups.items()
        for offset in offsets
    ]
    (actual,) = places.compute_waits_by_cell(make_trips_df(spark, *trips)).collect()
    assert tuple(actual) == (-7396, 4077, 5, 4, 2_000, 350)
