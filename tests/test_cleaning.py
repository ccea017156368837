import math

import pytest

from cabledger.feeds import FARES, FEEDS, TRIPS
from cabledger.operators.audit import null_audit
from cabledger.operators.cleaning import (
    clean_fares,
    clean_trips,
    filter_complete_rows,
    incomplete_rows,
)
from cabledger.plans.layout import OutputPaths
from cabledger.plans.publish import publish_clean_feed
from cabledger.quality.nulls import quarantine
from cabledger.sources.audit_log import read_audit
from tests.rows import (
    count_values,
    fare,
    make_fares_df,
    make_feed_df,
    settings,
    trip,
    make_trips_df,
)

ROW_FACTORIES = {TRIPS: trip, FARES: fare}
COUNT_COLUMNS = ("total_rows", "rows_removed", "removed_pct")


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_rejects_only_rows_with_nulls_in_required_columns(spark, feed):
    df = make_feed_df(
        spark, feed, [ROW_FACTORIES[feed](**{name: None}) for name in feed.columns]
    )
    assert set(count_values(incomplete_rows(df, feed), "missing_columns")) == set(
        feed.required
    )
    assert filter_complete_rows(df, feed).count() == len(feed.columns) - len(
        feed.required
    )


def test_implausible_values_are_not_treated_as_missing(spark):
    trips = make_trips_df(
        spark,
        trip(trip_distance=math.nan),
        trip(pickup_longitude=0, pickup_latitude=0),
        trip(trip_time_in_secs=-1),
        trip(hack_license=""),
    )
    fares = make_fares_df(
        spark, fare(total_amount=math.nan), fare(fare_amount=-math.inf)
    )
    assert clean_trips(trips).count() == 4
    assert count_values(clean_fares(fares), "to_drop") == {False: 2}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_audit_counts_only_rows_with_a_medallion(spark, ansi):
    cases = {
        1: ([{}] * 4, (4, 0, 0.0)),
        2: ([{}] * 3 + [{"vendor_id": None}], (4, 1, 25.0)),
        3: ([{}] * 3 + [{"medallion": None}], (3, 0, 0.0)),
        4: ([{"vendor_id": None}] * 2, (2, 2, 100.0)),
        5: ([{"medallion": None}] * 2, (0, 0, 0.0)),
        6: ([], (0, 0, 0.0)),
    }
    rows = [
        trip(month=month, **changes)
        for month, (row_changes, _) in cases.items()
        for changes in row_changes
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        audit = count_values(
            null_audit({TRIPS: make_trips_df(spark, *rows)}, cases),
            "file_number",
            *COUNT_COLUMNS
        )
    assert audit == {(str(month), *counts): 1 for month, (_, counts) in cases.items()}


def test_audit_can_count_every_row(spark):
    trips = make_trips_df(spark, trip(), trip(medallion=None))
    assert count_values(
        null_audit({TRIPS: trips}, counted="month"), *COUNT_COLUMNS
    ) == {(2, 1, 50.0): 1}


def test_audit_zero_fills_months_missing_from_a_feed(spark):
    feeds = {
        TRIPS: make_trips_df(spark, trip(month=1)),
        FARES: make_fares_df(spark, fare(month=2)),
    }
    assert set(
        count_values(null_audit(feeds), "file", "file_number", "total_rows")
    ) == {
        ("trip_data", "1", 1),
        ("trip_data", "2", 0),
        ("trip_fare", "1", 0),
        ("trip_fare", "2", 1),
    }


def test_rerun_overwrites_only_affected_partitions_and_audit_rows(spark, tmp_path):
    output = OutputPaths(str(tmp_path))
    publish_clean_feed(make_fares_df(spark, fare()), FARES, output)
    publish_clean_feed(
        make_trips_df(spark, trip(), trip(month=2), trip(month=2)), TRIPS, output
    )
    published_df = publish_clean_feed(
        make_trips_df(spark, trip(month=2, vendor_id=None)), TRIPS, output
    )
    assert count_values(published_df, "month") == {1: 1}
    assert count_values(
        read_audit(spark, output.audit), "file", "file_number", "rows_removed"
    ) == {
        ("trip_fare", "1", 0): 1,
        ("trip_data", "1", 0): 1,
        ("trip_data", "2", 1): 1,
    }


def test_quarantine_retains_full_rows_until_source_file_is_fixed(spark, tmp_path):
    fares = make_fares_df(
        spark, fare(), fare(medallion=None, tip_amount=None, payment_type="CASH")
    )
    quarantined_df = quarantine(fares, FARES, str(tmp_path))
    assert count_values(quarantined_df, "payment_type", "missing_columns") == {
        ("CASH", "medallion,tip_amount"): 1
    }
    assert quarantine(make_fares_df(spark, fare()), FARES, str(tmp_path)).isEmpty()
