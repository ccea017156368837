"""Test driver redaction, warehouse loads and trailing ride history on synthetic data."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cabledger import workspace
from cabledger.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR
from cabledger.operators.merge import merge_rides
from cabledger.operators.trailing import TrailingSum, compute_trailing_sums
from cabledger.plans import recent_history
from cabledger.plans import warehouse as star
from cabledger.plans.layout import OutputPaths
from cabledger.plans.publish import publish_rides, read_rides
from cabledger.plans.recent_history import publish_with_history
from cabledger.plans.retention import redact_departed_drivers
from cabledger.sources.tables import create_local_df
from tests.rows import (
    at,
    count_values,
    fare,
    make_fares_df,
    get_file_mtimes,
    count_shuffled_rows,
    trip,
    make_trips_df,
)


def make_feeds(spark, *overrides):
    """Return trip and fare DataFrames, each with one row per dict of column overrides."""
    trips, fares = (
        [make_row(**override) for override in overrides] for make_row in (trip, fare)
    )
    return make_trips_df(spark, *trips), make_fares_df(spark, *fares)


def make_ride_overrides(*rides):
    return [
        {"month": month, "hack_license": driver, "medallion": cab}
        for month, driver, cab in rides
    ]


def test_redaction_rewrites_only_partitions_with_departed_drivers(spark, tmp_path):
    output = OutputPaths(str(tmp_path))
    rides = make_ride_overrides(
        (1, "GONE", "X"), (1, "", "X"), (1, "ANA", "X"), (2, "BO", "Y")
    )
    rides += make_ride_overrides((4, "GONE", "Y"), (7, "BO", "Y"), (30, "ANA", "X"))
    publish_rides(*make_feeds(spark, *rides, {"month": 31, "tip_amount": None}), output)
    assert redact_departed_drivers(spark, output) == []
    mtimes_before = get_file_mtimes(tmp_path)

    assert redact_departed_drivers(spark, output, retention_months=2) == [1, 4]
    assert count_values(
        read_rides(spark, output), "month", "hack_license", "medallion"
    ) == {
        (1, None, None): 2,
        (1, "ANA", "X"): 1,
        (2, "BO", "Y"): 1,
        (4, None, None): 1,
        (7, "BO", "Y"): 1,
        (30, "ANA", "X"): 1,
    }
    mtimes_after = get_file_mtimes(tmp_path)
    data_files = [path for path in mtimes_after if path.endswith(".parquet")]
    rewritten = {
        Path(path).parent.name
        for path in data_files
        if mtimes_before.get(path) != mtimes_after[path]
    }
    assert rewritten == {"month=1", "month=4"}
    assert all(
        "GONE" not in pq.read_table(path)["hack_license"].to_pylist()
        for path in data_files
    )

    assert redact_departed_drivers(spark, output, retention_months=2) == []
    assert get_file_mtimes(tmp_path) == mtimes_after


@pytest.mark.parametrize("max_broadcast_rows", [1_000, 0])
def test_surrogate_keys_are_stable_across_failures_reloads_and_late_months(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = make_ride_overrides(
        (2, "b", "X"), (3, "a", "X"), (3, "B", ""), (3, "b", "X"), (4, "", "Y")
    )
    rides_df = merge_rides(
        *make_feeds(spark, *rows, *make_ride_overrides((4, "a", "X"), (1, "b", "Z")))
    )
    warehouse = star.Warehouse(str(tmp_path))
    warehouse.load(rides_df, [2, 3])
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if ".parquet" in path
    }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star, "write_months", lambda *_: 1 / 0)
        warehouse.load(rides_df, [4])
    warehouse.load(rides_df, [4])
    warehouse.load(rides_df, [1, 4])

    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    drivers, cabs = (
        dimension.read(spark).collect()
        for dimension in (warehouse.drivers, warehouse.cabs)
    )
    assert sorted(drivers) == [(1, "b", 2), (2, "B", 3), (3, "a", 3), (4, "", 4)]
    assert sorted(cabs) == [(1, "X", 2), (2, "", 3), (3, "Y", 4), (4, "Z", 1)]
    facts_df = spark.read.parquet(f"{tmp_path}/facts")
    assert not {"medallion", "hack_license"} & set(facts_df.columns)
    columns = "month", "hack_license", "medallion"
    assert count_values(warehouse.rides(spark), *columns) == count_values(
        rides_df, *columns
    )


def test_trailing_sums_match_brute_force(spark):
    rng = random.Random(0)

    def random_key_and_time():
        return rng.choice("aaab"), rng.randrange(
            -90, 90
        ) * MICROS_PER_HOUR + rng.choice([0, 0, -1, 1, 77])

    events = [
        (*random_key_and_time(), rng.choice([1.0, 2.5, -4.0])) for _ in range(500)
    ] + [("a", 5, 1e30)]
    probes = [random_key_and_time() for _ in range(400)] + [("c", 0)]
    windows = {"six_hours": 6 * MICROS_PER_HOUR, "two_days": 2 * MICROS_PER_DAY}
    results = compute_trailing_sums(
        create_local_df(spark, probes, "key string, time long"),
        create_local_df(spark, events, "key string, time long, value double"),
        ["key"],
        **{
            name: TrailingSum(col("value"), duration)
            for name, duration in windows.items()
        },
    ).collect()
    assert sorted(row[:2] for row in results) == sorted(set(probes))
    for row in results:
        for name, duration in windows.items():
            window_values = (
                v
                for key, t, v in events
                if key == row.key and 0 < row.time - t <= duration
            )
            assert row[name] == sum(window_values)


def test_history_includes_ride_after_dropoff_until_window_expires(spark, tmp_path):
    # The first ride ends at 12:10. The probe rides do not contribute to the history.
    probe_times = {
        "under way": at(minutes=5),
        "at the end": at(minutes=10),
        "an hour on": at(hours=1, minutes=10),
        "a week on": at(days=7, minutes=10),
        "30 days on": at(days=30, minutes=10),
        "too late": at(days=30, minutes=10, microseconds=1),
    }
    probes = [
        {"medallion": name, "pickup_datetime": time, "fare_amount": math.nan}
        for name, time in probe_times.items()
    ]
    probes += [{**probes[2], "medallion": "no fix", "pickup_latitude": 0}]
    probes += [{**probes[2], "medallion": "next cell", "pickup_longitude": -73.980001}]
    earlier_rides = [{"month": 9}, {"month": 9}, {"month": 8, "trip_time_in_secs": 0}]
    rides_df = merge_rides(*make_feeds(spark, *earlier_rides, *probes))
    published_df = publish_with_history(rides_df, str(tmp_path), [1])
    assert {row.medallion: row[-4:] for row in published_df.collect()} == {
        "under way": (0, None, 0, None),
        "at the end": (0, None, 0, None),
        "an hour on": (4, 10, 4, 10),
        "a week on": (4, 10, 0, 10),
        "30 days on": (4, 10, 0, None),
        "too late": (0, None, 0, None),
        "no fix": (4, 10, None, None),
        "next cell": (4, 10, 0, None),
    }


def test_trailing_sums_with_passthrough_columns_handle_time_buckets_and_skew(spark):
    rng = random.Random(1)

    def random_key_and_time():
        return rng.choice("aab"), rng.randrange(
            -600, 600
        ) * MICROS_PER_HOUR + rng.choice([0, 0, -1, 1])

    events = [(*random_key_and_time(), rng.randint(1, 9)) for _ in range(2_000)] + [
        ("a", 0, 1)
    ] * 5_000
    probes = [
        (*probe, n)
        for n, probe in enumerate([random_key_and_time() for _ in range(300)] * 2)
    ]
    windows = {"hour": MICROS_PER_HOUR, "long_day": 25 * MICROS_PER_HOUR}
    results = compute_trailing_sums(
        create_local_df(spark, probes, "key string, time long, n long"),
        create_local_df(spark, events, "key string, time long, value long"),
        ["key"],
        keep=["n"],
        **{
            name: TrailingSum(col("value"), duration)
            for name, duration in windows.items()
        },
    ).collect()
    assert sorted(row[:3] for row in results) == sorted(probes)
    for key, time, _, *totals in results:
        ages = [(time - t, value) for event_key, t, value in events if event_key == key]
        assert totals == [
            sum(v for age, v in ages if 0 < age <= duration)
            for duration in windows.values()
        ]


def test_each_history_shuffles_about_two_rows_per_ride(spark, tmp_path, monkeypatch):
    shuffle_counts = []

    def record_shuffle_count(df, *_):
        shuffle_counts.append(count_shuffled_rows(df, "time"))

    def store_spy(df, path):
        record_shuffle_count(df)
        return workspace.store(df, path)

    monkeypatch.setattr(recent_history, "write_months", record_shuffle_count)
    monkeypatch.setattr(recent_history, "store", store_spy)
    pickups = [{"pickup_datetime": at(minutes=97 * n)} for n in range(500)]
    publish_with_history(merge_rides(*make_feeds(spark, *pickups)), str(tmp_path), [1])
    assert 0 < sum(shuffle_counts) < 4.5 * len(pickups)


def test_rides_with_duplicate_join_key_keep_their_values_and_share_history(
    spark, tmp_path
):
    hot_key = {"pickup_datetime": at(minutes=20)}
    later_key = {"pickup_datetime": at(minutes=40)}
    missing_gps = {**hot_key, "pickup_latitude": 0}
    trips = [
        trip(),
        trip(**later_key),
        *[trip(**hot_key)] * 50,
        *[trip(**missing_gps)] * 50,
    ]
    fares = [
        fare(),
        fare(**later_key),
        *[fare(**hot_key, fare_amount=amount) for amount in (5.0, 15.0)] * 50,
    ]
    rides_df = merge_rides(make_trips_df(spark, *trips), make_fares_df(spark, *fares))
    published_df = publish_with_history(rides_df, str(tmp_path), [1])
    assert count_values(
        published_df, "pickup_datetime", *published_df.columns[-6:]
    ) == {
        (at(), 40.75, 10, 0, None, 0, None): 1,
        (at(minutes=20), 40.75, 5, 1, 10, 1, 10): 2_500,
        (at(minutes=20), 40.75, 15, 1, 10, 1, 10): 2_500,
        (at(minutes=20), 0, 5, 1, 10, None, None): 2_500,
        (at(minutes=20), 0, 15, 1, 10, None, None): 2_500,
        (at(minutes=40), 40.75, 10, 10_001, 10, 5_001, 10): 1,
    }
