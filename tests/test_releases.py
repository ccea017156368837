"""Test ride repair, the anonymised open data release and driver cab history on synthetic data."""

import math
import random
from datetime import datetime
from itertools import groupby

import pytest

from cabledger.operators.merge import merge_rides
from cabledger.plans.cab_history import CabHistory
from cabledger.plans.layout import OutputPaths
from cabledger.plans.open_data import publish_anonymised_rides
from cabledger.plans.repair import publish_repaired, read_repair_log
from tests.rows import (
    at,
    count_values,
    fare,
    make_fares_df,
    get_file_mtimes,
    trip,
    make_trips_df,
)


def test_repair_fills_only_values_derivable_from_source_data(spark, tmp_path):
    cases = {
        "WHOLE": ({}, {}),
        "DURATION": ({"trip_time_in_secs": None}, {}),
        "PICKUP": ({"pickup_datetime": None}, {}),
        "TOO LONG": (
            {"trip_time_in_secs": None, "dropoff_datetime": at(seconds=21_601)},
            {},
        ),
        "TIP": ({}, {"tip_amount": None, "total_amount": 11.125}),
        "TOTAL": ({}, {"total_amount": None}),
        "TWO GAPS": ({}, {"total_amount": None, "surcharge": None}),
        "NAN": ({}, {"total_amount": None, "surcharge": math.nan}),
        "VENDOR": ({}, {"vendor_id": None}),
        "TWO VENDORS": ({}, {"vendor_id": None}),
    }
    trips = [trip(medallion=cab, **overrides) for cab, (overrides, _) in cases.items()]
    trips.append(trip(medallion="TWO VENDORS", vendor_id="VB"))
    fares = [fare(medallion=cab, **overrides) for cab, (_, overrides) in cases.items()]
    output = OutputPaths(str(tmp_path))
    for _ in range(2):
        repaired_df = publish_repaired(
            make_trips_df(spark, *trips), make_fares_df(spark, *fares), output
        )
    columns = "medallion", "trip_time_in_secs", "repaired"
    assert count_values(
        repaired_df.selectExpr(*columns, "string(tip_amount) AS tip"), *columns, "tip"
    ) == {
        ("WHOLE", 600, False, "2.0"): 1,
        ("TIP", 600, True, "0.13"): 1,
        **{
            (cab, 600, True, "2.0"): 1
            for cab in ("DURATION", "PICKUP", "TOTAL", "VENDOR")
        },
    }
    assert sorted(map(tuple, read_repair_log(spark, output).collect())) == [
        ("trip_data", 2, 1, 1),
        ("trip_fare", 3, 3, 1),
    ]


def test_anonymisation_generalises_rides_until_groups_have_five_drivers(
    spark, tmp_path
):
    def make_driver_rides(count, time_fn, **location):
        return [
            dict(hack_license=f"D{n}", pickup_datetime=time_fn(n), **location)
            for n in range(count)
        ]

    rides = [
        *make_driver_rides(5, lambda n: at(minutes=n)),
        *make_driver_rides(4, lambda n: at(hours=1 + n)) * 2,
        *make_driver_rides(5, lambda n: at(days=1, hours=n)),
        {
            "hack_license": "FIFTH",
            "pickup_datetime": at(days=9),
            "pickup_longitude": -73.91,
        },
        *make_driver_rides(4, lambda n: at(days=40)),
        *make_driver_rides(5, lambda n: at(days=2), pickup_latitude=0),
    ]
    feeds = make_trips_df(spark, *(trip(**r) for r in rides)), make_fares_df(
        spark, *(fare(**r) for r in rides)
    )
    anonymised_df = publish_anonymised_rides(merge_rides(*feeds), str(tmp_path))
    assert count_values(anonymised_df, "level", "period_start", "cell_x", "cell_y") == {
        (1, at(), -7398, 4075): 5,
        (2, datetime(2024, 1, 16), -7398, 4075): 5,
        (3, datetime(2024, 1, 1), -740, 407): 17,
        (4, None, None, None): 9,
    }
    assert spark.read.parquet(str(tmp_path)).columns == anonymised_df.columns


@pytest.mark.parametrize(
    "loads",
    [
        [[1], [2], [2], [3], [2]],
        [range(1, 11), [10], [5], [11], [10]],
        [[3], [1], [2, 3]],
    ],
    ids=["ascending", "part of a load again", "out of order"],
)
def test_incremental_cab_history_with_late_trips_matches_full_rebuild(
    spark, tmp_path, loads
):
    rng = random.Random(0)
    rows = [
        trip(
            hack_license=rng.choice(["ANA", "BO", "CY"]),
            medallion=rng.choice("XXXYZ"),
            pickup_datetime=at(hours=5 * rng.randrange(20 * month)),
            month=month,
        )
        for month in sorted({month for batch in loads for month in batch})
        for _ in range(45)
    ]
    history = CabHistory(str(tmp_path))
    loaded_months = set()
    for batch in loads:
        mtimes_before = get_file_mtimes(tmp_path)
        history.add_files(
            make_trips_df(spark, *(row for row in rows if row["month"] in batch))
        )
        assert (get_file_mtimes(tmp_path) == mtimes_before) == loaded_months.issuperset(
            batch
        )
        loaded_months.update(batch)

    expected = []
    for driver in ("ANA", "BO", "CY"):
        pickups = [
            (r["pickup_datetime"], r["medallion"])
            for r in rows
            if r["hack_license"] == driver
        ]
        deduplicated_pickups = sorted(dict(sorted(pickups, reverse=True)).items())
        runs = [
            list(run)
            for _, run in groupby(deduplicated_pickups, key=lambda pickup: pickup[1])
        ]
        end_times = [*(run[0][0] for run in runs[1:]), None]
        expected += [
            (driver, run[0][1], run[0][0], end, len(run))
            for run, end in zip(runs, end_times)
        ]
    history_df = history.read(spark).orderBy("hack_license", "valid_from")
    assert list(map(tuple, history_df.collect())) == expected


def test_corrected_file_removes_stale_history_periods(spark, tmp_path):
    history = CabHistory(str(tmp_path))
    incorrect_trips = [trip(medallion="Y", pickup_datetime=at(hours=1), month=2)]
    incorrect_trips += [trip(hack_license="BO", month=2)]
    history.add_files(
        make_trips_df(
            spark, trip(), trip(pickup_datetime=at(hours=2)), *incorrect_trips
        )
    )
    assert history.read(spark).count() == 4
    history.add_files(make_trips_df(spark, trip(pickup_datetime=at(hours=3), month=2)))
    assert history.read(spark).collect() == [("ANA", "CAB", at(), None, 3)]
