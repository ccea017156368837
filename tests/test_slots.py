from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from cabledger.functions.clock import (
    format_time_of_day,
    floor_to_multiple,
    from_micros,
    hour_floor,
    to_micros,
)
from cabledger.functions.slots import pickup_slot, slot_start
from cabledger.sources.tables import create_local_df
from tests.rows import settings

SLOT_OFFSET_BY_MINUTE = [0] * 8 + [15] * 13 + [30] * 15 + [45] * 15 + [60] * 9


def times(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "time timestamp_ntz")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("day", [datetime(2024, 3, 10), datetime(1969, 12, 31)])
def test_time_functions_for_every_minute_across_time_zones(spark, zone, day):
    timestamps = [
        day + timedelta(minutes=minute, seconds=59.5) for minute in range(1440)
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        rows = (
            times(spark, *timestamps)
            .select(
                "time",
                hour_floor("time"),
                slot_start("time"),
                pickup_slot("time"),
                format_time_of_day("time"),
                to_micros("time"),
                from_micros(to_micros("time")),
            )
            .collect()
        )
    assert sorted(row.time for row in rows) == timestamps
    for timestamp, hour, start, label, time_of_day, micros, round_tripped in rows:
        assert hour == timestamp.replace(minute=0, second=0, microsecond=0)
        assert start == hour + timedelta(
            minutes=SLOT_OFFSET_BY_MINUTE[timestamp.minute]
        )
        assert (label, time_of_day) == (f"{start:%H:%M}", f"{timestamp:%H:%M}")
        assert micros == (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert round_tripped == timestamp


def test_last_slot_of_year_rolls_over_to_next_year(spark):
    year_end_df = times(spark, datetime(2024, 12, 31, 23, 51))
    assert tuple(
        year_end_df.select(slot_start("time"), pickup_slot("time")).first()
    ) == (
        datetime(2025, 1, 1),
        "00:00",
    )


def test_null_timestamp_returns_null(spark):
    result_df = times(spark, None).select(
        slot_start("time"), pickup_slot("time"), format_time_of_day("time")
    )
    assert tuple(result_df.first()) == (None, None, None)


def test_custom_bands_use_first_match_and_return_null_for_gaps(spark):
    bands = [(0, 29, 0), (20, 49, 30)]
    timestamps_df = times(
        spark, *(datetime(2024, 1, 1, 9, minute) for minute in (25, 30, 50))
    )
    labels = timestamps_df.orderBy("time").select(pickup_slot("time", bands)).collect()
    assert [label for (label,) in labels] == ["09:00", "09:30", None]


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    rows = spark.range(-4, 4).select(floor_to_multiple(col("id"), 3)).collect()
    assert [value for (value,) in rows] == [-6, -3, -3, -3, 0, 0, 0, 3]
