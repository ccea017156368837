import pytest

from cabledger.feeds import FARES, TRIPS
from cabledger.quality.drift import classify_deliveries, compute_distribution_drift
from tests.rows import count_values, fare, make_fares_df, trip, make_trips_df


def test_classifies_deliveries_by_drop_rate_and_row_count(spark):
    row_counts = {1: 10, 2: 10, 3: 10, 4: 4, 5: 21}
    original = make_fares_df(
        spark, *(fare(month=month) for month, n in row_counts.items() for _ in range(n))
    )
    resent = make_fares_df(
        spark, *[fare(month=2)] * 8, *[fare(month=2, medallion=None)] * 2
    )
    flagged = classify_deliveries({FARES: original}, {FARES: resent}).filter(
        "verdict <> 'ok'"
    )
    assert set(
        count_values(flagged, "file_number", "resent", "usual_rows", "verdict")
    ) == {
        ("4", False, 10, "short"),
        ("5", False, 10, "long"),
        ("2", True, 10, "heavy_loss"),
    }


def test_detects_distribution_drift_from_unit_change(spark):
    in_miles = [
        trip(month=month, trip_distance=miles)
        for month in (1, 2, 3)
        for miles in (1, 3, 7)
    ]
    in_metres = [trip(month=4, trip_distance=miles * 1609) for miles in (1, 3, 7)]
    drift = compute_distribution_drift(
        make_trips_df(spark, *in_miles, *in_metres, trip(vendor_id="NEW")), TRIPS
    )
    shifted_pct = {
        (row.vendor_id, row.measure, row.month): row.shifted_pct
        for row in drift.collect()
    }
    assert shifted_pct["VA", "trip_distance", 4] == pytest.approx(100)
    assert shifted_pct["VA", "trip_distance", 1] == pytest.approx(100 / 3)
    assert shifted_pct["VA", "trip_time_in_secs", 4] == 0
    assert shifted_pct["NEW", "trip_distance", 1] is None
