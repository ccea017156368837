from datetime import datetime
from pathlib import Path

import pytest

from cabledger.feeds import FARES, TRIPS
from cabledger.plans import publish, resend
from cabledger.plans.layout import OutputPaths
from cabledger.plans.pacing import batch_months
from cabledger.sources.audit_log import read_audit
from cabledger.sources.monthly import read_months, write_months
from cabledger.sources.tables import create_local_df
from tests.rows import (
    count_values,
    fare,
    make_fares_df,
    get_file_mtimes,
    trip,
    make_trips_df,
)

SCHEMA = "note string, month int"
MONTHS = (1, 2, 3)


@pytest.fixture
def output(tmp_path):
    return OutputPaths(str(tmp_path))


@pytest.fixture
def first(spark):
    return {
        TRIPS: make_trips_df(spark, *(trip(month=month) for month in MONTHS)),
        FARES: make_fares_df(spark, *(fare(month=month) for month in MONTHS)),
    }


def test_write_months_overwrites_or_clears_only_requested_partitions(spark, tmp_path):
    path = str(tmp_path)
    write_months(
        create_local_df(spark, [("old", month) for month in MONTHS], SCHEMA),
        path,
        MONTHS,
    )
    mtimes_before = get_file_mtimes(tmp_path / "month=1")
    write_months(
        create_local_df(spark, [("new", 1), ("new", 2)], SCHEMA), path, [2, 3, 4]
    )
    assert set(count_values(read_months(spark, path, SCHEMA), "note", "month")) == {
        ("old", 1),
        ("new", 2),
    }
    assert get_file_mtimes(tmp_path / "month=1") == mtimes_before


def test_failed_write_preserves_existing_partitions(spark, tmp_path):
    path = str(tmp_path)
    write_months(create_local_df(spark, [("old", 1), ("old", 2)], SCHEMA), path, MONTHS)
    failing_df = spark.range(1, 3, numPartitions=2).selectExpr(
        "if(id = 2, raise_error('made up for the test'), 'new') AS note",
        "int(id) AS month",
    )
    with pytest.raises(Exception, match="made up for the test"):
        write_months(failing_df, path, MONTHS)
    assert count_values(read_months(spark, path, SCHEMA), "note") == {"old": 2}


def test_missing_table_reads_as_empty(spark, output):
    assert publish.read_rides(spark, output).collect() == []
    assert read_audit(spark, output.audit).collect() == []


def test_read_rides_scans_only_requested_partitions(spark, output, first):
    publish.publish_rides(first[TRIPS], first[FARES], output)
    rides_df = publish.read_rides(spark, output, [2, 40])
    assert {Path(path).parent.name for path in rides_df.inputFiles()} == {"month=2"}
    assert count_values(rides_df, "month") == {2: 1}


def test_months_can_be_published_independently(spark, output, first):
    publish.publish_months(first[TRIPS], first[FARES], output, [1])
    mtimes_before = get_file_mtimes(f"{output.merged}/month=1")
    publish.publish_months(first[TRIPS], first[FARES], output, [3])
    assert count_values(publish.read_rides(spark, output), "month") == {1: 1, 3: 1}
    assert get_file_mtimes(f"{output.merged}/month=1") == mtimes_before


def test_batch_months_groups_small_months_and_isolates_large_ones():
    month_sizes = {5: 1, 1: 4, 2: 6, 3: 99, 4: 0, 6: 1}
    assert list(batch_months(month_sizes, 10)) == [[1, 2], [3], [4, 5, 6]]
    assert list(batch_months(month_sizes, 1000, max_months=4)) == [[1, 2, 3, 4], [5, 6]]
    assert list(batch_months({}, 10)) == []


def test_publishing_in_batches_produces_same_table(spark, output, first):
    publish.publish_rides(first[TRIPS], first[FARES], output, rows_per_step=4)
    assert count_values(publish.read_rides(spark, output), "month") == {
        1: 1,
        2: 1,
        3: 1,
    }


def test_resend_exceeding_max_removed_pct_is_rejected(spark, output, first):
    publish.publish_audited(first, output, max_removed_pct=0)
    mtimes_before = get_file_mtimes(output.root)
    invalid_feeds = {FARES: make_fares_df(spark, fare(month=3, total_amount=None))}
    with pytest.raises(publish.LossError, match="trip_fare file 3 would lose 100.0 %"):
        resend.republish_resent(first, invalid_feeds, output, max_removed_pct=50)
    assert get_file_mtimes(output.root) == mtimes_before


def test_resent_months_are_replaced_and_audited_once(spark, output, first):
    publish.publish_audited(first, output)
    mtimes_before = get_file_mtimes(f"{output.merged}/month=1")
    resent_feeds = {
        FARES: make_fares_df(
            spark, fare(month=2, tip_amount=5), fare(month=3, total_amount=None)
        )
    }
    for _ in range(2):
        assert resend.republish_resent(first, resent_feeds, output) == [2, 3]
        rides_df = publish.read_rides(spark, output)
        assert count_values(rides_df, "month", "tip_amount") == {(1, 2): 1, (2, 5): 1}
        audit_counts = count_values(
            read_audit(spark, output.audit), "file", "file_number", "rows_removed"
        )
        assert audit_counts == {
            (feed.name, str(month), int((feed, month) == (FARES, 3))): 1
            for feed in (TRIPS, FARES)
            for month in MONTHS
        }
    assert get_file_mtimes(f"{output.merged}/month=1") == mtimes_before


def test_upsert_replaces_matching_keys_and_ignores_invalid_rows(spark, output):
    existing_fares = [fare(), fare(), fare(medallion="KEPT"), fare(month=2)]
    resend.store_fares(make_fares_df(spark, *existing_fares), output)
    mtimes_before = get_file_mtimes(f"{output.current_fares}/month=2")
    updates = [
        fare(tip_amount=9),
        fare(medallion="NEW"),
        fare(month=2, total_amount=None),
    ]
    for _ in range(2):
        assert resend.upsert_fares(make_fares_df(spark, *updates), output) == [1]
        fares_df = resend.read_current_fares(spark, output)
        assert count_values(fares_df, "month", "medallion", "tip_amount", "resent") == {
            (1, "CAB", 9, True): 1,
            (1, "KEPT", 2, False): 1,
            (1, "NEW", 2, True): 1,
            (2, "CAB", 2, False): 1,
        }
    assert get_file_mtimes(f"{output.current_fares}/month=2") == mtimes_before


def test_repartition_by_pickup_month_preserves_file_number(spark, output):
    late_ride = {"pickup_datetime": datetime(2023, 12, 31, 23, 59), "month": 2}
    publish.publish_rides(
        make_trips_df(spark, trip(), trip(**late_ride)),
        make_fares_df(spark, fare(), fare(**late_ride)),
        output,
    )
    repartitioned_df = publish.repartition_by_pickup_month(
        publish.read_rides(spark, output), output
    )
    assert set(
        count_values(repartitioned_df, "pickup_year", "pickup_month", "file_number")
    ) == {
        (2024, 1, 1),
        (2023, 12, 2),
    }
    assert Path(output.merged_by_pickup, "pickup_year=2023", "pickup_month=12").is_dir()
