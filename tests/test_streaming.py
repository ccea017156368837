"""Test streaming jobs with incremental input, restarts between runs and micro-batch replay."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, expr

from cabledger.feeds import FARES, FEEDS, TRIPS
from cabledger.functions.slots import slot_start
from cabledger.operators.audit import audit_feeds
from cabledger.operators.cleaning import clean_fares, clean_trips
from cabledger.operators.merge import merge_rides
from cabledger.operators.tally import count_rows_per_key
from cabledger.sources.csv_feed import read_files, watch_files
from cabledger.sources.tables import create_local_df
from cabledger.streaming import cleaning, matching, sessions, totals
from cabledger.streaming.tables import AppendTable, KeyedTable
from cabledger.workspace import store
from tests.awkward import generate_edge_case_feeds
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    count_values,
    write_feed_file,
    fare,
    make_feed_df,
    get_final_plan,
    settings,
    to_arrow,
    trip,
)

EDGE_CASE_FEEDS = dict(zip(FEEDS, generate_edge_case_feeds(seed=5, keys=400)))


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    for path in commits_dir.iterdir():
        if last_batch_id in path.name.split("."):
            path.unlink()


@pytest.fixture
def play(spark, tmp_path):
    """Provide a runner that appends rows per feed, runs a streaming job and returns its output directory."""
    output_dir = str(tmp_path / "out")

    def run_stream(start_query, rows_by_feed, interrupted=False):
        streams = []
        for feed, rows in rows_by_feed.items():
            input_dir = tmp_path / feed.name
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                to_arrow(rows, feed),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
            streams.append(
                spark.readStream.schema(f"{feed.schema}, month int").parquet(
                    str(input_dir)
                )
            )
        start_query(*streams, output_dir).awaitTermination()
        if interrupted:
            delete_last_commit(output_dir)
            start_query(*streams, output_dir).awaitTermination()
        return output_dir

    return run_stream


def distinct_fares(fares):
    return clean_fares(fares).select(*FARES.required).distinct()


def audit(trips, fares):
    return audit_feeds({TRIPS: trips, FARES: fares})


def slot_demand(trips):
    finite_distance_expr = "if(trip_distance IN (float('nan'), float('inf'), float('-inf')), 0, trip_distance)"
    return (
        clean_trips(trips)
        .groupBy(slot_start("pickup_datetime").alias("slot_start"), "vendor_id")
        .agg(count("*").alias("trips"), expr(f"sum({finite_distance_expr}) AS miles"))
    )


def last_pickups(trips):
    sort_order = "pickup_datetime DESC, pickup_longitude DESC, pickup_latitude DESC"
    ranked_df = clean_trips(trips).selectExpr(
        "medallion",
        "count(*) OVER (PARTITION BY medallion) AS trips",
        "pickup_datetime AS last_pickup",
        "pickup_longitude",
        "pickup_latitude",
        f"row_number() OVER (PARTITION BY medallion ORDER BY {sort_order}) AS place",
    )
    return ranked_df.filter("place = 1").drop("place")


def awaiting(trips, fares):
    unmatched_df = count_rows_per_key(trips, fares).filter("fare_rows = 0")
    return unmatched_df.select(
        "month", *TRIPS.required[:4], col("trip_rows").alias("trips")
    )


def sessions_by_loop(trips):
    session_rows = []
    for row in clean_trips(trips).orderBy("hack_license", "pickup_datetime").collect():
        hack_license = row.hack_license
        pickup = row.pickup_datetime
        if (
            not session_rows
            or session_rows[-1][0] != hack_license
            or (pickup - session_rows[-1][2]).total_seconds() > 5400
        ):
            session_rows.append([hack_license, pickup, pickup, 0, 0])
        session_rows[-1][2:] = (
            pickup,
            session_rows[-1][3] + 1,
            session_rows[-1][4] + row.trip_time_in_secs,
        )
    schema = (
        "hack_license string, first_pickup timestamp_ntz, last_pickup timestamp_ntz, "
        "trips bigint, metered_secs bigint"
    )
    return create_local_df(trips.sparkSession, session_rows, schema)


@pytest.mark.parametrize(
    ("start", "read", "feeds", "in_one_go"),
    [
        (cleaning.start_clean_trips, cleaning.read_clean_trips, [TRIPS], clean_trips),
        (
            cleaning.start_distinct_fares,
            cleaning.read_distinct_fares,
            [FARES],
            distinct_fares,
        ),
        (totals.start_live_audit, totals.read_live_audit, FEEDS, audit),
        (totals.start_slot_demand, totals.read_slot_demand, [TRIPS], slot_demand),
        (totals.start_last_pickups, totals.read_last_pickups, [TRIPS], last_pickups),
        (matching.start_live_merge, matching.read_live_merge, FEEDS, merge_rides),
        (matching.start_awaiting_fare, matching.read_awaiting_fare, FEEDS, awaiting),
        (sessions.start_sessions, sessions.read_sessions, [TRIPS], sessions_by_loop),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_streaming_output_matches_batch_output(
    spark, play, start, read, feeds, in_one_go
):
    assert read(spark, play(start, {feed: [] for feed in feeds})).isEmpty()
    for chunk_index in range(3):
        rows_by_feed = {feed: EDGE_CASE_FEEDS[feed][chunk_index::3] for feed in feeds}
        output_dir = play(start, rows_by_feed, interrupted=chunk_index == 1)
    expected_df = in_one_go(
        *(make_feed_df(spark, feed, EDGE_CASE_FEEDS[feed]) for feed in feeds)
    )
    assert_same_rows(read(spark, output_dir), expected_df)


def test_late_arriving_trip_merges_two_sessions(spark, play):
    def ingest_trips(*minutes):
        rows = [trip(pickup_datetime=at(minutes=minute)) for minute in minutes]
        sessions_df = sessions.read_sessions(
            spark, play(sessions.start_sessions, {TRIPS: rows})
        )
        return set(count_values(sessions_df, "first_pickup", "last_pickup", "trips"))

    assert ingest_trips(0, 180) == {
        (at(), at(), 1),
        (at(minutes=180), at(minutes=180), 1),
    }
    assert ingest_trips(90, -30) == {(at(minutes=-30), at(minutes=180), 4)}
    assert ingest_trips(270) == {(at(minutes=-30), at(minutes=270), 5)}
    assert len(ingest_trips(361)) == 2


@pytest.mark.parametrize(
    ("apply_batch", "feed"),
    [(cleaning.append_new_fares, FARES), (sessions.update_sessions, TRIPS)],
    ids=["fares", "sessions"],
)
def test_small_batch_writes_one_file_per_partition(spark, tmp_path, apply_batch, feed):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        apply_batch(str(tmp_path), make_feed_df(spark, feed, EDGE_CASE_FEEDS[feed]), 0)
    assert set(
        Counter(path.parent for path in tmp_path.rglob("*.parquet")).values()
    ) == {1}


def test_fare_matches_trips_regardless_of_arrival_order(spark, play):
    def ingest_and_count_unmatched(trips, fares):
        output_dir = play(matching.start_awaiting_fare, {TRIPS: trips, FARES: fares})
        return count_values(matching.read_awaiting_fare(spark, output_dir), "trips")

    assert ingest_and_count_unmatched(
        [trip()], [fare(month=2), fare(tip_amount=None)]
    ) == {1: 1}
    assert ingest_and_count_unmatched([trip()], []) == {2: 1}
    assert ingest_and_count_unmatched([], [fare()]) == {}
    assert ingest_and_count_unmatched([trip()], []) == {}


def test_new_csv_files_are_cleaned_exactly_once(spark, tmp_path):
    def process_available_files():
        file_stream = watch_files(
            spark, f"{tmp_path}/trip_data", TRIPS, max_files_per_batch=1
        )
        cleaning.start_clean_trip_files(
            file_stream, f"{tmp_path}/out"
        ).awaitTermination()
        return count_values(
            cleaning.read_clean_trips(spark, f"{tmp_path}/out"), "month", "pickup_time"
        )

    write_feed_file(tmp_path, TRIPS, 2, [trip(), trip(), trip(vendor_id=None)])
    write_feed_file(tmp_path, TRIPS, "draft", [trip()])
    assert process_available_files() == {(2, "12:00"): 2}
    delete_last_commit(tmp_path / "out")
    late_file = write_feed_file(
        tmp_path, TRIPS, 1, [trip(pickup_datetime=at(minutes=21))]
    )
    assert (
        process_available_files()
        == process_available_files()
        == {(2, "12:00"): 2, (1, "12:30"): 1}
    )
    assert (tmp_path / "out" / "trip_data" / "month=1").is_dir()
    plan = get_final_plan(clean_trips(read_files(spark, [str(late_file)], TRIPS)))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_read_batch_scans_only_requested_batch_files(spark, tmp_path):
    table = AppendTable(str(tmp_path), "note string, month int")
    table.append(create_local_df(spark, [("old", 1), ("old", 2)], table.schema), 0)
    months = table.append(create_local_df(spark, [("new", 2)], table.schema), 1)
    batch_df = table.read_batch(spark, months, 1)
    assert count_values(batch_df, "note", "month", "batch") == {("new", 2, 1): 1}
    assert {Path(path).parent.parts[-2:] for path in batch_df.inputFiles()} == {
        ("month=2", "batch=1")
    }


def test_keyed_table_reads_from_latest_snapshot(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "key string, value int", ("key",), snapshot_every=2
    )
    batches = [
        [("a", 1, False), ("b", 1, False), ("c", 1, False)],
        [("a", 2, False), ("b", None, True)],
        [("b", 3, False), ("c", None, True)],
    ]
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            table.apply(
                create_local_df(spark, changes, f"{table.schema}, deleted boolean"),
                batch_id,
            )
    assert count_values(table.read(spark), "key", "value") == {("a", 2): 1, ("b", 3): 1}
    assert count_values(table.read(spark, before=1), "value") == {1: 3}
    scanned_dirs = {
        Path(path).parent.parts[-2:] for path in table.read(spark).inputFiles()
    }
    assert scanned_dirs == {("snapshots", "batch=1"), ("changes", "batch=2")}


def test_compaction_limits_scanned_directories_and_is_idempotent(spark, tmp_path):
    table = AppendTable(str(tmp_path), "note int, month int", compact_every=2)
    for batch_id in range(6):
        rows = [(batch_id, 1), *[(batch_id, 2)] * (batch_id == 0)]
        for _ in range(2):
            table.append(create_local_df(spark, rows, table.schema), batch_id)
    expected = {(0, 2, 0): 1, **{(n, 1, n): 1 for n in range(6)}}
    assert count_values(table.read(spark), "note", "month", "batch") == expected
    assert (
        count_values(spark.read.parquet(str(tmp_path)), "note", "month", "batch")
        == expected
    )
    scanned_dirs = {
        Path(path).parent.name for path in table.read(spark, [1]).inputFiles()
    }
    assert scanned_dirs == {"before_batch=4", "batch=4", "batch=5"}


def test_matching_small_batch_against_skewed_stored_data_avoids_shuffle(
    spark, tmp_path
):
    def make_arrivals_df(trips, fares):
        return matching.arrivals(
            make_feed_df(spark, TRIPS, trips), make_feed_df(spark, FARES, fares)
        )

    unmatched_keys = [
        {"pickup_datetime": at(minutes=n), "medallion": "OTHER"} for n in range(50)
    ]
    stored_df = store(
        make_arrivals_df(
            [trip()] * 5_000 + [trip(**key) for key in unmatched_keys], [fare()]
        )
    )
    batch_df = store(make_arrivals_df([], [fare(**key) for key in unmatched_keys]))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        matches_df = matching.find_stored_matches(stored_df, batch_df)
        assert len(matches_df.collect()) == 50
        plan = get_final_plan(matches_df)
    assert "Exchange hashpartitioning" not in plan
    assert "GreaterThanOrEqual(pickup_datetime" in plan


def test_session_update_prunes_unaffected_month_partitions(spark, tmp_path):
    trips = [trip(pickup_datetime=at(days=30 * month)) for month in range(4)]
    sessions.update_sessions(str(tmp_path), make_feed_df(spark, TRIPS, trips), 0)
    # Corrupt the January and April files to verify that they are not read.
    for month in (202401, 202404):
        (file,) = tmp_path.rglob(f"last_month={month}/*.parquet")
        file.write_bytes(b"spoilt")
    late_trip_df = make_feed_df(
        spark, TRIPS, [trip(pickup_datetime=at(days=30, hours=1))]
    )
    sessions.update_sessions(str(tmp_path), late_trip_df, 1)
    changes_df = spark.read.parquet(f"{tmp_path}/sessions/changes/batch=1")
    assert count_values(changes_df, "first_pickup", "trips") == {(at(days=30), 2): 1}
