"""The damaged cells and lines in these files are made up for the tests."""

import math
from datetime import datetime
from decimal import Decimal

import pytest

from cabledger.feeds import FARES, TRIPS
from cabledger.plans.ingest import import_tables, ingest_feed
from cabledger.sources.csv_feed import read_feed, read_files, watch_feed, watch_files
from cabledger.sources.files import list_files
from cabledger.sources.landing import LandingError, find_deliveries, get_pending_months
from cabledger.sources.manifest import (
    check_month_range,
    build_feed_manifest,
    collapse_part_files,
)
from cabledger.sources.tables import load_trips_and_fares
from cabledger.streaming.runner import start
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    count_values,
    to_csv_line,
    write_feed_file,
    fare,
    make_fares_df,
    get_file_mtimes,
    settings,
    trip,
    make_trips_df,
)

CELL_CASES = [
    ("hack_license", "", None),
    ("hack_license", '""', None),
    ("hack_license", " ", " "),
    ("hack_license", '"A,B"', "A,B"),
    ("medallion", '"ab\\"', "ab\\"),
    ("medallion", '"a""b,c"', 'a"b,c'),
    ("medallion", "#1", "#1"),
    ("trip_time_in_secs", "600.5", None),
    ("trip_time_in_secs", "99999999999", None),
    ("trip_distance", "$12", None),
    ("pickup_longitude", "1000.0", None),
    ("pickup_longitude", "-73.9781655", Decimal("-73.978166")),
    ("pickup_datetime", "nope", None),
    ("pickup_datetime", "2024-01-01 10:00:00+02:00", None),
    ("pickup_datetime", "2024-01-01", datetime(2024, 1, 1)),
    ("pickup_datetime", "2024-03-10T02:10:00", datetime(2024, 3, 10, 2, 10)),
]


def read_trips(spark, input_dir):
    return read_feed(
        spark, find_deliveries(spark, f"{input_dir}/trip_data", TRIPS), TRIPS
    )


def stream_trips(spark, input_dir):
    writer = watch_feed(spark, f"{input_dir}/trip_data", TRIPS).writeStream
    start(
        writer.option("path", f"{input_dir}/rows"), f"{input_dir}/job", None
    ).awaitTermination()
    return spark.read.parquet(f"{input_dir}/rows")


def stream_trip_files(spark, input_dir):
    writer = watch_files(spark, f"{input_dir}/trip_data", TRIPS).writeStream
    start(
        writer.option("path", f"{input_dir}/names"), f"{input_dir}/job", None
    ).awaitTermination()
    return read_files(
        spark,
        list(count_values(spark.read.parquet(f"{input_dir}/names"), "path")),
        TRIPS,
    )


parametrize_readers = pytest.mark.parametrize(
    "read", [read_trips, stream_trips, stream_trip_files]
)


@parametrize_readers
def test_each_field_is_parsed_or_null_without_affecting_others(spark, tmp_path, read):
    rows = [
        trip(rate_code=i, **{column: text})
        for i, (column, text, _) in enumerate(CELL_CASES)
    ]
    write_feed_file(tmp_path, TRIPS, 1, rows)
    parsed = {row.rate_code: row.asDict() for row in read(spark, tmp_path).collect()}
    valid_row = make_trips_df(spark, trip()).first().asDict()
    assert parsed == {
        i: {**valid_row, "rate_code": i, column: value}
        for i, (column, _, value) in enumerate(CELL_CASES)
    }


def test_nan_is_preserved(spark, tmp_path):
    write_feed_file(tmp_path, TRIPS, 1, [trip(trip_distance="NaN")])
    assert math.isnan(read_trips(spark, tmp_path).first().trip_distance)


@parametrize_readers
def test_first_line_is_always_treated_as_header(spark, tmp_path, read):
    lines = [to_csv_line(trip(rate_code=rate_code), TRIPS) for rate_code in range(40)]
    headers = ["\n", "  \r\n\n", "\ufeff\n", f"{lines[0]}\n", "header\n\n"]
    for month, header in enumerate(headers):
        write_feed_file(tmp_path, TRIPS, month, []).write_bytes(
            (header + "\n".join(lines)).encode()
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        counts = count_values(read(spark, tmp_path), "month", "rate_code")
    assert counts == {
        (month, rate_code): 1 for month in range(5) for rate_code in range(40)
    }


@parametrize_readers
def test_short_long_blank_and_repeated_header_lines(spark, tmp_path, read):
    long_line = to_csv_line(trip(medallion="LONG"), TRIPS) + ",extra,cells"
    write_feed_file(
        tmp_path,
        TRIPS,
        1,
        ["SHORT,ANA", "", "  ", long_line, ",,,", ",".join(TRIPS.columns)],
    )
    assert count_values(read(spark, tmp_path), "medallion", "pickup_datetime") == {
        ("SHORT", None): 1,
        ("LONG", NOON): 1,
        (None, None): 1,
        ("medallion", None): 1,
    }


def test_header_names_are_ignored(spark, tmp_path):
    path = write_feed_file(tmp_path, TRIPS, 1, [])
    path.write_text(f"vendor_id,hack_license\r\n{to_csv_line(trip(), TRIPS)}\r\n")
    assert_same_rows(read_trips(spark, tmp_path), make_trips_df(spark, trip()))


def test_month_is_parsed_from_file_name_only(spark, tmp_path):
    input_dir = tmp_path / "trip_data_5.csv" / "depot 77"
    write_feed_file(input_dir, TRIPS, "007", [trip()])
    write_feed_file(input_dir, TRIPS, 202401, [trip()])
    for invalid_month in ("x", "1234567890", "3.csv.bak", "-1"):
        write_feed_file(input_dir, TRIPS, invalid_month, [trip()])
    assert count_values(read_trips(spark, input_dir), "month") == {7: 1, 202401: 1}


def test_reads_directory_of_part_files(spark, tmp_path):
    parts_dir = tmp_path / "trip_data" / "trip_data_3.csv"
    trips = make_trips_df(spark, *(trip(rate_code=i, month=3) for i in range(20)))
    trips.drop("month").repartition(4).write.csv(str(parts_dir), header=True)
    assert_same_rows(read_trips(spark, tmp_path), trips)


@pytest.mark.parametrize(
    ("trip_months", "fare_months", "finished", "outcome"),
    [
        ([9, 10, 11], [8, 9, 10, 11, 12], [], [9, 10, 11]),
        ([1, 2, 3], [3], [1, 2], [3]),
        ([], [1], [], []),
        ([1, 3], [1, 2, 3], [], "month 2 has no trip_data files"),
        ([1, 2], [1], [], "month 2 has no trip_fare files"),
        ([1, 1], [1], [], "month 1 has 2 trip_data files"),
        ([1, 999_999_999], [1], [], "month 2 has no trip_data files"),
    ],
)
def test_get_pending_months(trip_months, fare_months, finished, outcome):
    deliveries = {
        feed: {month: ["file"] * months.count(month) for month in months}
        for feed, months in ((TRIPS, trip_months), (FARES, fare_months))
    }
    if isinstance(outcome, str):
        with pytest.raises(LandingError, match=outcome):
            get_pending_months(deliveries, finished)
    else:
        assert get_pending_months(deliveries, finished) == outcome


def test_ingest_overwrites_only_input_month_partitions(spark, tmp_path):
    staging_dir = str(tmp_path / "staged")
    for month in (1, 2, 3):
        write_feed_file(tmp_path / "first", FARES, month, [fare(), ",,"])
    ingest_feed(spark, f"{tmp_path}/first/trip_fare", FARES, staging_dir)
    original_mtimes = get_file_mtimes(f"{staging_dir}/month=1")

    write_feed_file(tmp_path / "second", FARES, 2, [fare()])
    write_feed_file(tmp_path / "second", FARES, 3, [])
    staged_df = ingest_feed(spark, f"{tmp_path}/second/trip_fare", FARES, staging_dir)
    assert staged_df.columns == [*FARES.required, "month"]
    assert count_values(staged_df, "month") == {1: 2, 2: 1}
    assert get_file_mtimes(f"{staging_dir}/month=1") == original_mtimes


def test_imported_tables_match_source_files(spark, tmp_path):
    trips = [trip(month=4), trip(month=4, vendor_id=None)]
    fares = [fare(month=5)]
    write_feed_file(tmp_path, TRIPS, 4, trips)
    write_feed_file(tmp_path, FARES, 5, fares)
    import_tables(spark, str(tmp_path), f"{tmp_path}/tables")
    loaded_trips, loaded_fares = load_trips_and_fares(spark, f"{tmp_path}/tables")
    assert_same_rows(loaded_trips, make_trips_df(spark, *trips))
    assert_same_rows(loaded_fares, make_fares_df(spark, *fares))


def test_month_range_check_flags_ambiguous_and_missing_files_on_disk(spark, tmp_path):
    landing_dir = tmp_path / "depot_1" / "original_dataset"
    for month in (1, 2, "02", 3):
        write_feed_file(landing_dir, TRIPS, month, [])
    for month in (1, 2):
        write_feed_file(landing_dir, FARES, month, [])
    write_feed_file(landing_dir, FARES, 3, []).write_text("")
    result = check_month_range(build_feed_manifest(list_files(spark, str(tmp_path))))
    assert set(count_values(result, "month", "status", "base_ready")) == {
        (1, "ok", False),
        (2, "ambiguous", False),
        (3, "missing", False),
    }


def test_manifest_lists_part_files_as_one_delivery(spark, tmp_path):
    parts_dir = (
        tmp_path / "depot" / "original_dataset" / "trip_data" / "trip_data_7.csv"
    )
    parts_dir.mkdir(parents=True)
    for part in ("a", "b"):
        (parts_dir / f"{part}.csv").write_text("header\n")
    manifest = build_feed_manifest(
        collapse_part_files(list_files(spark, str(tmp_path)))
    )
    assert count_values(manifest, "feed", "month", "size_bytes") == {
        ("trip_data", 7, 14): 1
    }
