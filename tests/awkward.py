"""Generate a synthetic dataset made up mostly of edge cases.

Values are sampled from short lists at and around every threshold the queries use, so ties,
duplicates and near misses are common. The malformed CSV lines are intentional.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabledger.feeds import FARES, TRIPS, Feed
from tests.rows import to_csv_line, to_arrow

MEDALLIONS = ["HOT"] * 6 + [
    "A",
    "a",
    "A ",
    "B",
    "",
    " ",
    "É",
    "é",
    "仮",
    "𝔸",
    "Ａ",
    "X" * 300,
]
LICENCES = ["ANA"] * 3 + ["ana", " ANA", "BO", "CY", "", "HOT", "A"]
VENDORS = ["VA", "VA", "VA", "VB", "va"]
MONTHS = [1, 1, 2, 2, 5, 6, 7, 9, 11, 11, 12, 40, 0, -3]

# DST start and end, a year boundary, a leap day, and the Unix epoch (where timestamps change sign).
ANCHOR_TIMESTAMPS = [
    datetime(2024, 3, 10, 2),
    datetime(2024, 11, 3, 1),
    datetime(2024, 12, 31, 23, 45),
    datetime(2024, 2, 29, 6),
    datetime(1970, 1, 1),
]
DAY_OFFSETS = [0] * 6 + [1, 6, 7, 8, 31]
SECOND_OFFSETS = [
    0,
    0,
    0,
    0.5,
    1,
    59,
    60,
    61,
    120,
    300,
    301,
    479,
    480,
    900,
    5400,
    5401,
    7200,
    7201,
    14400,
]
DURATIONS = [600] * 4 + [
    1,
    45,
    60,
    300,
    900,
    7200,
    21600,
    21601,
    0,
    -60,
    2**31 - 1,
    -(2**31),
]
MILES = [2.5] * 4 + [0.3, 1, 2, 5, 19.99, 20, 30, 31, 100, 100.5, 200, 201, 0, -0.0, -1]
AMOUNTS = [10.0] * 8 + [9.5, 10.5, 11, 12.25, 0.1, 52, 500, 501, 0, -0.0, -10]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
LONGITUDES = [-73.98] * 8 + [
    -73.97,
    -73.969999,
    -73.975,
    -73.990001,
    -73.982,
    0,
    180,
    -180.000001,
]
LATITUDES = [40.75] * 8 + [40.76, 40.760001, 40.755, 40.739999, 40.752, 0, -90, 407.5]
PAYMENTS = ["CARD", "CARD", " card ", "CASH", "", "  ", "unknown"]

# Two centres are identical, two are equidistant from a common pickup, and one is out of range.
CENTRES = [
    (-73.97, 40.76),
    (-73.97, 40.76),
    (-73.9825, 40.75),
    (-73.98, 40.7519),
    (999.5, -999.5),
]

MALFORMED_CELLS = ["n/a", "$12", "600.5", '""', "2024-01-01 10:00:00+02:00", '"a,b"']


def _number(chance: random.Random, finite_values: list[float]) -> float:
    return chance.choice(NON_FINITE_VALUES if chance.random() < 0.04 else finite_values)


def _random_timestamp(chance: random.Random) -> datetime:
    seconds = chance.choice(SECOND_OFFSETS) * chance.choice([1, -1]) + chance.choice(
        [0, 0, 0, 22_000]
    )
    return chance.choice(ANCHOR_TIMESTAMPS) + timedelta(
        days=chance.choice(DAY_OFFSETS), seconds=seconds
    )


def _key(chance: random.Random) -> dict:
    return {
        "medallion": chance.choice(MEDALLIONS),
        "hack_license": chance.choice(LICENCES),
        "vendor_id": chance.choice(VENDORS),
        "pickup_datetime": _random_timestamp(chance),
        "month": chance.choice(MONTHS),
    }


def _random_trip(chance: random.Random, key: dict) -> dict:
    return {
        **key,
        "rate_code": chance.choice([1, 2]),
        "store_and_fwd_flag": "N",
        "dropoff_datetime": key["pickup_datetime"]
        + timedelta(seconds=chance.choice(SECOND_OFFSETS)),
        "passenger_count": chance.choice([0, 1, 2**31 - 1]),
        "trip_time_in_secs": chance.choice(DURATIONS),
        "trip_distance": _number(chance, MILES),
        "pickup_longitude": chance.choice(LONGITUDES),
        "pickup_latitude": chance.choice(LATITUDES),
        "dropoff_longitude": chance.choice(LONGITUDES),
        "dropoff_latitude": chance.choice(LATITUDES),
    }


def _random_fare(chance: random.Random, key: dict) -> dict:
    amount = _number(chance, AMOUNTS)
    tip = _number(chance, [0, 0, -0.0, 2, -2])
    row = {
        **key,
        "payment_type": chance.choice(PAYMENTS),
        "fare_amount": amount,
        "surcharge": _number(chance, [0, 0.5]),
        "mta_tax": 0.5,
        "tip_amount": tip,
        "tolls_amount": 0,
        "total_amount": amount + tip + _number(chance, [0.5, 0.504, 0.506, 1]),
    }
    if chance.random() < 0.2:
        row["pickup_datetime"] += timedelta(
            seconds=chance.choice([-61, -60, -1, 1, 60, 61])
        )
    if chance.random() < 0.1:
        row["month"] = chance.choice(MONTHS)
    if chance.random() < 0.1:
        row["medallion"] = row["medallion"].lower() + " "
    return row


def _inject_nulls_and_duplicates(chance: random.Random, row: dict) -> list[dict]:
    """Return one or more copies of the row, with random fields set to null."""
    row_with_nulls = {
        k: None if k != "month" and chance.random() < 0.02 else v
        for k, v in row.items()
    }
    return [row_with_nulls] * chance.choice([1, 1, 1, 1, 2, 3])


def generate_edge_case_feeds(
    seed: int = 0, keys: int = 1200
) -> tuple[list[dict], list[dict]]:
    """Generate trip and fare records in random order."""
    chance = random.Random(seed)
    trips, fares = [], []
    for _ in range(keys):
        key = _key(chance)
        for rows, make_row in ((trips, _random_trip), (fares, _random_fare)):
            for _ in range(chance.choice([0, 1, 1, 1, 1, 2])):
                rows.extend(_inject_nulls_and_duplicates(chance, make_row(chance, key)))
    chance.shuffle(trips)
    chance.shuffle(fares)
    return trips, fares


def _to_noisy_csv_line(chance: random.Random, row: dict, feed: Feed) -> str:
    normalized_row = {
        name: value.replace(microsecond=0) if isinstance(value, datetime) else value
        for name, value in row.items()
    }
    line = (
        to_csv_line(normalized_row, feed)
        .replace("-inf", "NaN")
        .replace("inf", "NaN")
        .replace("nan", "NaN")
    )
    cells = line.split(",")
    if chance.random() < 0.15:
        index = chance.randrange(len(cells))
        data_type = feed.fields[index][1]
        cells[index] = chance.choice(
            MALFORMED_CELLS if data_type == "string" else MALFORMED_CELLS[:-1]
        )
    malformed_rows = [
        cells[: chance.randrange(1, len(cells))],
        [*cells, "extra", ""],
        [""],
        [""] * 5,
    ]
    return ",".join(chance.choice(malformed_rows) if chance.random() < 0.1 else cells)


def _make_lines_table(chance: random.Random, rows: list[dict], feed: Feed) -> pa.Table:
    """Build CSV lines for files 4 (no header) to 9 (header only) and some invalid file names."""
    header = ",".join(feed.columns)
    headers = {
        f"{feed.name}_5.csv": header.upper().replace(",", " , "),
        f"{feed.name}_6.csv": header.replace("hack_license", "hacK_license")
        + ",remark,",
        f"{feed.name}_007.csv": "medallion,vendor",
        f"{feed.name}_8.csv": header,
        f"{feed.name}_9.csv": header,
        f"{feed.name}_8.csv.bak": "stray",
        f"{feed.name}_1234567890.csv": "stray",
        f"old_{feed.name}_5.csv": "stray",
    }
    lines = [(name, 1, text) for name, text in headers.items()]
    file_names = [f"{feed.name}_4.csv", *(name for name in headers if "_9" not in name)]
    for index, row in enumerate(rows):
        text = header if index % 400 == 0 else _to_noisy_csv_line(chance, row, feed)
        lines.append((file_names[row["month"] % len(file_names)], 2 + 3 * index, text))
    return pa.table(
        list(map(list, zip(*lines))), names=["file_name", "line_no", "line_text"]
    )


def _make_listing_table() -> pa.Table:
    file_sizes = {
        "ready/original_dataset/trip_data/trip_data_9.csv": 1,
        "ready/original_dataset/trip_data/trip_data_10.csv": 1,
        "ready/original_dataset/trip_fare/trip_fare_009.csv": 1,
        "ready/original_dataset/trip_fare/trip_fare_10.csv": 1,
        "ready/original_dataset/trip_fare/trip_fare_99.csv": 1,
        "d\n7/original_dataset/x/original_dataset/trip_data/trip_data_0.csv": 1,
        "gaps/original_dataset/trip_data/trip_data_1.csv": 1,
        "gaps/original_dataset/trip_data/trip_data_01.csv": 1,
        "gaps/original_dataset/trip_data/trip_data_2.csv": 0,
        "gaps/original_dataset/trip_data/trip_data_4.csv": 1,
        "gaps/original_dataset/trip_fare/trip_fare_1.csv": 1,
        "gaps/original_dataset/trip_fare/trip_fare_2.csv": 1,
        "top/original_dataset/trip_data/trip_data_999999999.csv": 1,
        "fares/original_dataset/trip_fare/trip_fare_1.csv": 1,
        "/original_dataset/trip_data/trip_data_1.csv": 1,
        "strays/original_dataset/trip_data/trip_fare_1.csv": 1,
        "strays/original_dataset/trip_data/trip_data_1.csv\n": 1,
        "strays/original_dataset/trip_data/trip_data_٣.csv": 1,
        "strays/original_dataset/trip_data/trip_data_1234567890.csv": 1,
        "strays/original_dataset/trip_data/trip_data_2xcsv": 1,
    }
    modified_at = pa.array([ANCHOR_TIMESTAMPS[0]] * len(file_sizes), pa.timestamp("us"))
    return pa.table(
        {
            "file_path": list(file_sizes),
            "size_bytes": list(file_sizes.values()),
            "modified_at": modified_at,
        }
    )


def make_places_table(centres: list[tuple[float, float]]) -> pa.Table:
    """Build a places table with no boundaries, descending IDs, and duplicate or null names."""
    longitudes, latitudes = (
        pa.array(
            [Decimal(f"{degrees:.6f}") for degrees in coordinates], pa.decimal128(9, 6)
        )
        for coordinates in zip(*centres)
    )
    ids = range(len(centres), 0, -1)
    return pa.table(
        {
            "place_id": ids,
            "place": [f"Quay {n % 3}" for n in ids],
            "borough": [None if n % 2 else "Östra" for n in ids],
            "longitude": longitudes,
            "latitude": latitudes,
        }
    )


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    chance = random.Random(seed)
    trips, fares = generate_edge_case_feeds(seed)
    new_trips, new_fares = generate_edge_case_feeds(seed + 1, keys=150)

    def make_resent_rows(
        original_rows: list[dict], new_rows: list[dict], months: set[int]
    ) -> list[dict]:
        sampled_rows = [row for row in original_rows if chance.random() < 0.8]
        return [row for row in sampled_rows + new_rows if row["month"] in months]

    null_total_fares = [
        {**row, "total_amount": None} for row in fares if row["month"] == 9
    ]
    new_month_fares = [{**row, "month": 77} for row in new_fares[:20]]
    feeds = {
        "trip_data": (TRIPS, [*trips, {**trips[0], "month": 3, "medallion": None}]),
        "trip_fare": (FARES, [*fares, {**fares[0], "month": 4}]),
        "trip_resent": (TRIPS, make_resent_rows(trips, new_trips, {2, 7})),
        "fare_resent": (
            FARES,
            make_resent_rows(fares, new_fares, {2, 5})
            + null_total_fares
            + new_month_fares,
        ),
    }
    tables = {
        name: to_arrow(rows, feed, "file_number")
        for name, (feed, rows) in feeds.items()
    }
    tables["trip_csv"] = _make_lines_table(chance, trips, TRIPS)
    tables["fare_csv"] = _make_lines_table(chance, fares, FARES)
    tables["feed_files"] = _make_listing_table()
    tables["places"] = make_places_table(CENTRES)
    for name, table in tables.items():
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that there are no NaNs.
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
