"""Helpers for building test input rows and files. All IDs and values are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import FARES, TRIPS, Feed

NOON = datetime(2024, 1, 15, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "float": pa.float32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,6)": pa.decimal128(9, 6),
}

_DEFAULT_KEY = {
    "medallion": "CAB",
    "hack_license": "ANA",
    "vendor_id": "VA",
    "pickup_datetime": NOON,
}


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def trip(**changes: object) -> dict:
    return {
        **_DEFAULT_KEY,
        "rate_code": 1,
        "store_and_fwd_flag": "N",
        "dropoff_datetime": at(minutes=10),
        "passenger_count": 1,
        "trip_time_in_secs": 600,
        "trip_distance": 2.5,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.96,
        "dropoff_latitude": 40.77,
        "month": 1,
        **changes,
    }


def fare(**changes: object) -> dict:
    return {
        **_DEFAULT_KEY,
        "payment_type": "CARD",
        "fare_amount": 10.0,
        "surcharge": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 13.0,
        "month": 1,
        **changes,
    }


def to_arrow(rows: Iterable[dict], feed: Feed, month_column: str = "month") -> pa.Table:
    rows = list(rows)

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row[name] for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(f"{value:.6f}") for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    columns = {name: build_column(name, data_type) for name, data_type in feed.fields}
    return pa.table({**columns, month_column: build_column("month", "int")})


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    table = to_arrow(rows, feed)
    schema = f"{feed.schema}, month int"
    return spark.createDataFrame(table if table.num_rows else [], schema)


def make_trips_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_feed_df(spark, TRIPS, rows)


def make_fares_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_feed_df(spark, FARES, rows)


def to_csv_line(row: dict, feed: Feed) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in feed.columns
    )


def write_feed_file(
    input_dir: Path, feed: Feed, month: int | str, rows: Iterable[dict | str]
) -> Path:
    """Write a feed's monthly CSV file. Rows passed as strings are written verbatim."""
    lines = [row if isinstance(row, str) else to_csv_line(row, feed) for row in rows]
    path = input_dir / feed.name / f"{feed.name}_{month}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(feed.columns), *lines]) + "\n", encoding="utf-8"
    )
    return path


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count rows by the given columns. Keys are tuples, or scalars for a single column."""
    rows = df.select(*columns).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def get_final_plan(df: DataFrame) -> str:
    """Return the current physical plan, excluding the AQE initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count shuffled rows that include ``column``, with AQE and auto-broadcast disabled."""

    def count_records_written(node: JavaObject) -> int:
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(df.sparkSession, static_plan_conf):
        replanned_df = df.select("*")
        replanned_df.collect()
        return count_records_written(replanned_df._jdf.queryExecution().executedPlan())


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return modification times by file path, for detecting rewritten files."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(directory).rglob("*") if p.is_file()
    }


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
