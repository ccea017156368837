"""Incremental sessionization of drivers' trips, which may arrive out of order.

``session_window`` closes a session based on a watermark and then drops late trips. Here, a late
trip extends a stored session or merges two sessions, in which case the superseded one is deleted.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    month,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from cabledger.feeds import TRIPS
from cabledger.functions.clock import MICROS_PER_MINUTE, from_micros, to_micros
from cabledger.operators.cleaning import filter_complete_rows
from cabledger.operators.timeline import collapse_spans, with_session_start
from cabledger.streaming.runner import start
from cabledger.streaming.tables import DELETED_COLUMN, KeyedTable
from cabledger.workspace import stored_briefly

# A gap longer than this between a driver's consecutive pickups starts a new session.
SESSION_GAP = 90 * MICROS_PER_MINUTE

_LICENCE_KEY = ["hack_license"]
_MONTH_PARTITION_COLUMNS = ("first_month", "last_month")


def _sessions_table(output_dir: str) -> KeyedTable:
    schema = (
        "hack_license string, first_pickup timestamp_ntz, last_pickup timestamp_ntz, "
        "trips bigint, metered_secs bigint, first_month int, last_month int"
    )
    key = ("hack_license", "first_pickup")
    return KeyedTable(
        f"{output_dir}/sessions", schema, key, partition_by=_MONTH_PARTITION_COLUMNS
    )


def _to_year_month(timestamp: Column) -> Column:
    return 100 * year(timestamp) + month(timestamp)


def _changes(new_spans: DataFrame, stored_sessions: DataFrame) -> DataFrame:
    """Return upserts for sessions that ``new_spans`` create or update, and deletes for superseded ones."""
    spans = new_spans.withColumn("is_new", lit(True)).unionByName(
        stored_sessions.select(
            *_LICENCE_KEY,
            to_micros("first_pickup").alias("start"),
            to_micros("last_pickup").alias("end"),
            "trips",
            "metered_secs",
            lit(False).alias("is_new"),
        )
    )
    changed_sessions = (
        with_session_start(spans, _LICENCE_KEY, SESSION_GAP)
        .groupBy(*_LICENCE_KEY, "session_start")
        .agg(
            F.max("end").alias("end"),
            F.sum("trips").alias("trips"),
            F.sum("metered_secs").alias("metered_secs"),
            bool_or("is_new").alias("is_altered"),
            expr("collect_set(if(is_new, session_start, start)) AS starts"),
        )
        .filter("is_altered")
        .withColumn("start", explode(array_union("starts", array("session_start"))))
    )
    return changed_sessions.select(
        *_LICENCE_KEY,
        from_micros("start").alias("first_pickup"),
        from_micros("end").alias("last_pickup"),
        "trips",
        "metered_secs",
        _to_year_month(from_micros("start")).alias("first_month"),
        _to_year_month(from_micros("end")).alias("last_month"),
        expr(f"start <> session_start AS {DELETED_COLUMN}"),
    )


def read_candidate_sessions(
    spark: SparkSession,
    output_dir: str,
    earliest: int,
    latest: int,
    before_batch_id: float = math.inf,
) -> DataFrame:
    """Read the sessions that pickups from ``earliest`` to ``latest`` could merge into.

    Partitions for other months are pruned. Sessions only grow, so if one version of a session
    matches the range filter, all later versions do too.
    """
    lower_bound, upper_bound = (
        from_micros(lit(bound))
        for bound in (earliest - SESSION_GAP, latest + SESSION_GAP)
    )
    overlaps_range = (
        (col("last_pickup") >= lower_bound)
        & (col("last_month") >= _to_year_month(lower_bound))
        & (col("first_pickup") <= upper_bound)
        & (col("first_month") <= _to_year_month(upper_bound))
    )
    return _sessions_table(output_dir).read(spark, before_batch_id, overlaps_range)


def update_sessions(output_dir: str, trips: DataFrame, batch_id: int) -> None:
    """Merge a batch's complete trips into the stored sessions of their drivers."""
    table = _sessions_table(output_dir)
    pickup_micros = to_micros("pickup_datetime")
    collapsed_spans = collapse_spans(
        filter_complete_rows(trips, TRIPS).withColumns(
            {"start": pickup_micros, "end": pickup_micros}
        ),
        _LICENCE_KEY,
        SESSION_GAP,
        trips=count("*"),
        metered_secs=F.sum("trip_time_in_secs"),
    )
    with stored_briefly(collapsed_spans.drop("spell")) as new_spans:
        earliest, latest = new_spans.agg(F.min("start"), F.max("end")).first()
        if earliest is None:
            return
        candidate_sessions = read_candidate_sessions(
            trips.sparkSession, output_dir, earliest, latest, batch_id
        )
        driver_sessions = candidate_sessions.join(
            new_spans.select(*_LICENCE_KEY).distinct(), _LICENCE_KEY, "left_semi"
        )
        table.apply(_changes(new_spans, driver_sessions), batch_id)


def start_sessions(
    trips: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each driver's sessions with first and last pickup, trip count and metered time."""
    writer = trips.writeStream.foreachBatch(partial(update_sessions, output_dir))
    return start(writer, output_dir, interval)


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    return _sessions_table(output_dir).read(spark).drop(*_MONTH_PARTITION_COLUMNS)
