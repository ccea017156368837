"""Time-ordered operations that avoid sorting a key's entire history in one task.

A placeholder cab or driver id can account for a large share of all rows. To handle this skew, each
key is partitioned into time buckets that are processed independently, and the few rows that affect
other buckets are replicated into them. Times are in microseconds, as returned by ``to_micros``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    last,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabledger.functions import alias_columns
from cabledger.functions.clock import MICROS_PER_HOUR, floor_to_multiple

TIME_BUCKET_MICROS = 6 * MICROS_PER_HOUR


def _explode_time_buckets(start: Column, end: Column) -> Column:
    return explode(
        sequence(
            floor_to_multiple(start, TIME_BUCKET_MICROS),
            floor_to_multiple(end, TIME_BUCKET_MICROS),
            lit(TIME_BUCKET_MICROS),
        )
    )


def _time_bucket_window(key_cols: Sequence[str]) -> WindowSpec:
    """Partition by key and time bucket. The leading hash avoids string comparisons in the sort."""
    return Window.partitionBy(xxhash64(*key_cols, "_block"), *key_cols, "_block")


def with_busy_until(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``busy_until``: the latest ``end`` of the key's earlier spans, if after this ``start``.

    It is null for a span that overlaps no earlier one. Spans must be unique per key and
    ``start``, and must not end before they start.
    """
    bucketed_df = spans.withColumn(
        "_block", _explode_time_buckets(col("start"), col("end"))
    )
    preceding_window = (
        _time_bucket_window(key_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn("busy_until", F.max("end").over(preceding_window))
        .filter("start >= _block")
        .withColumn("busy_until", expr("if(busy_until > start, busy_until, NULL)"))
        .drop("_block")
    )


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    *,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """As-of join ``probes`` to ``events`` on ``time`` within each key, both backward and forward.

    Adds ``before``, the latest event at or up to ``back`` before the probe's time, and ``after``,
    the earliest event strictly later and at most ``ahead`` later. Both are structs of the event's
    non-key columns, or null if there is no match. Events must be unique per key and ``time``.
    """
    time = col("time")
    event_struct = struct(*(name for name in events.columns if name not in key_cols))
    combined_df = probes.withColumn(
        "_block", floor_to_multiple(time, TIME_BUCKET_MICROS)
    ).unionByName(
        events.select(
            *key_cols,
            time,
            event_struct.alias("_event"),
            _explode_time_buckets(time - ahead, time + back).alias("_block"),
        ),
        allowMissingColumns=True,
    )
    combined_df = combined_df.withColumn("_is_probe", col("_event").isNull())
    bucket_window = _time_bucket_window(key_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_event = last("_event", ignorenulls=True)
    filled_df = combined_df.select(
        "*",
        last_event.over(bucket_window.orderBy("time", "_is_probe")).alias("before"),
        last_event.over(bucket_window.orderBy(desc("time"), desc("_is_probe"))).alias(
            "after"
        ),
    )
    return filled_df.filter("_is_probe").selectExpr(
        *probes.columns,
        f"if(time - before.time <= {back}, before, NULL) AS before",
        f"if(after.time - time <= {ahead}, after, NULL) AS after",
    )


def collapse_spans(
    spans: DataFrame, key_cols: Sequence[str], gap: int, **aggregates: Column
) -> DataFrame:
    """Merge each key's spans that start in the same tumbling window (``spell``) of length ``gap``.

    Such spans always belong to the same session. The output size per key is bounded by the time
    range rather than the input row count, so it is safe to pass to ``with_session_start``.
    """
    return spans.groupBy(*key_cols, floor_to_multiple("start", gap).alias("spell")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *alias_columns(aggregates),
    )


def with_session_start(
    spans: DataFrame, key_cols: Sequence[str], gap: int
) -> DataFrame:
    """Sessionize spans by adding ``session_start``, the earliest ``start`` in each span's session.

    A new session begins when a span starts more than ``gap`` after all earlier ones have ended.
    Each key is processed by a single task, so pass ``collapse_spans`` output or whole sessions.
    """
    window = Window.partitionBy(*key_cols).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        max_previous_end.isNull() | (col("start") > max_previous_end + gap),
        col("start"),
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return spans.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(running_window)
    )
