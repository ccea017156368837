"""Trailing-window sums at many probe timestamps, robust to skewed keys.

Time is split into buckets. A window consists of the tail of one bucket, some full buckets, and the
head of the probe's bucket. The two partial sums come from sorting within one key's bucket, and the
full buckets from a table with one row per bucket, so no task sorts a key's entire history. Nothing
is subtracted, so a huge value only affects the precision of the windows that contain it. Times are
in microseconds, as returned by ``to_micros``.

Rows are shuffled once, by key and *time partition* (``_lane``): a few buckets spaced the longest
span apart. An event therefore usually enters and leaves the longest window in the same partition,
and is only replicated after the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    struct,
    when,
    zeroifnull,
)

from cabledger.functions.clock import floor_to_multiple
from cabledger.operators.skew import find_hot_keys
from cabledger.operators.timeline import TIME_BUCKET_MICROS

# A time partition covers at most this many ``TIME_BUCKET_MICROS`` per key, regardless of the spans.
_BUCKETS_PER_PARTITION = 16


class TrailingSum(NamedTuple):
    """The sum of the events' ``value`` over ``[time - span, time)`` for each probe ``time``."""

    value: Column
    span: int


def _time_partition_key(time: Column, sums: Mapping[str, TrailingSum]) -> Column:
    max_span = max(spec.span for spec in sums.values())
    return floor_to_multiple(
        time, _BUCKETS_PER_PARTITION * max_span
    ) + floor_to_multiple(pmod(time, lit(max_span)), TIME_BUCKET_MICROS)


def _aggregate_event_values(
    events: DataFrame, by: Sequence[str], sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Return each event's contribution to each sum, pre-aggregating hot (key, time) pairs."""
    values = events.select(
        *by, "time", *(spec.value.alias(name) for name, spec in sums.items())
    )
    hot_keys = find_hot_keys(values, values.limit(0), [*by, "time"])
    if hot_keys is None:
        return values
    hot_totals = (
        hot_keys.within(values)
        .groupBy(*hot_keys.keys)
        .agg(*(F.sum(name).alias(name) for name in sums))
    )
    return hot_keys.without(values).unionByName(hot_totals)


def _value_for_shift(shift: int, name: str) -> Column:
    return when(col("_shift") == shift, col(name))


def _sum_full_buckets(
    rows: DataFrame, by: Sequence[str], sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Sum the full buckets preceding each probed bucket, as a ``_wholes`` map per partition."""
    buckets = rows.groupBy(*by, "_lane", "_block").agg(
        bool_or(isnotnull("_probe")).alias("_asked"),
        bool_or(col("_shift") == 0).alias("_occupied"),
        *(F.sum(_value_for_shift(0, name)).alias(name) for name in sums),
    )
    key_window = Window.partitionBy(*by).orderBy("_block")
    full_bucket_sums = (
        F.sum(name).over(key_window.rangeBetween(1 - spec.span, -1)).alias(name)
        for name, spec in sums.items()
    )
    probed_buckets = (
        buckets.filter("_occupied")
        .withColumn("_whole", struct(*full_bucket_sums))
        .filter("_asked")
    )
    return probed_buckets.groupBy(*by, "_lane").agg(
        map_from_entries(collect_list(struct("_block", "_whole"))).alias("_wholes")
    )


def compute_trailing_sums(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    keep: Sequence[str] = (),
    **sums: TrailingSum,
) -> DataFrame:
    """Return each distinct key and ``time`` in ``probes`` with the ``sums`` over that key's events.

    If ``keep`` lists passthrough columns, every probe row is returned instead, duplicates included,
    which avoids joining the sums back. All probes with the same key and time then go to one task.

    An event is counted at its own ``time``. An empty window sums to 0. Spans should be whole hours,
    since the bucket size must divide all of them. ``events`` is scanned several times.
    """
    spans = sorted({spec.span for spec in sums.values()})
    bucket_size = math.gcd(TIME_BUCKET_MICROS, *spans)
    shifts = [lit(shift).cast("long") for shift in (0, *spans)]
    partition_keys = [
        _time_partition_key(col("time") + shift, sums) for shift in shifts
    ]

    probe_rows = probes if keep else probes.select(*by, "time").distinct()
    probe_rows = probe_rows.select(
        *by, "time", partition_keys[0].alias("_lane"), struct(*keep).alias("_probe")
    )
    values = _aggregate_event_values(events, by, sums)
    values = values.withColumn("_lane", explode(array_distinct(array(*partition_keys))))
    # Shifting events forward by a span moves those at the start of a window into the probe's bucket.
    # Both consumers of these rows reuse the shuffle as long as each reads all its rows and columns.
    rows = (
        probe_rows.unionByName(values, allowMissingColumns=True)
        .repartition(*by, "_lane")
        .withColumn("_shift", explode(array(*shifts)))
        .filter("_shift = 0 OR _probe IS NULL")
        .withColumn("time", col("time") + col("_shift"))
        .filter(_time_partition_key(col("time"), sums) == col("_lane"))
        .withColumn("_block", floor_to_multiple("time", bucket_size))
    )

    # A probe sorts before events with the same timestamp.
    sort_columns = [col("time"), col("_is_event")]
    bucket_window = Window.partitionBy(*by, "_lane", "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = bucket_window.orderBy(*sort_columns)
    desc_window = bucket_window.orderBy(*map(desc, sort_columns))
    partial_sums, totals = [], []
    for name, spec in sums.items():
        last_bucket_sum = F.sum(_value_for_shift(0, name)).over(asc_window)
        first_bucket_sum = F.sum(_value_for_shift(spec.span, name)).over(desc_window)
        partial_sums.append(
            (zeroifnull(last_bucket_sum) + zeroifnull(first_bucket_sum)).alias(name)
        )
        full_bucket_sum = col("_wholes")[col("_block")][name]
        totals.append((col(name) + zeroifnull(full_bucket_sum)).alias(name))

    probe_sums = (
        rows.withColumn("_is_event", isnull("_probe"))
        .select(*by, "time", "_lane", "_block", "_probe", *partial_sums)
        .filter("_probe IS NOT NULL")
    )
    bucket_sums = _sum_full_buckets(rows, by, sums)
    return probe_sums.join(bucket_sums, [*by, "_lane"]).select(
        *by, "time", "_probe.*", *totals
    )
