"""Test the generic operators against brute-force results on random data with many ties."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from cabledger import workspace
from cabledger.functions.clock import MICROS_PER_HOUR
from cabledger.operators import proximity
from cabledger.operators.copies import replicate_rows
from cabledger.operators.quantiles import (
    lower_quantile,
    percentile,
    compute_cumulative_frequencies,
)
from cabledger.operators.timeline import (
    collapse_spans,
    with_busy_until,
    asof_join,
    with_session_start,
)
from cabledger.sources.tables import create_local_df
from tests.rows import count_values, count_shuffled_rows


@pytest.fixture
def chance():
    return random.Random(7)


def test_replicate_rows_numbers_copies_and_distributes_large_counts(spark):
    rows = [("none", 0), ("two", 2), ("many", 450_001)]
    counts_df = create_local_df(spark, rows, "name string, n bigint")
    replicated_df = replicate_rows(counts_df, "n", number="i").withColumn(
        "task", spark_partition_id()
    )
    summary_df = replicated_df.groupBy("name").agg(
        count("*"), count_distinct("i"), F.max("i"), count_distinct("task") > 1
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        ("many", 450_001, 450_001, 450_000, True),
        ("two", 2, 2, 1, False),
    ]


@pytest.mark.parametrize("few_values", [False, True])
def test_weighted_quantiles_are_exact(spark, chance, few_values):
    def random_value():
        scaled_value = chance.gauss(0, 10 ** chance.randint(-3, 9))
        return chance.choice([0.0, -0.0, 1.0, None, 5e-324, scaled_value])

    rows = [
        (chance.choice("ab"), random_value(), chance.randint(1, 4)) for _ in range(1500)
    ]
    rows += [("single", 3.0, 1), ("unknown", None, 2)]
    df = create_local_df(spark, rows, "g string, v double, w int")
    results = (
        compute_cumulative_frequencies(df, ["g"], "v", "w", few_values=few_values)
        .groupBy("g")
        .agg(
            *(percentile("v", p) for p in (0.0, 0.03, 0.5, 0.99, 1.0)),
            lower_quantile("v", 9, 10),
        )
        .collect()
    )
    assert len(results) == 4
    for group, *quantiles in results:
        values = sorted(
            v for g, v, w in rows for _ in range(w) if g == group and v is not None
        )
        if not values:
            assert quantiles == [None] * 6
            continue
        assert quantiles[:5] == pytest.approx(
            np.percentile(values, [0, 3, 50, 99, 100]).tolist()
        )
        assert quantiles[5] == values[math.ceil(len(values) * 9 / 10) - 1]


def generate_random_intervals(rng):
    starts = {
        (rng.choice("ab"), rng.randint(-300, 300) * MICROS_PER_HOUR // 2)
        for _ in range(150)
    }
    return [
        (key, start, start + rng.choice([0, 1, 2, 6, 13]) * MICROS_PER_HOUR)
        for key, start in starts
    ]


def test_busy_until_crosses_block_boundaries(spark, chance):
    intervals = generate_random_intervals(chance)
    result_df = with_busy_until(
        create_local_df(spark, intervals, "k string, start bigint, end bigint"), ["k"]
    )
    assert count_values(result_df, "k", "start", "busy_until") == Counter(
        (
            key,
            start,
            max(
                (e for k, s, e in intervals if k == key and s < start < e), default=None
            ),
        )
        for key, start, _ in intervals
    )


def test_collapsing_intervals_preserves_sessions(spark, chance):
    intervals = generate_random_intervals(chance)
    gap = 2 * MICROS_PER_HOUR
    expected = Counter()
    session_starts = {}
    session_ends = {}
    for key, start, end in sorted(intervals):
        if key not in session_ends or start > session_ends[key] + gap:
            session_starts[key] = start
        session_ends[key] = max(session_ends.get(key, end), end)
        expected[key, session_starts[key]] += 1
    df = create_local_df(spark, intervals, "k string, start bigint, end bigint")
    sessions_df = with_session_start(
        collapse_spans(df, ["k"], gap, n=count("*")), ["k"], gap
    )
    session_sizes = sessions_df.groupBy("k", "session_start").sum("n").collect()
    assert {(key, start): n for key, start, n in session_sizes} == expected


def test_asof_join_finds_nearest_events_in_both_directions(spark, chance):
    events = [(key, start) for key, start, _ in generate_random_intervals(chance)]
    probes = [
        (chance.choice("abc"), chance.randint(-300, 300) * MICROS_PER_HOUR // 2)
        for _ in range(400)
    ]
    lookback = 2 * MICROS_PER_HOUR
    lookahead = 7 * MICROS_PER_HOUR
    schema = "k string, time bigint"
    result_df = asof_join(
        create_local_df(spark, probes, schema),
        create_local_df(spark, events, schema),
        ["k"],
        back=lookback,
        ahead=lookahead,
    )
    assert count_values(result_df, "k", "time", "before.time", "after.time") == Counter(
        (
            key,
            time,
            max(
                (t for k, t in events if k == key and 0 <= time - t <= lookback),
                default=None,
            ),
            min(
                (t for k, t in events if k == key and 0 < t - time <= lookahead),
                default=None,
            ),
        )
        for key, time in probes
    )


@pytest.mark.parametrize(("extent", "width"), [(25, 4), (60, 4), (60, 8)])
def test_neighbour_search_matches_pairwise_comparison(
    spark, chance, monkeypatch, extent, width
):
    monkeypatch.setattr(proximity, "_BLOCK_CELLS", width)
    points = sorted(
        {
            (
                chance.choice("aaaaaaaabc"),
                *(chance.randint(-extent, extent) for _ in "xyz"),
            )
            for _ in range(1500)
        }
    )
    tolerances = {"x": 4, "y": 10, "z": 7}
    owners = np.array([p[0] for p in points])
    coords = np.array([p[1:] for p in points])
    within_tolerance = (abs(coords[:, None] - coords) <= list(tolerances.values())).all(
        axis=2
    )
    has_neighbour = (within_tolerance & (owners[:, None] != owners)).any(axis=1)
    assert 0 < has_neighbour.sum() < len(points)

    df = create_local_df(spark, points, "owner string, x bigint, y bigint, z bigint")
    result_df = proximity.find_points_with_neighbour(df, tolerances, "owner")
    expected = Counter(
        point for point, is_match in zip(points, has_neighbour) if is_match
    )
    assert count_values(result_df, *df.columns) == expected


def test_neighbour_search_handles_dense_cell(spark):
    dense_df = spark.range(9_000).selectExpr(
        "'crowd' AS owner", "id % 100 AS x", "id div 100 AS y"
    )
    sparse_points = [
        ("near", 199, 0),
        ("near", 201, 5),
        ("far", 50, 190),
        ("far", 51, 189),
    ]
    df = dense_df.union(
        create_local_df(spark, sparse_points, "owner string, x bigint, y bigint")
    )
    result_df = proximity.find_points_with_neighbour(df, {"x": 100, "y": 100}, "owner")
    points_by_owner = defaultdict(set)
    for owner, x, y in result_df.collect():
        points_by_owner[owner].add((x, y))
    assert points_by_owner == {
        "near": {(199, 0)},
        "far": {(51, 189)},
        "crowd": {(99, y) for y in range(90)} | {(x, 89) for x in range(100)},
    }


def test_cells_with_neighbour_in_same_block_are_not_replicated(
    spark, chance, monkeypatch
):
    shuffle_counts = []

    def store_spy(df):
        shuffle_counts.append(count_shuffled_rows(df, "x_min"))
        return workspace.store(df)

    monkeypatch.setattr(proximity, "store", store_spy)
    tolerances = dict.fromkeys("vwxyz", 9)
    points = [(n, *(chance.randint(-20, 19) for _ in tolerances)) for n in range(1500)]
    coords = np.array([point[1:] for point in points])
    has_neighbour = (abs(coords[:, None] - coords) <= 9).all(axis=2).sum(axis=1) > 1

    df = create_local_df(
        spark, points, ", ".join(f"{name} bigint" for name in ("owner", *tolerances))
    )
    result_df = proximity.find_points_with_neighbour(df, tolerances, "owner")
    assert count_values(result_df, "owner") == Counter(
        np.flatnonzero(has_neighbour).tolist()
    )
    assert 0 < sum(shuffle_counts) < len(points)
