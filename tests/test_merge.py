from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from cabledger import workspace
from cabledger.feeds import RIDE_COLUMNS, RIDE_KEY
from cabledger.operators import skew
from cabledger.operators.merge import merge_rides
from cabledger.operators.tally import aggregate_rides
from tests import rows
from tests.compare import assert_same_rows
from tests.rows import at, count_values, fare, make_fares_df, trip, make_trips_df

KEY_STRATEGY = st.fixed_dictionaries(
    {
        "medallion": st.sampled_from(["CAB", "cab", None]),
        "pickup_datetime": st.sampled_from([at(), at(seconds=1)]),
        "month": st.sampled_from([1, 2]),
    }
)


def repeated(df, num_copies):
    return df.withColumn("copy", explode(sequence(lit(1), lit(num_copies)))).drop(
        "copy"
    )


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "difference",
    [
        {"medallion": "CAB "},
        {"hack_license": "BO"},
        {"vendor_id": "va"},
        {"pickup_datetime": at(seconds=1)},
        {"month": 2},
        {"total_amount": None},
    ],
    ids=lambda difference: next(iter(difference)),
)
def test_key_mismatch_or_null_required_field_prevents_match(spark, difference):
    assert merge_rides(
        make_trips_df(spark, trip()), make_fares_df(spark, fare(**difference))
    ).isEmpty()


def test_duplicate_keys_fan_out_and_keep_source_file_month(spark):
    rides = merge_rides(
        make_trips_df(spark, *[trip(month=7)] * 2),
        make_fares_df(spark, *[fare(month=7)] * 3),
    )
    assert tuple(rides.columns) == RIDE_COLUMNS
    assert count_values(rides, "month", "pickup_time") == {(7, "12:00"): 6}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(KEY_STRATEGY, min_size=1, max_size=25),
    st.lists(KEY_STRATEGY, min_size=1, max_size=25),
)
def test_merge_and_aggregates_match_nested_loop_join(spark, trip_keys, fare_keys):
    trips = [trip(**key, trip_time_in_secs=i) for i, key in enumerate(trip_keys)]
    fares = [fare(**key, tip_amount=i) for i, key in enumerate(fare_keys)]
    expected_pairs = Counter(
        (t["trip_time_in_secs"], f["tip_amount"])
        for t in trips
        for f in fares
        if t["medallion"] and all(t[column] == f[column] for column in RIDE_KEY)
    )
    feeds = make_trips_df(spark, *trips), make_fares_df(spark, *fares)
    assert (
        count_values(merge_rides(*feeds), "trip_time_in_secs", "tip_amount")
        == expected_pairs
    )

    sums = {
        "trip_sums": {"secs": "trip_time_in_secs"},
        "fare_sums": {"tips": "tip_amount"},
    }
    for grouping in ({}, {"trip_by": ["rate_code"]}):
        groups = aggregate_rides(*feeds, **sums, **grouping).collect()
        assert sum(group.rides for group in groups) == len(expected_pairs)
        assert sum(group.secs for group in groups) == sum(
            secs for secs, _ in expected_pairs
        )
        assert sum(group.tips for group in groups) == sum(
            tip for _, tip in expected_pairs
        )


def test_hot_key_aggregation_avoids_join_explosion(spark):
    trips = make_trips_df(spark, trip())
    fares = make_fares_df(spark, fare())
    groups = aggregate_rides(
        repeated(trips, 10**6), repeated(fares, 10**6), fare_by=["tip_amount"]
    )
    assert count_values(groups, "rides") == {10**12: 1}


@pytest.mark.parametrize(
    ("trip_copies", "fare_copies"), [(60_000, 2), (2, 60_000), (2_500, 2_500)]
)
def test_merge_spreads_hot_key_across_partitions(spark, trip_copies, fare_copies):
    trips = repeated(make_trips_df(spark, trip()), trip_copies)
    fares = repeated(make_fares_df(spark, fare()), fare_copies)
    partition_sizes = count_rows_per_partition(merge_rides(trips, fares))
    assert sum(partition_sizes) == trip_copies * fare_copies
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_high_cardinality_aggregation_spreads_hot_key_across_partitions(spark):
    def explode_distinct_values(df, column):
        return df.withColumn(
            column, explode(expr("CAST(sequence(1, 2000) AS array<float>)"))
        )

    trips = explode_distinct_values(make_trips_df(spark, trip()), "trip_distance")
    fares = explode_distinct_values(make_fares_df(spark, fare()), "fare_amount")
    with rows.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups = aggregate_rides(
            trips, fares, trip_by=["trip_distance"], fare_by=["fare_amount"]
        )
        partition_sizes = count_rows_per_partition(groups)
    assert sum(partition_sizes) == 2_000 * 2_000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_many_hot_keys_are_all_salted(spark):
    left = spark.range(2_000 * 3_000).selectExpr("id % 2000 AS key")
    hot_keys = skew.find_hot_keys(
        left, spark.range(2_000).selectExpr("id AS key"), ["key"]
    )
    assert hot_keys.count == hot_keys.table.filter("left_pieces > 1").count() == 2_000


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_skew_join_matches_inner_join_for_hot_null_and_regular_keys(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    left = spark.range(20_000).selectExpr(
        "nullif(if(id < 19000, id % 5, id), 4) AS key", "id AS l"
    )
    right = spark.range(30).selectExpr(
        "nullif(if(id < 15, id % 5, 19000 + id), 4) AS key", "id AS r"
    )
    assert skew.find_hot_keys(left, right, ["key"]).count == 5
    assert_same_rows(skew.skew_join(left, right, ["key"]), left.join(right, "key"))


@pytest.mark.parametrize(
    ("sizes", "pieces"),
    [
        ((1_000, 0), (2, 1)),
        ((2_500, 2_500), (5, 5)),
        ((10**11, 1_000), (1_600, 1)),
        ((10**6, 4 * 10**6), (20, 80)),
    ],
)
def test_salt_counts_scale_with_row_counts_up_to_max_pairs(spark, sizes, pieces):
    salt_counts = skew.compute_salt_counts(*map(lit, sizes), max_pairs=1_600)
    assert tuple(spark.range(1).select(*salt_counts).first()) == pieces
