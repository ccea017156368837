"""Test physical plan properties that can't be verified from results on small datasets."""

import re

import pytest

from cabledger.catalog import discover_queries
from cabledger.feeds import TRIPS
from cabledger.operators import tally
from cabledger.operators.cleaning import clean_trips
from cabledger.operators.merge import merge_rides
from cabledger.sources.monthly import filter_by_months
from cabledger.sources.tables import load_trips_and_fares, load_trips
from tests.rows import settings

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with settings(spark, spark_conf):
        yield explain


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_cleaning_scans_once_with_column_pruning_and_filter_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(clean_trips(load_trips(spark, small_dir)))
    assert "Exchange" not in plan
    assert get_scanned_columns(plan) == [{*TRIPS.required, "file_number"}]
    assert all(f"IsNotNull({name})" in plan for name in TRIPS.required)


def test_merge_shuffles_each_feed_once_and_pushes_down_month_filter(
    spark, small_dir, plan_of
):
    plan = plan_of(
        merge_rides(
            *(
                filter_by_months(df, [2, 3])
                for df in load_trips_and_fares(spark, small_dir)
            )
        )
    )
    assert (
        plan.count("Exchange hashpartitioning(pickup_datetime")
        == plan.count("Exchange")
        == 2
    )
    assert plan.count("In(file_number, [2,3])") == 2


@pytest.mark.parametrize(
    "name",
    [
        "merge_reconciliation",
        "merge_one_row_per_key",
        "slot_demand_by_month",
        "daily_revenue_trend",
        "fare_formula_fit",
        "estimate_missing_fares",
    ],
)
def test_per_key_aggregates_scan_each_feed_once_without_join(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert "Join" not in plan
    assert len(get_scanned_columns(plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning.*pickup_datetime", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "fare_percentiles_by_slot",
        "pickup_cell_heatmap",
        "busiest_cells_per_slot",
        "tips_by_payment_and_distance",
        "fare_outliers",
    ],
)
def test_grouped_rides_shuffle_each_feed_once(
    spark, small_dir, plan_of, monkeypatch, name
):
    plans = []

    def paired_groups_spy(*args):
        plans.append(plan_of(groups_df := original_paired_groups(*args)))
        return groups_df

    original_paired_groups = tally._paired_groups
    monkeypatch.setattr(tally, "_paired_groups", paired_groups_spy)
    QUERIES[name](spark, small_dir)
    assert [plan.count("Exchange") for plan in plans] == [2]


def test_month_scan_lists_only_requested_partitions(spark, small_dir):
    files = QUERIES["scan_month_parquet"](spark, small_dir).inputFiles()
    assert {re.search(r"month=(\d+)", path).group(1) for path in files} == {
        "1",
        "2",
        "3",
    }


def test_top_cells_apply_partial_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["busiest_cells_per_slot"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "overlapping_trips",
        "recover_unmatched_fares",
        "poolable_trips",
        "trips_in_progress",
        "reverse_geocode_pickups",
        "unusual_ride_scores",
        "stratified_ride_sample",
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_single_partition(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search(r"Python|CartesianProduct|NestedLoop|SinglePartition", plan)
