import math
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from cabledger.feeds import RIDE_COLUMNS
from cabledger.operators import sampling
from cabledger.operators.sampling import stratified_sample
from cabledger.reports.queries import stratified_ride_sample
from cabledger.sql import with_shared_views
from tests.compare import assert_same_rows, run_sql
from tests.rows import count_values


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_sample_is_proportional_subset_of_each_stratum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rides = run_sql(with_shared_views("FROM merged_table"), data_dir).to_pylist()
    sample = stratified_ride_sample(spark, data_dir).toArrow().to_pylist()

    def get_stratum(ride):
        return ride["month"], ride["pickup_time"]

    def to_multiset(rows):
        row_strings = (str([row[name] for name in RIDE_COLUMNS]) for row in rows)
        return Counter(text.replace("-0.0", "0.0") for text in row_strings)

    stratum_sizes = Counter(map(get_stratum, rides))
    sample_sizes = Counter(map(get_stratum, sample))
    assert sample_sizes == {
        key: math.ceil(size / 100) for key, size in stratum_sizes.items()
    }
    assert to_multiset(sample) <= to_multiset(rides)
    assert all(
        r["weight"] == stratum_sizes[get_stratum(r)] / sample_sizes[get_stratum(r)]
        for r in sample
    )
    tipped_fraction = sum(ride["tip_amount"] > 0 for ride in rides) / len(rides)
    estimate = sum(ride["weight"] for ride in sample if ride["tip_amount"] > 0) / len(
        rides
    )
    assert abs(estimate - tipped_fraction) <= 3 / math.sqrt(len(sample))


def test_sample_depends_only_on_rows_and_seed(spark):
    df = spark.range(5_000).selectExpr("id % 3 AS stratum", "id div 7 AS value")
    sample_df = stratified_sample(df, ["stratum"], 50)
    shuffled_df = df.orderBy(rand(1)).repartition(5)
    assert_same_rows(stratified_sample(shuffled_df, ["stratum"], 50), sample_df)
    assert count_values(
        stratified_sample(df, ["stratum"], 50, seed=1), "value"
    ) != count_values(sample_df, "value")


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )
    sample_counts = count_values(stratified_sample(df, ["stratum"], 100), "value")
    assert sample_counts.total() == 3_000
    assert 900 < sample_counts[-1] < 1_100


def test_small_strata_are_sampled_uniformly(spark):
    df = spark.range(12_000).selectExpr("id div 4 AS stratum", "id % 4 AS value")
    sample_counts = count_values(stratified_sample(df, ["stratum"], 100), "value")
    assert all(650 < sample_counts[value] < 850 for value in range(4))


def test_retry_after_too_few_candidates_returns_same_sample(spark, monkeypatch):
    df = spark.range(6_000).selectExpr("id % 40 AS stratum", "id AS value")
    expected = stratified_sample(df, ["stratum"], 50).toArrow()
    monkeypatch.setattr(sampling, "_SPARE_DEVIATIONS", 0)
    assert_same_rows(stratified_sample(df, ["stratum"], 50), expected)
