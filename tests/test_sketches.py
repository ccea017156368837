from collections import Counter, defaultdict

import numpy as np
import pytest

from cabledger.reports import queries, sketches
from cabledger.sql import with_shared_views
from tests.compare import run_sql
from tests.rows import trip, make_trips_df

parametrize_data_dirs = pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])


def run_exact_query(query, data_dir):
    result = run_sql(with_shared_views(query), data_dir)
    return [tuple(row.values()) for row in result.to_pylist()]


@parametrize_data_dirs
def test_approx_active_drivers_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_exact_query(
        "SELECT coalesce(month::VARCHAR, 'all'), count(*), count(DISTINCT hack_license), "
        "count(DISTINCT medallion) FROM trips GROUP BY ROLLUP (month)",
        data_dir,
    )
    estimates = {
        row.period: row
        for row in queries.approx_active_drivers(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for period, trip_count, driver_count, cab_count in exact_counts:
        assert estimates[period].trips == trip_count
        assert estimates[period][2:] == pytest.approx(
            (driver_count, cab_count), rel=0.05, abs=2
        )


def test_merges_separately_stored_monthly_sketches(spark, tmp_path):
    def make_monthly_trips(month, start_id):
        ids_df = spark.range(start_id, start_id + 100_000).selectExpr(
            "string(id) AS id"
        )
        template_df = make_trips_df(spark, trip(month=month)).drop("hack_license")
        return ids_df.withColumnRenamed("id", "hack_license").withColumns(
            {name: template_df.select(name).scalar() for name in template_df.columns}
        )

    sketches.store_activity_sketches(make_monthly_trips(1, 0), str(tmp_path))
    sketches.store_activity_sketches(make_monthly_trips(2, 50_000), str(tmp_path))
    estimates = {
        row.period: row
        for row in sketches.estimate_activity(spark, str(tmp_path)).collect()
    }
    assert tuple(estimates["all"])[1:] == pytest.approx((200_000, 150_000, 1), rel=0.03)


@parametrize_data_dirs
def test_fare_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals_by_month = defaultdict(list)
    for month, total in run_exact_query(
        "SELECT month, total_amount FROM fares ORDER BY 2", data_dir
    ):
        if np.isfinite(total):
            totals_by_month[month].append(total)
    quantiles = queries.approx_fare_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (month, percentile)
        for month in sorted(totals_by_month)
        for percentile in (1, 25, 50, 75, 99)
    ]
    for month, percentile, fare_count, amount in quantiles:
        assert fare_count == len(totals_by_month[month])
        ranks = np.flatnonzero(np.array(totals_by_month[month]) == amount) + 1
        assert (
            np.abs(ranks - fare_count * percentile / 100).min()
            <= 0.002 * fare_count + 1
        )


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    rows_by_medallion = {row.medallion: row for row in rows}
    assert len(rows_by_medallion) == len(rows)
    assert {m for m, n in exact_counts.items() if n >= 0.005 * total} <= set(
        rows_by_medallion
    )
    for medallion, row in rows_by_medallion.items():
        assert exact_counts[medallion] >= 0.004 * total
        assert abs(row.trips - exact_counts[medallion]) <= 0.001 * total
        assert row.total_trips == total


@parametrize_data_dirs
def test_frequent_medallions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    medallions = run_exact_query(
        "SELECT medallion FROM raw_trips WHERE medallion IS NOT NULL", data_dir
    )
    rows = queries.frequent_medallions(spark, data_dir).collect()
    assert_heavy_hitters(rows, Counter(medallion for (medallion,) in medallions))


def test_frequent_medallions_when_cardinality_exceeds_sketch_capacity(spark):
    medallion_expr = (
        "CASE WHEN id % 200 = 0 THEN 'just' WHEN id % 251 = 1 THEN 'not quite' "
        "WHEN id > 300000 THEN 'late' ELSE string(id) END AS medallion"
    )
    trips_df = spark.range(400_000, numPartitions=70).selectExpr(medallion_expr)
    exact_counts = Counter(trips_df.toArrow()["medallion"].to_pylist())
    assert_heavy_hitters(
        sketches.find_frequent_medallions(trips_df).collect(), exact_counts
    )


def test_frequent_medallions_is_empty_for_all_null_input(spark):
    trips_df = spark.range(3).selectExpr("string(NULL) AS medallion")
    assert sketches.find_frequent_medallions(trips_df).collect() == []
