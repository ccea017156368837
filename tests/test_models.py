import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from cabledger.feeds import RIDE_KEY
from cabledger.models import (
    anomalies,
    duration,
    forecast,
    queries,
    stands,
    tariff,
    tipping,
)
from cabledger.operators.merge import merge_rides
from cabledger.sources.tables import load_trips_and_fares, load_trips
from cabledger.sql import with_shared_views
from cabledger.workspace import store_and_count
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, count_values, fare, make_fares_df, trip, make_trips_df

parametrize_data_dirs = pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
RIDE_KEY_SQL = ", ".join(RIDE_KEY)
VALID_TRIPS_SQL = "FROM timed_trips WHERE isfinite(trip_distance) AND trip_distance > 0 AND trip_distance <= 100"


def sql(statement, data_dir):
    return run_sql(with_shared_views(statement), data_dir)


def compute_auc(is_positive, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_tariff_fit_recovers_coefficients_and_skips_small_or_collinear_samples(spark):
    rides_by_vendor = {
        "varied": [(1 + i % 4, 60 * (3 + i % 5)) for i in range(12)],
        "too few": [(1 + i % 4, 60 * (3 + i % 5)) for i in range(9)],
        "one distance": [(0.1, 60 * (i + 1)) for i in range(12)],
        "one speed": [(i + 1, 180 * (i + 1)) for i in range(12)],
    }
    trips, fares = [], []
    for vendor, rides in rides_by_vendor.items():
        for i, (miles, secs) in enumerate(rides):
            key = {"vendor_id": vendor, "pickup_datetime": at(hours=i)}
            trips.append(trip(**key, trip_distance=miles, trip_time_in_secs=secs))
            fares.append(fare(**key, fare_amount=3 + 2.5 * miles + 0.25 * secs / 60))
    (result,) = tariff.fit_vendor_tariffs(
        make_trips_df(spark, *trips), make_fares_df(spark, *fares)
    ).collect()
    assert result[:2] == ("varied", 12)
    assert result[2:] == pytest.approx((3, 2.5, 0.25, 0), abs=1e-6)


@parametrize_data_dirs
def test_duration_model_predicts_holdout_months(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.trip_duration_model(spark, data_dir).toArrow()
    holdout = sql(
        f"SELECT {RIDE_KEY_SQL}, trip_distance, trip_time_in_secs {VALID_TRIPS_SQL} AND month > 10",
        data_dir,
    )
    assert_same_rows(result.drop_columns("predicted_secs"), holdout)
    predicted = result["predicted_secs"].to_numpy()
    actual = result["trip_time_in_secs"].to_numpy()
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    if folder == "large_dir":
        median = sql(
            f"SELECT median(trip_time_in_secs) {VALID_TRIPS_SQL} AND month <= 10",
            data_dir,
        )
        assert (
            abs(predicted - actual).mean()
            <= 0.5 * abs(median[0][0].as_py() - actual).mean()
        )


def test_reloaded_duration_model_gives_same_predictions_without_label(
    spark, small_dir, tmp_path
):
    trips = load_trips(spark, small_dir)
    model = duration.fit_duration_model(trips.where("month <= 10"))
    duration.fit_duration_model(trips.where("month <= 10").repartition(7)).save(
        f"{tmp_path}/model"
    )
    holdout = duration.filter_plausible_trips(trips.where("month > 10"))
    input_cols = [
        "pickup_datetime",
        "trip_distance",
        "pickup_longitude",
        "pickup_latitude",
    ]
    assert_same_rows(
        duration.predict_duration(
            PipelineModel.load(f"{tmp_path}/model"), holdout.select(*input_cols)
        ),
        duration.predict_duration(model, holdout).select(*input_cols, "predicted_secs"),
    )


def test_duration_model_learns_rare_zone_effect_at_high_cardinality(spark):
    def make_zone_trip(zone, **overrides):
        return trip(pickup_longitude=-80.01 + 0.02 * zone, **overrides)

    common_trips = [
        make_zone_trip(zone, trip_time_in_secs=500 + 4 * i)
        for zone in range(500)
        for i in range(50)
    ]
    train_df = make_trips_df(
        spark, *common_trips, *[make_zone_trip(500, trip_time_in_secs=6_000)] * 45
    )
    test_df = make_trips_df(spark, make_zone_trip(0), make_zone_trip(500))
    predictions = duration.predict_duration(
        duration.fit_duration_model(train_df), test_df
    )
    common_zone_secs, rare_zone_secs = sorted(
        count_values(predictions, "predicted_secs")
    )
    assert common_zone_secs == pytest.approx(600, rel=0.05)
    assert rare_zone_secs > 4 * common_zone_secs


def test_fit_accepts_single_row_and_rejects_empty_input(spark):
    trips = make_trips_df(spark, trip())
    fares = make_fares_df(spark, fare())
    duration_prediction = duration.predict_duration(
        duration.fit_duration_model(trips), trips
    ).first()
    assert duration_prediction.predicted_secs == pytest.approx(600)
    tip_predictions = tipping.predict_tip_probability(
        tipping.fit_tipping_model(trips, fares), merge_rides(trips, fares)
    )
    assert 0.5 < tip_predictions.first().tip_probability <= 1
    with pytest.raises(ValueError, match="no rows"):
        duration.fit_duration_model(trips.where("month = 2"))


@parametrize_data_dirs
def test_tipping_model_predicts_holdout_months(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.tip_likelihood_model(spark, data_dir).toArrow()
    holdout = sql(
        f"SELECT {RIDE_KEY_SQL}, fare_amount, tip_amount > 0 AS tipped FROM rides WHERE month > 10 "
        "AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount)",
        data_dir,
    )
    assert_same_rows(result.drop_columns("tip_probability"), holdout)
    probabilities = result["tip_probability"].to_numpy()
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if folder == "large_dir":
        assert compute_auc(result["tipped"].to_numpy(), probabilities) >= 0.62


def test_tipping_model_has_no_target_leakage_from_tip_or_total(spark, small_dir):
    feeds = load_trips_and_fares(spark, small_dir)
    unlabelled = merge_rides(*feeds).drop("tip_amount", "total_amount")
    assert (
        tipping.predict_tip_probability(
            tipping.fit_tipping_model(*feeds), unlabelled
        ).count()
        == unlabelled.count()
    )


def test_tipping_model_predicts_after_session_uses_observation(spark):
    store_and_count(spark.range(1))
    trips = make_trips_df(spark, trip())
    fares = make_fares_df(spark, fare(), fare(tip_amount=0))
    tip_predictions = tipping.predict_tip_probability(
        tipping.fit_tipping_model(trips, fares), merge_rides(trips, fares)
    )
    assert tip_predictions.first().tip_probability == pytest.approx(0.5)


@parametrize_data_dirs
def test_forecast_covers_horizon_and_beats_naive_baselines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = (
        queries.slot_demand_forecast(spark, data_dir)
        .toPandas()
        .sort_values("slot_start")
    )
    trips = sql("SELECT slot_start, pickup_datetime FROM trips", data_dir).to_pandas()
    horizon_start = trips.pickup_datetime.max().normalize() - timedelta(days=27)
    slots = pd.date_range(
        horizon_start - timedelta(days=7), periods=35 * 96, freq="15min"
    )
    counts = trips.slot_start.value_counts().reindex(slots, fill_value=0)
    last_week, actual = np.split(counts.values, [672])
    assert result.slot_start.tolist() == slots[672:].tolist()
    assert result.trips.tolist() == actual.tolist()
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    if folder == "large_dir":
        baselines = (np.tile(last_week, 4), last_week.mean())
        mse = ((result.forecast.values - actual) ** 2).mean()
        assert all(mse < ((baseline - actual) ** 2).mean() for baseline in baselines)


def test_forecast_captures_seasonality_and_ignores_spikes_and_holdout_data(spark):
    monday = datetime(2024, 1, 1, 8)
    history = [
        trip(pickup_datetime=monday + timedelta(days=day)) for day in range(84)
    ] * 3
    history += [trip(pickup_datetime=monday + timedelta(days=80, hours=12))] * 1_000
    holdout_trip = trip(pickup_datetime=monday + timedelta(days=111))
    low_volume_backtest, high_volume_backtest = (
        forecast.backtest_forecast(
            make_trips_df(spark, *history, *[holdout_trip] * n)
        ).drop("trips")
        for n in (1, 500)
    )
    assert_same_rows(low_volume_backtest, high_volume_backtest)
    for slot, predicted in low_volume_backtest.collect():
        assert predicted == pytest.approx(
            3 if (slot.hour, slot.minute) == (8, 0) else 0, abs=0.6
        )


def test_forecast_uses_history_older_than_one_year(spark):
    def forecast_noon_demand(old_trip_count):
        weekly_counts = {week: old_trip_count if week < 20 else 2 for week in range(80)}
        rows = [
            trip(pickup_datetime=at(weeks=week))
            for week, n in weekly_counts.items()
            for _ in range(n)
        ]
        rows += [
            trip(pickup_datetime=at(weeks=week, hours=1)) for week in weekly_counts
        ]
        return max(
            count_values(
                forecast.backtest_forecast(make_trips_df(spark, *rows)), "forecast"
            )
        )

    assert forecast_noon_demand(6) > forecast_noon_demand(2) + 0.05


def test_forecast_is_robust_to_old_outlier_timestamp_and_data_gap(spark):
    slots = spark.range(364 * 96).withColumn("copy", explode(sequence(lit(1), lit(50))))
    outlier = make_trips_df(spark, trip(pickup_datetime=datetime(1970, 1, 1)))
    slot_start_expr = "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL '15' MINUTE"
    full_year = slots.crossJoin(outlier).withColumn(
        "pickup_datetime", F.expr(slot_start_expr)
    )
    for history in (full_year, full_year.where("id div 672 NOT BETWEEN 10 AND 44")):
        result = forecast.backtest_forecast(
            history.select(*outlier.columns).union(outlier)
        )
        assert [row.forecast for row in result.collect()] == pytest.approx([50] * 2688)


def test_forecast_without_history_is_zero(spark):
    assert count_values(
        forecast.backtest_forecast(make_trips_df(spark, trip())), "forecast"
    ) == {0.0: 2688}


def test_prediction_intervals_cover_holdout_despite_outlier_timestamps(
    spark, large_dir
):
    trips = load_trips(spark, large_dir).where(
        "pickup_datetime < TIMESTAMP_NTZ '2024-10-29'"
    )
    backtest = forecast.backtest_forecast(trips).toPandas().sort_values("slot_start")
    outliers = make_trips_df(
        spark, *(trip(pickup_datetime=datetime(year, 1, 1)) for year in (1970, 2099))
    )
    history = trips.where("pickup_datetime < TIMESTAMP_NTZ '2024-10-01'").union(
        outliers
    )
    predictions = (
        forecast.forecast_with_intervals(history).toPandas().sort_values("slot_start")
    )
    assert predictions.slot_start.tolist() == backtest.slot_start.tolist()
    assert predictions.forecast.values == pytest.approx(backtest.forecast.values)
    low = predictions.low.values
    high = predictions.high.values
    actual = backtest.trips.values
    assert (low >= 0).all() and predictions.forecast.round().between(low, high).all()
    assert 0.85 < ((low <= actual) & (actual <= high)).mean() < 0.97


def test_forecast_with_intervals_handles_single_row_and_empty_input(spark):
    assert (
        forecast.forecast_with_intervals(make_trips_df(spark, trip()), days=2).count()
        == 192
    )
    assert forecast.forecast_with_intervals(make_trips_df(spark)).isEmpty()


def assert_converged(clusters, points):
    centroids = np.array([(row.longitude, row.latitude) for row in clusters])
    assert [row.stand for row in clusters] == list(range(1, len(clusters) + 1))
    assert centroids.tolist() == sorted(centroids.tolist())
    squared_distances = (((points[:, None] - centroids) * [0.76, 1]) ** 2).sum(axis=2)
    for i, row in enumerate(clusters):
        in_cluster = squared_distances.argmin(axis=1) == i
        assert row.pickups == in_cluster.sum() > 0
        assert row.squared_error == pytest.approx(
            squared_distances[in_cluster, i].sum(), rel=1e-9, abs=1e-15
        )
        assert abs(points[in_cluster].mean(axis=0) - centroids[i]).max() <= 0.001
    total_sum_of_squares = (((points - points.mean(axis=0)) * [0.76, 1]) ** 2).sum()
    assert sum(row.squared_error for row in clusters) <= 0.05 * total_sum_of_squares


@parametrize_data_dirs
def test_stand_clustering_converges_with_low_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    coordinates_sql = "pickup_longitude::DOUBLE, pickup_latitude::DOUBLE"
    pickups_sql = (
        f"SELECT {coordinates_sql} FROM trips WHERE {stands.CITY_BOUNDS_FILTER}"
    )
    clusters = sorted(queries.pickup_stands(spark, data_dir).collect())
    assert len(clusters) == 20
    assert_converged(clusters, np.column_stack(sql(pickups_sql, data_dir).columns))


@pytest.mark.parametrize(("positions", "expected"), [(3, 3), (25, 20)])
def test_stand_clustering_handles_few_closely_spaced_points(spark, positions, expected):
    points = [(round(-73.98 + i * i * 1e-6, 6), 40.75) for i in range(positions)] * 2
    trips = make_trips_df(
        spark, *(trip(pickup_longitude=x, pickup_latitude=y) for x, y in points)
    )
    clusters = sorted(stands.propose_stands(trips).collect())
    assert len(clusters) == expected
    assert_converged(clusters, np.array(points))


@pytest.mark.parametrize(
    ("reason", "faults"),
    [
        (
            "price",
            {"fare_amount": "fare_amount * 6", "total_amount": "total_amount * 6"},
        ),
        ("duration", {"trip_time_in_secs": "trip_time_in_secs * 12"}),
        ("place", {"pickup_latitude": "pickup_latitude + 2"}),
        ("distance", {"trip_distance": "trip_distance * 1000"}),
        ("extras", {"total_amount": "total_amount * 4"}),
    ],
)
def test_detects_injected_anomalies_in_holdout_rides(spark, large_dir, reason, faults):
    rides = merge_rides(*load_trips_and_fares(spark, large_dir))
    model = anomalies.fit_anomaly_model(rides.where("month <= 10"))
    holdout = rides.where("month > 10").withColumn("planted", lit(False))
    overrides = {column: F.expr(expr) for column, expr in faults.items()}
    injected = holdout.withColumns({**overrides, "planted": lit(True)})
    scored = anomalies.score_rides(model, holdout.union(injected)).toPandas()
    assert compute_auc(scored.planted.values, scored.score.values) >= 0.95
    assert (scored.reason[scored.planted] == reason).mean() >= 0.9


def test_anomaly_score_is_stable_across_training_set_sizes(spark, large_dir):
    rides = merge_rides(*load_trips_and_fares(spark, large_dir)).orderBy(
        xxhash64(*RIDE_KEY)
    )
    injected = merge_rides(
        make_trips_df(spark, trip(trip_distance=1e9)), make_fares_df(spark, fare())
    )
    models = (
        anomalies.fit_anomaly_model(rides.limit(n).union(injected))
        for n in (90_000, 120_000)
    )
    small_sample_result, large_sample_result = (
        anomalies.score_rides(model, injected).first() for model in models
    )
    assert small_sample_result.reason == large_sample_result.reason == "distance"
    assert small_sample_result.score == pytest.approx(large_sample_result.score, abs=1)


def test_off_hours_ride_is_flagged_as_time_anomaly(spark):
    times = [
        at(days=7 * week, minutes=minute) for week in range(4) for minute in range(50)
    ]
    keys = [{"pickup_datetime": time} for time in [*times, at(hours=15)]]
    feeds = make_trips_df(spark, *(trip(**k) for k in keys)), make_fares_df(
        spark, *(fare(**k) for k in keys)
    )
    rides = merge_rides(*feeds)
    scored = anomalies.score_rides(anomalies.fit_anomaly_model(rides), rides).where(
        "score > 0"
    )
    assert count_values(scored, "pickup_datetime", "reason") == {
        (at(hours=15), "time"): 1
    }


def test_every_ride_has_finite_anomaly_score(spark, awkward_dir):
    scored = queries.unusual_ride_scores(spark, awkward_dir).toArrow()
    rides = sql("FROM merged_table", awkward_dir)
    assert_same_rows(scored.drop_columns(["score", "reason"]), rides)
    assert all(0 <= score < math.inf for score in scored["score"].to_pylist())
