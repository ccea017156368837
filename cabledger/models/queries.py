"""Query entry points that fit the models to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabledger.feeds import RIDE_KEY
from cabledger.models import anomalies, duration, forecast, stands, tariff, tipping
from cabledger.models.additive import LAST_TRAINING_MONTH
from cabledger.operators.merge import merge_rides
from cabledger.sources.tables import load_trips_and_fares, load_trips
from cabledger.workspace import store


def fare_formula_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base charge, price per mile and price per minute."""
    return tariff.fit_vendor_tariffs(*load_trips_and_fares(spark, data_dir))


def estimate_missing_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly revenue from trips that the merge drops for having no matching fare."""
    return tariff.missing_fares(*load_trips_and_fares(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Train on months up to ``last_training_month`` and predict durations for later months."""
    trips = load_trips(spark, data_dir)
    model = duration.fit_duration_model(trips.filter(f"month <= {last_training_month}"))
    test_trips = duration.filter_plausible_trips(
        trips.filter(f"month > {last_training_month}")
    )
    return duration.predict_duration(model, test_trips).select(
        *RIDE_KEY, "trip_distance", "trip_time_in_secs", "predicted_secs"
    )


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Train on months up to ``last_training_month`` and predict tip probability for later months."""
    trips, fares = load_trips_and_fares(spark, data_dir)
    train_filter, test_filter = (
        f"month {op} {last_training_month}" for op in ("<=", ">")
    )
    model = tipping.fit_tipping_model(
        trips.filter(train_filter), fares.filter(train_filter)
    )
    test_rides = tipping.label_paid_fares(
        merge_rides(trips.filter(test_filter), fares.filter(test_filter))
    )
    return tipping.predict_tip_probability(model, test_rides).select(
        *RIDE_KEY, "fare_amount", "tipped", "tip_probability"
    )


def slot_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last four weeks, returning forecast and actual trips per slot."""
    return forecast.backtest_forecast(load_trips(spark, data_dir))


def slot_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast trips per slot for the next four weeks, with 90% prediction intervals."""
    return forecast.forecast_with_intervals(load_trips(spark, data_dir))


def pickup_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose twenty cab stands by clustering the pickups."""
    return stands.propose_stands(load_trips(spark, data_dir))


def unusual_ride_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's anomaly score from its time, location, distance, duration and price."""
    rides = store(merge_rides(*load_trips_and_fares(spark, data_dir)))
    return anomalies.score_rides(anomalies.fit_anomaly_model(rides), rides)
