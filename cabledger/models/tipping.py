"""Tip probability prediction from fare, distance, pickup time and pickup zone.

Payment type and total amount are deliberately excluded to avoid target leakage.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log2, when

from cabledger.functions.values import (
    MAX_MODELLED_MILES,
    is_finite,
    is_positive_up_to,
    log_bucket,
)
from cabledger.models.additive import (
    fit_additive_model,
    pickup_features,
    quantized_log2,
)
from cabledger.operators.tally import aggregate_rides

# Fares are clipped to this range.
_FARE_RANGE = (1.0, 500.0)


def label_paid_fares(fares: DataFrame) -> DataFrame:
    """Keep rows with a positive, finite fare and a finite tip, and add the ``tipped`` label."""
    paid_fares = fares.filter(
        is_finite("fare_amount", "tip_amount") & (col("fare_amount") > 0)
    )
    return paid_fares.withColumn("tipped", col("tip_amount") > 0)


def _categorical_features() -> dict[str, Column]:
    has_valid_distance = is_positive_up_to("trip_distance", MAX_MODELLED_MILES)
    return {
        "mile_band": when(has_valid_distance, log_bucket("trip_distance", 1)),
        **pickup_features(),
    }


def _clipped_fare() -> Column:
    min_fare, max_fare = _FARE_RANGE
    return expr(f"least(greatest(double(fare_amount), {min_fare}D), {max_fare}D)")


def fit_tipping_model(trips: DataFrame, fares: DataFrame) -> PipelineModel:
    categorical_features = _categorical_features()
    ride_counts = aggregate_rides(
        trips.withColumns(categorical_features),
        label_paid_fares(fares).withColumn(
            "log_fare", quantized_log2(_clipped_fare(), steps=4)
        ),
        trip_by=list(categorical_features),
        fare_by=["log_fare", "tipped"],
    )
    label = col("tipped").cast("double").alias("label")
    training_df = ride_counts.groupBy("log_fare", *categorical_features, label).agg(
        F.sum("rides").alias("weight")
    )
    return fit_additive_model(
        training_df, ["log_fare"], list(categorical_features), "binomial"
    )


def predict_tip_probability(model: PipelineModel, rides: DataFrame) -> DataFrame:
    """Add ``tip_probability`` to rides. The tip and total amounts are not used."""
    features_df = rides.withColumns(
        {"log_fare": log2(_clipped_fare()), **_categorical_features()}
    )
    tip_probability = vector_to_array("probability")[1]
    return model.transform(features_df).select(
        *rides.columns, tip_probability.alias("tip_probability")
    )
