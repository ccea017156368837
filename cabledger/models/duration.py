"""Trip duration prediction from distance, pickup time and pickup zone.

The model is fitted in log space, so traffic effects are multiplicative and outliers from faulty
meters have little influence.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, greatest, lit, log, log2

from cabledger.feeds import TRIPS
from cabledger.functions.values import MAX_TRIP_SECS, is_plausible_trip
from cabledger.models.additive import (
    fit_additive_model,
    pickup_features,
    quantized_log2,
)
from cabledger.operators.cleaning import filter_complete_rows

# Shorter distances are clamped to this value, as they carry no extra information about duration.
_MIN_MILES = 0.05

_DISTANCE_FEATURES = ("log_miles", "log_miles_squared")


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    return filter_complete_rows(trips, TRIPS).filter(is_plausible_trip())


def _with_features(trips: DataFrame, log_miles: Column) -> DataFrame:
    distance_features = dict(
        zip(_DISTANCE_FEATURES, (log_miles, log_miles * log_miles))
    )
    return trips.withColumns({**distance_features, **pickup_features()})


def _clamped_miles() -> Column:
    return greatest("trip_distance", lit(_MIN_MILES))


def fit_duration_model(trips: DataFrame) -> PipelineModel:
    categorical_cols = list(pickup_features())
    training_df = (
        _with_features(filter_plausible_trips(trips), quantized_log2(_clamped_miles()))
        .groupBy(*_DISTANCE_FEATURES, *categorical_cols)
        .agg(avg(log("trip_time_in_secs")).alias("label"), count("*").alias("weight"))
    )
    return fit_additive_model(
        training_df, _DISTANCE_FEATURES, categorical_cols, "gaussian"
    )


def predict_duration(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_secs``. Distances must be finite; the actual duration is not used."""
    predictions = model.transform(_with_features(trips, log2(_clamped_miles())))
    clamped_secs = f"least(greatest(exp(prediction), 1), {MAX_TRIP_SECS})"
    return predictions.selectExpr(*trips.columns, f"{clamped_secs} AS predicted_secs")
