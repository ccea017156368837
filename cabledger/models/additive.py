"""Additive regression on numeric features and categorical features such as hour and zone."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log2, rint

from cabledger.functions import ColumnOrName, as_column
from cabledger.functions.grid import zone_id
from cabledger.workspace import truncate_lineage, scratch_folder

# Months up to and including this one form the training set; later months form the test set.
LAST_TRAINING_MONTH = 10

# L2 regularization strength, roughly equivalent to this many extra rows with zero effect.
_PRIOR_ROWS = 5.0

_ESTIMATORS = {"gaussian": LinearRegression, "binomial": LogisticRegression}


def pickup_features() -> dict[str, Column]:
    """Return the categorical pickup features ``hour_of_week`` and ``zone``.

    ``hour_of_week`` is 0 to 23 on weekdays and 24 to 47 on Saturday and Sunday.
    """
    is_weekend = "int(weekday(date(pickup_datetime)) >= 5)"
    return {
        "hour_of_week": expr(f"24 * {is_weekend} + hour(pickup_datetime)"),
        "zone": zone_id("pickup"),
    }


def quantized_log2(value: ColumnOrName, steps: int = 8) -> Column:
    """Return log2 rounded to the nearest 1 / ``steps``, so that similar rows can be aggregated."""
    return rint(log2(as_column(value)) * steps) / steps


def fit_additive_model(
    training_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    family: str,
) -> PipelineModel:
    """Fit a linear (``gaussian``) or logistic (``binomial``) model to pre-aggregated rows.

    Each group has a ``label`` and a ``weight`` holding its row count. Categorical features are
    one-hot encoded as sparse vectors, so the cost per row doesn't depend on their cardinality.
    The model can be saved and loaded like any ``PipelineModel``.
    """
    training_df = truncate_lineage(training_df)
    moments = (F.sum(col("weight") * col("label") ** power) for power in range(3))
    row_count, label_sum, label_sq_sum = training_df.agg(*moments).first()
    if not row_count:
        raise ValueError("There are no rows to train on.")
    # Spark's least-squares solver divides the penalty by the label's standard deviation.
    penalty = (
        _PRIOR_ROWS
        / row_count
        * math.sqrt(max(label_sq_sum / row_count - (label_sum / row_count) ** 2, 1e-6))
    )
    tokens_sql = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in categorical_cols
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array({tokens_sql}) AS tokens FROM __THIS__"
        ),
        CountVectorizer(inputCol="tokens", outputCol="effects", vocabSize=2**31 - 1),
        VectorAssembler(inputCols=[*numeric_cols, "effects"], outputCol="features"),
        _ESTIMATORS[family](
            weightCol="weight", regParam=penalty, standardization=False
        ),
    ]
    *feature_stages, model = Pipeline(stages=stages).fit(training_df).stages
    return PipelineModel(
        [*feature_stages, _strip_training_summary(training_df.sparkSession, model)]
    )


def _strip_training_summary(spark: SparkSession, model: Model) -> Model:
    """Drop a logistic model's training summary so that the model can be sent to executors.

    A binary classifier's training summary references the session, which can't be serialized once
    it has observed a query. Saving and reloading the model discards the summary.
    """
    if not isinstance(model, LogisticRegressionModel):
        return model
    with scratch_folder(spark, "model") as model_dir:
        model.save(model_dir)
        return LogisticRegressionModel.load(model_dir)
