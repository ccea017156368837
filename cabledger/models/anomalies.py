"""Histogram-based anomaly scoring of rides for fraud review.

Each feature (``aspect``) is binned and compared across rides with the same context, such as
price across rides of similar distance. Its score is log2 of the ratio of the context's largest
bin count to the count of the ride's bin. Histograms make no distributional assumptions and are
robust to the outliers being detected (see Goldstein and Dengel, "Histogram-based outlier score",
2012).

A context with few rides has no large bin, so it can't produce a high score. A ride with an
implausible distance is therefore flagged for its distance rather than its price or duration.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, log2, struct

from cabledger.functions.grid import zone_id
from cabledger.workspace import broadcast_if_small, store

# Pseudocount added to every bin so that empty bins get a finite score.
SMOOTHING = 0.5


def _magnitude_bin(value: str, bins_per_doubling: int) -> Column:
    """Return a log-scale bin. Zero, negative and non-finite values each get a sentinel bin."""
    return expr(
        f"CASE WHEN NOT abs({value}) < double('inf') THEN -10003 WHEN {value} < 0 THEN -10002 "
        f"WHEN {value} = 0 THEN -10001 ELSE floor(log2({value}) * {bins_per_doubling}) END"
    )


def _anomaly_features() -> dict[str, tuple[Column, Column]]:
    """Return the context and bin expressions for each feature."""
    global_context = lit(0)
    distance_bin = _magnitude_bin("trip_distance", 2)
    total_to_fare_ratio = (
        "least(greatest(try_divide(total_amount, fare_amount), 0.5), 8)"
    )
    return {
        "time": (
            global_context,
            expr("24 * weekday(date(pickup_datetime)) + hour(pickup_datetime)"),
        ),
        "place": (global_context, zone_id("pickup")),
        "distance": (global_context, _magnitude_bin("trip_distance", 1)),
        "duration": (distance_bin, _magnitude_bin("trip_time_in_secs", 1)),
        "price": (distance_bin, _magnitude_bin("fare_amount", 1)),
        "extras": (
            _magnitude_bin("fare_amount", 1),
            _magnitude_bin(total_to_fare_ratio, 2),
        ),
    }


@dataclass(frozen=True)
class AnomalyModel:
    """Materialized histograms of ``rides`` per non-empty ``aspect``, ``context`` and ``bin``.

    ``commonest`` holds each context's largest bin count. Contexts are log-scale bins of floats, so
    a feature has fewer than 600. ``bins`` holds the number of rows in ``counts`` per feature.
    """

    counts: DataFrame
    commonest: Mapping[str, Mapping[int, int]]
    bins: Mapping[str, int]


def fit_anomaly_model(rides: DataFrame) -> AnomalyModel:
    """Build the histogram of each feature over all rides."""
    features = _anomaly_features()
    bin_structs = (
        struct(
            lit(feature).alias("aspect"),
            context.cast("long").alias("context"),
            bin_col.cast("long").alias("bin"),
        )
        for feature, (context, bin_col) in features.items()
    )
    binned = rides.select(inline(array(*bin_structs)))
    counts = store(
        binned.groupBy("aspect", "context", "bin").agg(F.count("*").alias("rides"))
    )
    max_counts = {feature: {} for feature in features}
    bins_per_feature = dict.fromkeys(features, 0)
    context_stats = counts.groupBy("aspect", "context").agg(
        F.max("rides"), F.count("*")
    )
    for feature, context, max_count, num_bins in context_stats.collect():
        max_counts[feature][context] = max_count
        bins_per_feature[feature] += num_bins
    return AnomalyModel(counts, max_counts, bins_per_feature)


def score_rides(model: AnomalyModel, rides: DataFrame) -> DataFrame:
    """Add a non-negative anomaly ``score`` and ``reason``, the highest-scoring feature.

    Feature scores are combined with the L2 norm, so that one extreme value outweighs several
    mildly unusual ones.
    """
    features = _anomaly_features()
    scored = rides
    for feature, (context, bin_col) in features.items():
        counts = model.counts.filter(col("aspect") == feature).drop("aspect")
        map_entries = ", ".join(
            f"{key}L, {n}L" for key, n in model.commonest[feature].items()
        )
        max_count_sql = f"CAST(map({map_entries}) AS map<long, long>)[context]"
        max_count, bin_count = (
            expr(f"coalesce({count}, 0)") + SMOOTHING
            for count in (max_count_sql, "rides")
        )
        scored = (
            scored.withColumns(
                {"context": context.cast("long"), "bin": bin_col.cast("long")}
            )
            .join(
                broadcast_if_small(counts, model.bins[feature]),
                ["context", "bin"],
                "left",
            )
            .withColumn(f"{feature}_surprise", log2(max_count / bin_count))
            .drop("context", "bin", "rides")
        )
    sum_of_squares = " + ".join(
        f"{feature}_surprise * {feature}_surprise" for feature in features
    )
    score_structs = ", ".join(
        f"struct({name}_surprise AS surprise, '{name}' AS aspect)" for name in features
    )
    return scored.selectExpr(
        *rides.columns,
        f"sqrt({sum_of_squares}) AS score",
        f"greatest({score_structs}).aspect AS reason",
    )
