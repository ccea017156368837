"""Toxicity scoring with logistic regression, trained online with FTRL-Proximal.

Features are hashed word unigrams, bigrams, trigrams and skip-grams. Each feature has its own
learning rate, and L1 regularization keeps nearly all weights at exactly zero (McMahan et al.,
"Ad click prediction: a view from the trenches", 2013).

Parallel tasks hash the texts of a bounded sample, compute global feature counts, and index the
features that can get a nonzero weight. Updates are sequential, so a single task then trains on the
indexed examples. The result matches standard FTRL regardless of how the sample is partitioned.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    struct,
)

from cabledger.llm.batches import (
    iter_text_chunks,
    ship_package_to_workers,
    sanitize_text,
    with_text_columns,
)
from cabledger.llm.training import sample_balanced
from cabledger.llm.words import KeyIndex, to_binary_array, flatten, pair_up, split_terms
from cabledger.sources.tables import create_local_df
from cabledger.workspace import stored_briefly

# Word offsets per feature type: unigram, bigram, trigram, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
# Multi-word features are numerous and mostly noise. A lower value regularizes them more strongly.
PHRASE_FEATURE_VALUE = 0.25
THRESHOLDS = tuple(step / 20 for step in range(1, 20))
# Lower bounds of the hash ranges used to count features in parallel.
_HASH_RANGE_STARTS = np.arange(64, dtype=np.uint32) << 26


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters.

    Each weight's learning rate is ``alpha / (beta + norm of its gradients)``. ``l1`` is per epoch.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 16

    def can_matter(self, support: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
        """Return whether each feature's support within one label can overcome the L1 penalty."""
        return support * feature_values > self.l1

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit one weight per feature, given each example as an array of feature indices.

        Feature 0 is the bias. It comes first in every example and has no L1 penalty.
        """
        # Pack FTRL's z and n into one complex number so a single memory access fetches both.
        state = np.zeros(len(feature_values), complex)
        values_f32 = feature_values.astype(np.float32)
        l1 = self.l1 * self.epochs

        def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
            soft_thresholded = np.minimum(np.maximum(z, -l1), l1) - z
            soft_thresholded[0] = -z[0]
            return (
                soft_thresholded
                * self.alpha
                / (sqrt_n + (self.beta + self.alpha * self.l2))
            )

        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                features = examples[i].astype(np.intp)
                example_state = state.take(features)
                x = values_f32.take(features)
                z, n = example_state.real, example_state.imag
                is_active = np.abs(z) > l1
                is_active[0] = True
                active_idx = is_active.nonzero()
                sqrt_n = np.sqrt(n[active_idx])
                weights = compute_weights(z[active_idx], sqrt_n)
                gradient = (_sigmoid(weights @ x[active_idx]) - labels[i]) * x
                z += gradient
                n += gradient * gradient
                z[active_idx] -= (
                    (np.sqrt(n[active_idx]) - sqrt_n) / self.alpha * weights
                )
                state[features] = example_state
        return compute_weights(state.real, np.sqrt(state.imag))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _feature_values(features: np.ndarray) -> np.ndarray:
    """Return each feature's value. The top bit of the hash flags multi-word features."""
    return np.where(features >> 31, PHRASE_FEATURE_VALUE, 1.0)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram pattern, yield the row index and 32-bit hash of every feature occurrence."""
    words = split_terms(texts)
    for pattern in NGRAM_OFFSETS:
        salted = words.hashes + np.uint64(sum(pattern))
        hashes = reduce(
            pair_up, (np.roll(words.hashes, -offset) for offset in pattern[1:]), salted
        )
        features = (hashes >> np.uint64(33)).astype(np.uint32) | np.uint32(
            (len(pattern) > 1) << 31
        )
        in_bounds = words.room > pattern[-1]
        yield words.owner[in_bounds], features[in_bounds]


def _deduplicate_pairs(packed_pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate ``row_idx << 32 | feature`` keys, then unpack them into two arrays."""
    keys = np.sort(np.concatenate(packed_pairs))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys.astype(np.uint32)


def _lookup_known_features(
    feature_index: KeyIndex, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature id) pairs for features in ``feature_index``."""
    matches = []
    for row_idx, features in _extract_features(texts):
        positions, feature_ids = feature_index.find(features)
        matches.append(row_idx[positions] << 32 | feature_ids)
    return _deduplicate_pairs(matches)


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"]):
            yield batch.slice(row_offset, len(texts))
            row_offset += len(texts)


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return to_binary_array(
        values, np.append(starts, len(values)) * values.itemsize
    ).cast(pa.binary())


def _bucket_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket features by label and hash range, emitting each once per example that contains it."""
    for chunk in _rechunk_batches(batches):
        row_idx, features = _deduplicate_pairs(
            [idx << 32 | hashes for idx, hashes in _extract_features(chunk["text"])]
        )
        for label in (0, 1):
            label_features = np.sort(
                features[chunk["label"].to_numpy()[row_idx] == label]
            )
            bucket_ids = np.arange(len(_HASH_RANGE_STARTS)) * 2 + label
            packed = _pack_binary(
                label_features, np.searchsorted(label_features, _HASH_RANGE_STARTS)
            )
            yield pa.record_batch({"part": bucket_ids, "features": packed})


def _select_frequent_features(sample_df: DataFrame, params: FtrlParams) -> KeyIndex:
    """Index the features that can get a nonzero weight. Most are too rare and are pruned."""

    def filter_by_support(bucket: pa.Table) -> pa.Table:
        occurrences = flatten(bucket["features"].combine_chunks())[0].view(np.uint32)
        features, support = np.unique(occurrences, return_counts=True)
        frequent_features = features[
            params.can_matter(support, _feature_values(features))
        ]
        return pa.table({"feature": frequent_features.view(np.int32)})

    buckets = sample_df.mapInArrow(
        _bucket_features, "part long, features binary"
    ).groupBy("part")
    frequent_table = buckets.applyInArrow(filter_by_support, "feature int").toArrow()
    return KeyIndex(np.unique(frequent_table["feature"].to_numpy().view(np.uint32)))


def _index_features(feature_index: KeyIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
    row_idx, feature_ids = _lookup_known_features(feature_index, batch["text"])
    packed = _pack_binary(
        feature_ids + 1, np.searchsorted(row_idx, np.arange(len(batch)))
    )
    return batch.select(["turn", "label"]).append_column("features", packed)


def _train_ftrl(
    params: FtrlParams, feature_hashes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Train and return the id (``number``) and ``weight`` of the bias and each nonzero feature."""
    bias_id = np.zeros(1, np.uint32)
    examples = {
        (row["turn"], row["label"]): np.append(
            bias_id, np.frombuffer(row["features"], np.uint32)
        )
        for batch in batches
        for row in batch.to_pylist()
    }
    sorted_keys = sorted(examples)
    labels = np.array([label for _, label in sorted_keys])
    feature_values = np.append(1, _feature_values(feature_hashes))
    weights = params.fit([examples[key] for key in sorted_keys], labels, feature_values)
    feature_ids = np.union1d([0], np.flatnonzero(weights))
    return pa.record_batch({"number": feature_ids, "weight": weights[feature_ids]})


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the features with nonzero weight and their margin contributions."""

    features: KeyIndex
    effects: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        row_idx, feature_ids = _lookup_known_features(self.features, texts)
        return _sigmoid(
            self.bias + np.bincount(row_idx, self.effects[feature_ids], len(texts))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``feature`` and ``effect`` to a new Parquet table, with the bias as feature -1."""
        features = np.append(-1, self.features.keys.astype(np.int64))
        table = pa.table(
            {"feature": features, "effect": np.append(self.bias, self.effects)}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        table = spark.read.parquet(path).toArrow().sort_by("feature")
        features = table["feature"].to_numpy()
        effects = table["effect"].to_numpy()
        return cls(
            KeyIndex(features[1:].astype(np.uint32)), effects[1:], float(effects[0])
        )


def _limit_sample_bytes(
    sample_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, dict[int, float]]:
    """Greedily keep the rows that fit in ``max_bytes``, in ``turn`` order.

    Return the retained rows and the fraction retained per label.
    """
    total_counts = Counter()
    retained_counts = Counter()
    excluded_keys = []
    row_sizes = sample_df.select("turn", "label", octet_length("text")).collect()
    for rank, label, size in sorted(row_sizes):
        total_counts[label] += 1
        if size <= max_bytes:
            retained_counts[label] += 1
            max_bytes -= size
        else:
            excluded_keys.append((rank, label))
    excluded_df = create_local_df(
        sample_df.sparkSession, excluded_keys, "turn double, label int"
    )
    retained_df = sample_df.join(
        broadcast(excluded_df), excluded_df.columns, "left_anti"
    )
    return retained_df, {
        label: retained_counts[label] / total_counts[label] for label in retained_counts
    }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 24_000,
    max_bytes: int = 256 << 20,
    params: FtrlParams = FtrlParams(),
    shards: int = 8,
) -> ToxicityModel:
    """Train on a bounded sample of untruncated texts with ``labels`` (``doc_id``, ``toxic``).

    The sample has at most ``max_rows`` rows and ``max_bytes`` of text. These limits bound training
    memory and every broadcast: the sampled labels, the feature index and the model, which is not
    pruned further. Toxic and non-toxic rows are sampled evenly, and the bias is corrected for the
    sampling rates. ``shards`` is the number of hashing tasks and does not affect the model.

    Labels other than 0 and 1 and labels without a matching document are ignored. Duplicates in
    either table are reduced to one example per id and label, using the minimum text. With no
    training examples, every text scores just under 0.5.
    """
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    labels_df = labels.select("doc_id", col("toxic").try_cast("int").alias("label"))
    sampled_labels_df, sampling_rates = sample_balanced(
        labels_df.filter("label IN (0, 1)"), max_rows
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    with stored_briefly(
        texts_df.groupBy("turn", "label").agg(F.min("text").alias("text"))
    ) as persisted_df:
        sample_df, retention_rates = _limit_sample_bytes(persisted_df, max_bytes)
        if not retention_rates:
            return ToxicityModel(KeyIndex(np.zeros(0, np.uint32)), np.zeros(0), -0.01)
        sample_df = sample_df.repartition(shards)
        feature_index_bc = spark.sparkContext.broadcast(
            _select_frequent_features(sample_df, params)
        )
        examples_df = sample_df.mapInArrow(
            lambda batches: (
                _index_features(feature_index_bc.value, chunk)
                for chunk in _rechunk_batches(batches)
            ),
            "turn double, label int, features binary",
        )
        weights_df = examples_df.repartition(1).mapInArrow(
            lambda batches: iter(
                [_train_ftrl(params, feature_index_bc.value.keys, batches)]
            ),
            "number long, weight double",
        )
        feature_ids, weights = (
            column.to_numpy() for column in weights_df.toArrow().columns
        )
        feature_hashes = feature_index_bc.value.keys[feature_ids[1:] - 1]
        feature_index_bc.destroy()
    toxic_rate, non_toxic_rate = (
        sampling_rates.get(label, 1) * retention_rates.get(label, 1) for label in (1, 0)
    )
    bias = float(weights[0]) + math.log(non_toxic_rate / toxic_rate)
    return ToxicityModel(
        KeyIndex(feature_hashes), weights[1:] * _feature_values(feature_hashes), bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) columns.

    The score depends only on the full text, ignoring case and punctuation. Null and empty texts
    are scored from the bias alone. Duplicate rows are scored independently, and empty input gives
    empty output. Other columns pass through unchanged, including nulls, unless they share a name
    with an added column.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = with_text_columns(
        docs, "score double", lambda texts: [model_bc.value.score(texts)]
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    return (
        score_toxicity(nested_df, model, threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def compare_thresholds(
    scored_df: DataFrame, labels: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute classification metrics per ``threshold`` to help choose one for ``drop_toxic``.

    ``dropped`` and ``dropped_share`` cover all rows of ``scored_df`` at or above the threshold.
    The other metrics cover only rows with ``labels`` (``doc_id``, ``toxic``), which should be held
    out from training: ``caught`` (true positives), ``missed`` (false negatives), ``false_alarms``
    (false positives), and ``precision`` and ``recall``, which are null if the denominator is zero.

    An id with both labels is treated as toxic. Other label values and null ids are treated as
    unlabeled, and duplicate rows in ``scored_df`` are each counted. Other columns are ignored, and
    empty input gives empty output.
    """
    cutoffs = lit(sorted(set(map(float, thresholds))))
    labels_df = labels.select("doc_id", col("toxic").try_cast("int").alias("label"))
    doc_labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    num_reached = F.size(
        F.filter(cutoffs, lambda cutoff: col("score") >= cutoff)
    ).alias("reached")
    joined_df = scored_df.select("doc_id", num_reached).join(
        doc_labels_df, "doc_id", "left"
    )
    counts_df = joined_df.groupBy("reached", "label").agg(count("*").alias("n"))
    return (
        counts_df.select("*", posexplode(cutoffs).alias("step", "threshold"))
        .groupBy("threshold")
        .agg(
            expr("sum(if(step < reached, n, 0)) AS dropped"),
            expr("sum(if(step < reached, n, 0)) / sum(n) AS dropped_share"),
            expr("sum(if(step < reached AND label = 1, n, 0)) AS caught"),
            expr("sum(if(step >= reached AND label = 1, n, 0)) AS missed"),
            expr("sum(if(step < reached AND label = 0, n, 0)) AS false_alarms"),
        )
        .withColumn("precision", expr("try_divide(caught, caught + false_alarms)"))
        .withColumn("recall", expr("try_divide(caught, caught + missed)"))
    )
