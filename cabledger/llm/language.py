"""Language identification with a string kernel.

Similarity is the normalised blended-spectrum presence kernel, which counts the distinct byte n-grams
of up to ``MAX_NGRAM_LENGTH`` bytes that two texts share. A one-vs-rest kernel ridge regression is
fitted per language. The Nystrom approximation restricts the models to the span of a few landmark
texts, so training only needs sums that tasks can compute independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from cabledger.llm.batches import (
    ship_package_to_workers,
    sanitize_text,
    with_text_columns,
)
from cabledger.llm.training import sample_balanced
from cabledger.llm.words import flatten, is_whitespace
from cabledger.workspace import stored_briefly

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 1024
_NGRAM_HASH_BITS = 16
_MATMUL_BATCH_SIZE = 32
_MAX_TRAINING_TASKS = 16


def has_letter(text: Column | str = "text") -> Column:
    return sanitize_text(text).rlike(r"\p{L}")


def build_presence_matrix(texts: pa.Array) -> np.ndarray:
    """Build a binary matrix with one row per text, marking the hashed n-grams of the lowercased text."""
    padding, separator = (
        pa.scalar(text, texts.type) for text in (" " * (MAX_NGRAM_LENGTH - 1), "")
    )
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts), padding, separator
    )
    data, offsets = flatten(padded)
    data = np.where(is_whitespace(data), np.uint8(32), data)
    row_offsets = np.repeat(np.arange(len(texts)) << _NGRAM_HASH_BITS, np.diff(offsets))
    matrix = np.zeros(len(texts) << _NGRAM_HASH_BITS, np.float32)
    ngram_hashes = np.zeros(len(data), np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes + np.roll(data, shift) + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        matrix[row_offsets + (ngram_hashes >> np.uint32(32 - _NGRAM_HASH_BITS))] = 1
    return matrix.reshape(len(texts), -1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
    return matrix


def kernel_product(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' normalised presence vectors by ``matrix``, in batches."""
    starts = range(0, len(texts), _MATMUL_BATCH_SIZE)
    batches = (
        build_presence_matrix(texts[start : start + _MATMUL_BATCH_SIZE])
        for start in starts
    )
    products = [
        batch @ matrix / np.sqrt(batch.sum(axis=1, keepdims=True)) for batch in batches
    ]
    return np.concatenate(products).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier.

    ``weights`` is the landmark vectors multiplied by their coefficients, with shape
    (hashed n-grams, languages).
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's top language and its score as a fraction of the sum of positive scores."""
        scores = kernel_product(texts, self.weights)
        clipped_scores = np.maximum(scores, 1e-9)
        predictions = pa.array(self.languages, pa.string()).take(scores.argmax(axis=1))
        return predictions, clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)


def _landmark_matrix(packed_landmarks: list[bytes]) -> np.ndarray:
    bits = np.frombuffer(b"".join(packed_landmarks), np.uint8).reshape(
        len(packed_landmarks), -1
    )
    return _normalize_rows(np.unpackbits(bits, axis=1).astype(np.float32))


def _choose_landmarks(sample: DataFrame, count: int) -> list[bytes]:
    """Select ``count`` texts round-robin across languages and return their bit-packed presence vectors."""

    def pack_presence_bits(texts: pa.Array) -> list[list[bytes]]:
        rows = (build_presence_matrix(texts[i : i + 1]) for i in range(len(texts)))
        return [[np.packbits(row > 0).tobytes() for row in rows]]

    min_ranks = sample.groupBy("label").agg(F.min("turn").alias("first_turn"))
    ranked = sample.join(broadcast(min_ranks), "label").orderBy(
        expr("turn - first_turn"), "label"
    )
    landmarks_df = with_text_columns(
        ranked.limit(count), "bits binary", pack_presence_bits
    )
    return sorted(bytes(row.bits) for row in landmarks_df.select("bits").collect())


def _normal_equations(
    sample: DataFrame, landmarks: list[bytes], languages: list[str]
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the text-landmark kernel matrix and Y the one-hot labels."""
    spark = sample.sparkSession
    broadcast_landmarks = spark.sparkContext.broadcast(landmarks)
    shape = (len(landmarks), len(landmarks) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = _landmark_matrix(broadcast_landmarks.value).T
        sums = np.zeros(shape)
        for batch in batches:
            kernel = kernel_product(batch["text"], basis)
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages))
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    num_partitions = min(spark.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS)
    repartitioned = sample.select("text", "label").repartition(num_partitions)
    partial_sums = repartitioned.mapInArrow(
        compute_partial_sums, "cell long, part double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    broadcast_landmarks.unpersist()
    return totals["total"].to_numpy().reshape(shape)


def fit_language_model(
    docs: DataFrame, max_rows: int = 10_000, landmarks: int = 256, ridge: float = 0.01
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of up to ``max_rows`` documents, balanced by language.

    Rows with no language or no letters are excluded. If none remain, the model only predicts "und".
    Ids are deduplicated per language. Raises ``ValueError`` if the sample has more than
    ``MAX_LANGUAGES`` languages.
    """
    ship_package_to_workers(docs.sparkSession)
    label = col("lang").cast("string").alias("label")
    balanced_df, _ = sample_balanced(
        docs.select("doc_id", sanitize_text().alias("text"), label), max_rows
    )
    with stored_briefly(balanced_df.filter(has_letter())) as sample:
        languages = sorted(
            row.label for row in sample.select("label").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                (UNDETERMINED,), np.zeros((1 << _NGRAM_HASH_BITS, 1), np.float32)
            )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"A model of over {MAX_LANGUAGES} languages can't be broadcast."
            )
        packed_landmarks = _choose_landmarks(sample, landmarks)
        gram, moments = np.hsplit(
            _normal_equations(sample, packed_landmarks, languages),
            [len(packed_landmarks)],
        )
    basis = _landmark_matrix(packed_landmarks)
    # Add diagonal jitter so that duplicate landmarks do not make the system singular.
    penalty = ridge * (basis @ basis.T + 1e-2 * np.eye(len(packed_landmarks)))
    coefficients = np.linalg.solve(gram + penalty, moments)
    return LanguageModel(tuple(languages), basis.T @ coefficients.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], predicted from the full text only.

    Texts that are null, empty or have no letters get "und" and 0, as do all texts if the model had
    no training data. Ties are broken alphabetically. Rows, including duplicates, are scored
    independently, and empty input gives empty output. Other columns pass through, including nulls,
    unless they share a name with an output column. The model is broadcast (256 KB per language).
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_text_columns(
        docs,
        "lang_pred string, score double",
        lambda texts: broadcast_model.value.predict(texts),
    )
    is_identified = has_letter() & (col("lang_pred") != UNDETERMINED)
    return scored.withColumns(
        {
            "lang_pred": when(is_identified, col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(is_identified, col("score")).otherwise(0.0),
        }
    )
