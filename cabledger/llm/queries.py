"""Queries that run each corpus operator on a data directory's full tables with default settings."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from cabledger.llm import bpe_automaton, licences, mixing, quality_ledger
from cabledger.llm.batches import ship_package_to_workers
from cabledger.llm.decontamination import find_contamination, summarize_contamination
from cabledger.llm.language import fit_language_model, predict_languages
from cabledger.llm.simhash import group_near_duplicates
from cabledger.llm.substring_dedup import remove_repeated_passages
from cabledger.llm.tables import (
    load_benchmark,
    load_documents,
    load_labels,
    resolve_tokenizer_path,
)
from cabledger.llm.token_counts import count_tokens
from cabledger.llm.token_store import read_token_store, write_token_store
from cabledger.llm.toxicity import (
    ToxicityModel,
    compare_thresholds,
    fit_toxicity_model,
    score_toxicity,
)
from cabledger.llm.training import is_held_out
from cabledger.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir).select("doc_id", "text")


def _compute_checksums(ids: pa.Array) -> pa.Array:
    values = np.asarray(ids.values, "<i4")
    offsets = ids.offsets.to_pylist()
    return pa.array(
        (zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])), pa.int64()
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the data directory's labels, excluding the 20% holdout set."""
    return fit_toxicity_model(
        _load_texts(spark, data_dir),
        load_labels(spark, data_dir).filter(~is_held_out()),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(
        _load_texts(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).drop("text")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and read back each document's location, length and CRC-32."""
    ship_package_to_workers(spark)
    path = new_scratch_path(spark, "token-store")
    write_token_store(
        _load_texts(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    checksum = arrow_udf(_compute_checksums, "long")("ids")
    return read_token_store(spark, path).withColumn("ids_crc32", checksum).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return the removed spans and a hash of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% holdout set."""
    docs = load_documents(spark, data_dir)
    predictions = predict_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each document's toxicity with a saved model, or one fitted on the training split."""
    model = (
        ToxicityModel.load(spark, model_path)
        if model_path
        else toxicity_model(spark, data_dir)
    )
    scored = score_toxicity(_load_texts(spark, data_dir), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_thresholds(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report how much of the corpus each threshold drops, and its metrics on the holdout set."""
    holdout_labels = load_labels(spark, data_dir).filter(is_held_out())
    return compare_thresholds(
        toxicity_scores(spark, data_dir, model_path), holdout_labels
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, with match count and first match."""
    docs = _load_texts(spark, data_dir)
    return summarize_contamination(
        docs, find_contamination(docs, load_benchmark(spark, data_dir))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return hashes of its token ids and decoded text."""
    docs = _load_texts(spark, data_dir)
    return bpe_automaton.encode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base rules and whether it is kept."""
    metrics = quality_ledger.write_quality_metrics(_load_texts(spark, data_dir))
    return quality_ledger.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each rule of the current policy rejects, and what disabling it would recover."""
    return quality_ledger.ablate_rules(
        quality_ledger.write_quality_metrics(_load_texts(spark, data_dir))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_load_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def declared_licences(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Detect the licence families each document declares, using a saved or newly fitted model."""
    saved_model = model_path and licences.LicenceModel.load(spark, model_path)
    docs = _load_texts(spark, data_dir)
    notices = licences.find_notices(
        docs, saved_model or licences.fit_licence_model(spark)
    )
    doc_licences = licences.licences_per_document(docs, notices)
    return doc_licences.withColumn("families", array_join("families", ","))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document, with source weights 1, 2, 3 assigned round-robin."""
    corpus_stats = mixing.compute_corpus_stats(load_documents(spark, data_dir))
    return mixing.plan_mix(
        corpus_stats, mixing.assign_round_robin_weights(corpus_stats, (1, 2, 3))
    ).ledger()
