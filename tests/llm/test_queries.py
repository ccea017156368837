"""Tests for the LLM queries against the tables in a data directory."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cabledger.llm import queries
from cabledger.llm.quality_ledger import RULE_BITS, CURRENT_POLICY
from cabledger.llm.tables import load_documents, load_labels, resolve_tokenizer_path
from cabledger.llm.toxicity import fit_toxicity_model
from cabledger.llm.training import is_held_out
from cabledger.sql import get_sql_definition
from tests.compare import assert_same_rows, run_sql
from tests.llm import plain


def table(data_dir, name, sort_key="doc_id"):
    return pq.read_table(f"{data_dir}/{name}.parquet").sort_by(sort_key).to_pylist()


def result(query, spark, data_dir, *columns):
    rows = query(spark, data_dir).orderBy("doc_id").select(*columns).collect()
    return [tuple(row) for row in rows]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encode_with_reference(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return tokenizer, [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def texts(small_dir):
    return [row["text"] for row in table(small_dir, "documents")]


def test_token_counts_and_stored_tokens(spark, small_dir, texts):
    _, token_ids = encode_with_reference(queries.BYTE_TOKENIZER, texts)
    assert result(
        queries.token_counts, spark, small_dir, "n_bytes", "n_tokens", "over_limit"
    ) == [
        (len(text.encode()), len(ids), len(ids) > 512)
        for text, ids in zip(texts, token_ids)
    ]
    ids_with_eos = [np.array([*ids, 2], "<u4") for ids in token_ids]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    assert result(
        queries.stored_tokens, spark, small_dir, "start", "n_tokens", "ids_crc32"
    ) == [
        (start, len(ids), zlib.crc32(ids)) for start, ids in zip(starts, ids_with_eos)
    ]


def test_token_round_trip(spark, small_dir, texts):
    tokenizer, token_ids = encode_with_reference(queries.WORD_TOKENIZER, texts)
    columns = "n_tokens", "ids_sha256", "decoded_sha256"
    assert result(queries.token_round_trip, spark, small_dir, *columns) == [
        (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for ids in token_ids
    ]


def test_repeated_passages(spark, small_dir, texts):
    word_counts = [len(plain.split_words(text)) for text in texts]
    columns = "n_words", "n_removed", "kept_sha256"
    assert result(queries.repeated_passages, spark, small_dir, *columns) == [
        (n_words, n_words - len(kept_words), sha256(" ".join(kept_words)))
        for n_words, kept_words in zip(
            word_counts, plain.remove_repeated_ngrams(texts, 35)
        )
    ]


def test_near_duplicate_groups(spark, small_dir, texts):
    fingerprints = dict(enumerate(map(plain.fingerprint, texts)))
    component_ids = plain.find_connected_components(fingerprints)
    actual = result(
        queries.near_duplicate_groups, spark, small_dir, "fingerprint", "component_id"
    )
    assert actual == [
        (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def test_quality_verdicts(spark, small_dir, texts):
    verdicts = queries.quality_verdicts(spark, small_dir).orderBy("doc_id").collect()
    for row, text in zip(verdicts, texts, strict=True):
        assert plain.compute_text_metrics(text).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    eligible_labels = [
        row
        for row in table(small_dir, "labels")
        if not verdicts[row["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [verdicts[row["doc_id"]].kept == row["quality"] for row in eligible_labels]
        )
        >= 0.99
    )


def test_benchmark_leaks(spark, small_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(row["text"]) for row in table(small_dir, "benchmark", "item_id")]
    counts = [sum(item in text for item in items) for text in map(normalize, texts)]
    assert any(counts)
    actual = result(
        queries.benchmark_leaks, spark, small_dir, "contaminated", "n_items"
    )
    assert actual == [(count > 0, count) for count in counts]


def test_benchmark_leaks_match_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(get_sql_definition(queries.benchmark_leaks), data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_leaks(spark, data_dir), expected)


def test_declared_licences(spark, small_dir, texts):
    licence_markers = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
        "cc by-nc": "cc-by-nc",
        "all rights reserved": "proprietary",
    }
    actual = result(queries.declared_licences, spark, small_dir, "licence", "families")
    for (licence, families), text in zip(actual, texts, strict=True):
        matched = {
            name for marker, name in licence_markers.items() if marker in text.lower()
        }
        assert families == ",".join(sorted(matched - {"proprietary"} or matched))
        assert licence == ("multiple" if "," in families else families or "none")


def test_held_out_language_accuracy(spark, small_dir):
    documents = table(small_dir, "documents")
    predictions = result(
        queries.document_languages, spark, small_dir, "held_out", "lang_pred"
    )
    folds = [zlib.crc32(str(row["doc_id"]).encode()) % 5 for row in documents]
    assert [held_out for held_out, _ in predictions] == [fold == 0 for fold in folds]
    assert (
        np.mean(
            [
                lang == doc["lang"]
                for (held_out, lang), doc in zip(predictions, documents)
                if held_out
            ]
        )
        >= 0.98
    )


def test_held_out_toxicity(spark, large_dir):
    predictions = result(
        queries.toxicity_scores, spark, large_dir, "held_out", "predicted"
    )
    held_out = [
        row for row in table(large_dir, "labels") if predictions[row["doc_id"]][0]
    ]
    positive_rates = [
        np.mean(
            [predictions[row["doc_id"]][1] for row in held_out if row["toxic"] == label]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.01
    assert positive_rates[1] >= 0.85


@pytest.mark.parametrize("shards", [1, 4])
def test_held_out_toxicity_with_fewer_shards(spark, large_dir, shards):
    docs = load_documents(spark, large_dir)
    labels = load_labels(spark, large_dir)
    model = fit_toxicity_model(docs, labels.filter(~is_held_out()), shards=shards)
    toxic_docs = docs.join(
        labels.filter(is_held_out()).filter("toxic = 1"), "doc_id"
    ).toArrow()
    assert np.mean(model.score(toxic_docs["text"].combine_chunks()) >= 0.5) >= 0.85


def test_toxicity_thresholds_match_brute_force_counts(
    spark, small_dir, tmp_path, texts
):
    model = queries.toxicity_model(spark, small_dir)
    model.save(spark, f"{tmp_path}/model")
    doc_ids = [row["doc_id"] for row in table(small_dir, "documents")]
    scores = dict(zip(doc_ids, model.score(pa.array(texts))))
    labels = table(small_dir, "labels")
    held_out = [row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0]
    actual = queries.toxicity_thresholds(
        spark, small_dir, f"{tmp_path}/model"
    ).collect()
    assert len(actual) == 19
    for row in actual:
        confusion = Counter(
            (label["toxic"], scores[label["doc_id"]] >= row.threshold)
            for label in held_out
        )
        assert row.dropped == sum(score >= row.threshold for score in scores.values())
        assert (row.caught, row.missed, row.false_alarms) == (
            confusion[1, 1],
            confusion[1, 0],
            confusion[0, 1],
        )


def test_quality_ablations_match_verdicts(spark, small_dir):
    verdicts = result(queries.quality_verdicts, spark, small_dir, "failures")
    failures = [bits & CURRENT_POLICY.mask for (bits,) in verdicts]
    ablations = queries.quality_ablations(spark, small_dir).collect()
    assert {row.rule for row in ablations} == set(CURRENT_POLICY.rules)
    for row in ablations:
        assert row.failing == sum(bool(bits & RULE_BITS[row.rule]) for bits in failures)
        assert row.kept_without == sum(
            not bits & ~RULE_BITS[row.rule] for bits in failures
        )
