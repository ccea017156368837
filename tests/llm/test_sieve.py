"""Tests for dropping documents by ID, using synthetic data."""

from collections import Counter

import pytest

from cabledger import workspace
from cabledger.llm import sieve
from cabledger.llm.simhash import drop_near_duplicates
from tests.llm.corpora import (
    corpus,
    make_empty_corpus,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.rows import count_values, count_shuffled_rows


@pytest.mark.parametrize(
    ("limit", "max_bytes", "most_shuffled"),
    [(200_000, 1 << 20, 0), (10, 1 << 20, 16_000), (10, 1, 35_000)],
)
def test_drops_exactly_the_given_ids_with_bounded_shuffle(
    spark, monkeypatch, limit, max_bytes, most_shuffled
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(sieve, "MAX_SIEVE_BYTES", max_bytes)
    docs = spark.range(-50_000, 50_000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id) AS text"
    )
    docs = workspace.store(docs)
    ids_to_drop = docs.filter("doc_id % 10 = 0 OR doc_id IS NULL").selectExpr(
        "int(doc_id) AS doc_id"
    )
    filtered_df = sieve.drop_by_ids(docs, *workspace.store_and_count(ids_to_drop))
    assert count_values(filtered_df, "doc_id") == Counter(
        n for n in range(-50_000, 50_000) if n % 10
    )
    assert count_shuffled_rows(filtered_df, "text") <= most_shuffled


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    rows = [(None, "a"), (1, None), (1, None), (2, "b"), (2, "c")]
    docs = with_conflicting_columns(make_df(spark, rows), "place")
    ids_and_count = workspace.store_and_count(docs.filter("doc_id = 2"))
    assert count_values(sieve.drop_by_ids(docs, *ids_and_count), *docs.columns) == {
        (None, "a", "mine", None): 1,
        (1, None, "mine", None): 2,
    }
    assert sieve.drop_by_ids(make_empty_corpus(spark), *ids_and_count).isEmpty()


def test_dropping_many_near_duplicates_shuffles_few_other_texts(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    docs = workspace.store(
        corpus(spark, [generate_text(n % 900, 40) for n in range(1_000)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert count_values(deduped_df, "doc_id") == Counter(range(900))
    assert 100 <= count_shuffled_rows(deduped_df, "text") < 120
