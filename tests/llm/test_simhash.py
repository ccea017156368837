import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import conv

from cabledger.llm import simhash
from cabledger.llm.xxh64 import xxh64_spans
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_empty_corpus,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.rows import count_values, get_final_plan, settings


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, a chain at Hamming distances of 3 or 4, and a dense cluster."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(150):
        flipped_bits = rng.sample(range(64), rng.choice([3, 3, 4]))
        fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits))
    varying_bits = rng.sample(range(64), 24)
    fingerprints += [
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randrange(7)))
        for _ in range(400)
    ]
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_tree_search_matches_brute_force(radius):
    shards = [
        generate_clustered_fingerprints(1),
        [12345],
        generate_clustered_fingerprints(3)[::2],
    ]
    tree_ids = np.repeat(np.arange(3), list(map(len, shards)))
    actual = simhash.find_near_pairs(
        np.array(sum(shards, []), np.uint64), tree_ids, radius
    )
    pairs = (pair for shard in shards for pair in combinations(shard, 2))
    assert sorted(actual) == sorted(
        (b, a) for a, b in pairs if (a ^ b).bit_count() <= radius
    )


def test_vectorized_span_hashes_match_xxhash():
    data = np.random.default_rng(0).integers(0, 256, 70, np.uint8)
    starts, ends = np.triu_indices(71)
    expected = [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)
    ]
    assert xxh64_spans(data, starts, ends, 42).tolist() == expected


@pytest.mark.parametrize("max_tree_size", [2048, 40])
def test_splitting_oversized_shards_preserves_components(
    spark, monkeypatch, max_tree_size
):
    def parse_fingerprints(docs, shingle_words):
        return docs.withColumn("fingerprint", conv("text", 16, -10).cast("long"))

    monkeypatch.setattr(simhash, "with_fingerprints", parse_fingerprints)
    fingerprints = generate_clustered_fingerprints(2) + [0] * 300
    docs = corpus(spark, (f"{value:x}" for value in fingerprints))
    groups = simhash.group_near_duplicates(docs, max_tree_size=max_tree_size)
    actual = {row.doc_id: row.component_id for row in groups.collect()}
    assert actual == plain.find_connected_components(dict(enumerate(fingerprints)))


def test_fingerprints_and_groups_for_edge_case_long_and_similar_texts(spark):
    original = generate_text(1, 3_000)
    near_duplicates = [
        original,
        original.upper().replace(" ", "\n "),
        original + " more",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        "É é",
        "a b c d",
        *near_duplicates,
        generate_text(2, 70_000),
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts), "fingerprint", "component_id", "shard"
    )
    actual = simhash.group_near_duplicates(docs).orderBy("doc_id").collect()
    expected = dict(enumerate(map(plain.fingerprint, texts)))
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == expected
    assert {
        row.doc_id: row.component_id for row in actual
    } == plain.find_connected_components(expected)
    assert [row.component_id for row in actual[:3]] == [0, 0, 0]
    assert len({row.component_id for row in actual[-4:-1]}) == 1


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text_a = generate_text(3, 30)
    text_b = generate_text(4, 30)
    docs = make_df(
        spark, [(5, text_a), (5, text_a), (7, text_a), (None, text_a), (None, text_b)]
    )
    assert count_values(
        simhash.group_near_duplicates(docs), "doc_id", "component_id"
    ) == {
        (5, 5): 2,
        (7, 5): 1,
        (None, 5): 1,
        (None, None): 1,
    }
    deduped_df = simhash.drop_near_duplicates(with_conflicting_columns(docs, "leads"))
    assert count_values(deduped_df, "doc_id", "leads") == {
        (5, "mine"): 1,
        (None, "mine"): 2,
    }
    assert simhash.group_near_duplicates(make_empty_corpus(spark)).isEmpty()


def test_keeps_shared_id_if_any_of_its_texts_is_a_group_representative(spark):
    text_a = generate_text(3, 30)
    text_b = generate_text(4, 30)
    text_c = generate_text(5, 30)
    rows = [
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_a),
        (None, text_c),
        (None, text_c),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows), "stays", "rows")
    )
    assert count_values(deduped_df, "doc_id", "text", "stays") == {
        (1, text_a, "mine"): 1,
        (2, text_a, "mine"): 1,
        (2, text_b, "mine"): 1,
        (None, text_c, "mine"): 1,
    }


def test_texts_with_unique_ids_are_not_shuffled(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = simhash.drop_near_duplicates(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
        assert not re.search(r"\bExchange|Aggregate", get_final_plan(deduped_df))
