import random

import numpy as np
import pytest

from cabledger.llm.relay import BucketRouter
from cabledger.llm.substring_dedup import remove_repeated_passages, window_lengths
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_empty_corpus,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.rows import count_values


def assert_matches_brute_force(spark, texts, window=35, **options):
    deduped_df = remove_repeated_passages(
        corpus(spark, texts), window, **options
    ).orderBy("doc_id")
    expected = plain.remove_repeated_ngrams(texts, window)
    for row, text, kept_words in zip(
        deduped_df.collect(), texts, expected, strict=True
    ):
        words = plain.split_words(text)
        removed_indices = {
            index for span in row.removed for index in range(span.start, span.end)
        }
        assert (
            plain.split_words(row.text)
            == [w for i, w in enumerate(words) if i not in removed_indices]
            == kept_words
        )
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(kept_words),
        )
        assert row.n_removed or row.text == (text or "")


def test_lengths_double_up_to_window_size():
    assert window_lengths(9, 35) == [9, 18, 35]
    assert window_lengths(1, 8) == [1, 2, 4, 8]
    assert window_lengths(9, 5) == [5]


@pytest.mark.parametrize(("window", "first_length"), [(1, 1), (7, 1), (12, 3)])
def test_random_repetitive_texts_match_brute_force(spark, window, first_length):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(120)]
    assert_matches_brute_force(
        spark, texts, window, first_length=first_length, block_bytes=400
    )


@pytest.mark.parametrize("max_fan_out", [7, 4])
def test_multi_hop_routing_preserves_results(spark, max_fan_out):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(120)]
    options = {"first_length": 4, "block_bytes": 100, "max_fan_out": max_fan_out}
    assert_matches_brute_force(spark, texts, 8, **options)


@pytest.mark.parametrize("blocks", [277, 27_700, 2_770_000, 33_000_000])
def test_fan_out_is_bounded_regardless_of_block_count(blocks):
    router = BucketRouter.among(blocks, 4096)
    rng = np.random.default_rng(0)
    routes = np.sort(rng.integers(0, router.buckets, 500_000))
    packed = router.pack(blocks - 1, routes, rng.integers(0, 2**32, 500_000, np.uint32))
    assert router.hops <= 2 and 4 * router.buckets >= blocks
    assert packed.num_rows <= 4096 and packed.nbytes < 3_200_000


def test_handles_window_boundaries_and_edge_case_texts(spark):
    below_window = generate_text(1, 34)
    exact_window = generate_text(2, 35)
    repeated_in_doc = generate_text(3, 40)
    split_passage = generate_text(4, 36).split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"one {below_window} two",
        f"three {below_window} four",
        exact_window,
        generate_text(5, 200_000) + "\n" + exact_window.replace(" ", " \t\n"),
        exact_window.upper(),
        f"{repeated_in_doc} between {repeated_in_doc}",
        " ".join(["echo"] * 35),
        " ".join(["again"] * 36),
        " ".join(split_passage),
        " ".join(split_passage[:18]),
        " ".join(split_passage[18:]),
    ]
    assert_matches_brute_force(spark, texts)


def test_removes_boilerplate_and_preserves_whitespace(spark):
    boilerplate = generate_text(6, 50)
    texts = [
        f"head{n}\n\n  kept{n} {boilerplate}\ntail{n}\tend{n}\n" for n in range(600)
    ]
    actual = remove_repeated_passages(corpus(spark, texts)).collect()
    assert len(actual) == 600
    for n, text, *counts, removed in actual:
        assert text == f"head{n}\n\n  kept{n} tail{n}\tend{n}\n"
        assert (counts, removed) == ([54, 50], [(2, 52)])


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, generate_text(7, 40)),
        (1, generate_text(7, 40)),
        (1, generate_text(8, 41)),
        (None, generate_text(9, 42)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "block", "others", "n_words", "removed", "a.b"
    )
    deduped_df = remove_repeated_passages(docs)
    assert count_values(
        deduped_df, "doc_id", "n_words", "n_removed", "block", "others", "`a.b`", "note"
    ) == {
        (1, 40, 40, "mine", "mine", "mine", None): 2,
        (1, 41, 0, "mine", "mine", "mine", None): 1,
        (None, 42, 0, "mine", "mine", "mine", None): 1,
    }
    assert remove_repeated_passages(make_empty_corpus(spark)).isEmpty()


def test_all_levels_reuse_a_single_text_shuffle(spark, small_dir):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    deduped_df.collect()
    plan = deduped_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
