"""Tests for spelling groups against brute force. All words and misspellings are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence

from cabledger.llm import spelling
from cabledger.sources.tables import create_local_df
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_empty_corpus,
    make_df,
    with_conflicting_columns,
)
from tests.rows import count_values


def grouped(spark, counts, **options):
    counts_df = create_local_df(spark, counts.items(), "word string, times int")
    occurrences = counts_df.withColumn("n", explode(sequence(lit(1), "times")))
    rows = spelling.group_spellings(
        with_conflicting_columns(occurrences, "form", "lane"), **options
    ).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.mark.parametrize("max_lane_words", [256, 6])
def test_dense_vocabulary_matches_brute_force(spark, max_lane_words):
    rng = random.Random(0)
    words = ["".join(rng.choices("ab😀", k=rng.randint(1, 7))) for _ in range(900)]
    words += [f"longcommonstem{word}" for word in words[:300]]
    words += [f"gap{chr(code)}gap" for code in range(0x4E00, 0x4E40)] + ["gapgap"]
    counts = {word: rng.choice([1, 1, 2, 5, 10, 25, 125]) for word in words}
    actual = grouped(
        spark, counts, min_length=1, min_count=1, max_lane_words=max_lane_words
    )
    assert actual == plain.find_spelling_groups(counts)


def test_handles_threshold_boundaries_ties_chains_and_long_words(spark):
    long_word = "ab" * 20_000
    counts = {
        **{
            "marble": 25,
            "garble": 25,
            "warble": 5,
            "warbles": 4,
            "arble": 99,
            "gable": 99,
        },
        **{"silver": 24, "sliver": 5, "salver": 5, None: 9},
        **{"chain" + "s" * (n + 1): 5 * 5**n for n in range(5)},
        **{long_word: 30, long_word[1:]: 6},
    }
    actual = {row[0]: row[1:] for row in grouped(spark, counts)}
    assert actual.keys() == counts.keys() - {"warbles", "arble", "gable", None}
    assert actual["warble"] == ("garble", "garble", 5, 2, 25)
    assert actual["salver"] == (None, "salver", 5, 1, None)
    assert actual["sliver"] == (None, "sliver", 5, 0, None)
    assert actual["chains"] == ("chainss", "chainsssss", 5, 1, 25)
    assert actual[long_word[1:]] == (long_word, long_word, 6, 1, 30)


def test_tiled_comparison_of_large_bucket_matches_untiled(monkeypatch):
    members = [{"rarity": n // 3, "word": f"a{chr(0x100 + n)}c"} for n in range(50)]
    members += [{"rarity": 99, "word": "ac"}]
    buckets = pa.RecordBatch.from_pylist(
        [{"longer": 3, "start": 1, "stop": 2, "members": members}]
    )
    untiled = spelling._count_neighbors(buckets)
    monkeypatch.setattr(spelling, "_TILE_CELLS", 150)
    assert spelling._count_neighbors(buckets) == untiled
    assert untiled["n_near"].to_pylist() == [50] * 51
    assert untiled["form"].to_pylist() == ["aāc", *["aĀc"] * 50]


def test_extract_words_handles_edge_cases_and_duplicate_rows(spark):
    rows = [
        (None, "ÉCOLES, Straße9short İstanbul"),
        (1, "repeated"),
        (1, "repeated"),
        (2, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "word")
    assert count_values(spelling.extract_words(docs), "doc_id", "word") == {
        (None, "Écoles"): 1,
        (None, "straße"): 1,
        (None, "stanbul"): 1,
        (1, "repeated"): 2,
    }
    assert (
        count_values(spelling.extract_words(corpus(spark, EDGE_CASE_TEXTS)), "word")[
            "a" * 5_001
        ]
        == 1
    )
    assert spelling.group_spellings(
        spelling.extract_words(make_empty_corpus(spark))
    ).isEmpty()
