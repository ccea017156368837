import math
import random

import pytest

from cabledger.llm import wand
from cabledger.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    summarize_contamination,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_empty_corpus,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.rows import count_values, get_final_plan

QUESTIONS = [generate_text(100 + n, 20) for n in range(30)]
ANSWERS = [generate_text(200 + n, 6) for n in range(30)]


def make_benchmark_items(spark, *rows):
    return spark.createDataFrame(
        list(rows), "item_id long, question string, answer string"
    )


@pytest.fixture(scope="module")
def items(spark):
    return make_benchmark_items(spark, *zip(range(30), QUESTIONS, ANSWERS))


@pytest.mark.parametrize("threshold", [0.3, 1.0, 2.0, 50.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = random.Random(0)
    posting_lists = []
    for size in (1, 5, 40, 300, 900, 2_000):
        item_ids = sorted(rng.sample(range(2_000), size))
        posting_lists.append(
            wand.Postings.of(item_ids, [rng.random() ** 6 for _ in item_ids])
        )
    scores = [0.0] * 2_000
    for postings in posting_lists:
        for item, impact in zip(postings.items, postings.impacts):
            scores[item] += impact
    expected = {item: score for item, score in enumerate(scores) if score >= threshold}
    assert dict(wand.search(posting_lists, threshold)) == pytest.approx(expected)


@pytest.mark.parametrize("max_index_terms", [10**6, 300])
def test_finds_item_at_any_offset(spark, items, max_index_terms):
    offsets = dict(enumerate([*range(200), 120_000]))
    texts = [
        f"{generate_text(1_000 + offset, offset)} {QUESTIONS[offset % 30]} {ANSWERS[offset % 30]} "
        + generate_text(2_000 + offset, offset % 3 * 40)
        for offset in offsets.values()
    ]
    matches = find_contamination(
        corpus(spark, texts), items, max_index_terms=max_index_terms
    ).collect()
    assert sorted(row[:2] for row in matches) == [
        (doc_id, offset % 30) for doc_id, offset in offsets.items()
    ]
    for row in matches:
        assert (row.question_overlap, row.answer_overlap, row.shared_words) == (
            1,
            1,
            26,
        )
        assert row.score == pytest.approx(24 * math.log(1 + 29.5 / 1.5))
        assert row.passage_start <= offsets[row.doc_id] < row.passage_start + 128


@pytest.mark.parametrize("max_index_terms", [10**6, 0])
def test_partial_leaks_and_scores_match_brute_force_bm25(spark, max_index_terms):
    rng = random.Random(0)

    def generate_words(count):
        return rng.choices("abcdefghijkl", k=count)

    shared_prefix = generate_words(9)
    items = [
        generate_words(size) for size in (1, 2, 2, 3, 5, 8, 9, 15, 16, 40, 300)
    ] + [["z"] * 12]
    items += [shared_prefix + generate_words(size) for size in range(5, 15)]
    texts = list(map(" ".join, items))
    for _ in range(80):
        words = generate_words(rng.randrange(150))
        for item in rng.sample(items, 3) * 2:
            start = rng.randrange(len(item) // 2 + 1)
            words += item[start : start + rng.randint(1, len(item))]
            words += generate_words(rng.randrange(90))
        texts.append(" ".join(words))
    item_rows = [
        (n, " ".join(item_words[:-3]), " ".join(item_words[-3:]))
        for n, item_words in enumerate(items)
    ]
    matches_df = find_contamination(
        corpus(spark, texts),
        make_benchmark_items(spark, *item_rows),
        ContaminationRule(),
        max_index_terms,
    )
    expected = plain.leaks(texts, list(map(" ".join, items)))
    assert {item for _, item in expected} == set(range(len(items)))
    assert {
        row[:2]: pytest.approx(row[2:5], abs=2e-6) for row in matches_df.collect()
    } == expected


def test_finds_single_word_items_and_items_in_scripts_without_spaces(spark):
    item_rows = [
        (0, "日本の首都はどこですか。", "東京です"),
        (1, "Zürich", None),
        (2, "สวัสดี", ""),
    ]
    texts = [
        "クイズ:日本の首都はどこですか?東京です!",
        "«ZÜRICH»😀",
        "zurich zürichs",
        "xสวัสดีครับ",
        "日本の首都",
    ]
    matches_df = find_contamination(
        corpus(spark, texts), make_benchmark_items(spark, *item_rows)
    )
    assert count_values(matches_df, "doc_id", "item_id", "shared_words") == {
        (0, 0, 15): 1,
        (1, 1, 1): 1,
        (3, 2, 6): 1,
    }


def test_documents_are_scanned_once_without_shuffle(spark, small_dir, items):
    plan = get_final_plan(
        find_contamination(spark.read.parquet(f"{small_dir}/documents.parquet"), items)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_flags_modified_and_partial_items_but_not_short_fragments(spark, items):
    words = [question.split() for question in QUESTIONS]
    texts = [
        "“" + "!! ".join(words[0]).upper() + "” " + ANSWERS[0],
        QUESTIONS[1],
        " ".join([*words[2][:9], "changed", *words[2][10:]]),
        " ".join(words[3][:13]),
        " ".join(words[4][:12]),
        ANSWERS[5],
        " ".join(reversed(words[6])),
        *EDGE_CASE_TEXTS,
    ]
    matches_df = find_contamination(corpus(spark, texts), items)
    assert count_values(
        matches_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == {
        (0, 0, 1.0, 1.0): 1,
        (1, 1, 1.0, 0.0): 1,
        (2, 2, 0.95, 0.0): 1,
        (3, 3, 0.65, 0.0): 1,
    }


def test_handles_null_short_long_and_duplicate_items(spark):
    long_question = generate_text(1, 2_000)
    item_rows = [
        (1, None, None),
        (2, "two words", ""),
        (None, QUESTIONS[0], None),
        (4, long_question, "x"),
    ]
    texts = ["two words", QUESTIONS[0], " ".join(long_question.split()[500:540])]
    matches_df = find_contamination(
        corpus(spark, texts),
        make_benchmark_items(spark, *item_rows, *item_rows),
        ContaminationRule(enough_words=13),
    )
    assert count_values(
        matches_df, "doc_id", "item_id", "shared_words", "answer_overlap"
    ) == {
        (0, 2, 2, None): 1,
        (1, None, 20, None): 1,
        (2, 4, 40, 0.0): 1,
    }


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark, items):
    rows = [
        (1, QUESTIONS[0]),
        (1, QUESTIONS[0]),
        (None, QUESTIONS[1]),
        (2, "clean"),
        (2, "clean"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "item_id", "leaks", "score")
    matches_df = find_contamination(docs, items)
    assert count_values(matches_df, "doc_id", "item_id") == {(1, 0): 2, (None, 1): 1}
    summary_df = summarize_contamination(docs, matches_df)
    assert count_values(summary_df, *summary_df.columns) == {
        (1, True, 1, 0): 2,
        (None, True, 1, 1): 1,
        (2, False, 0, None): 2,
    }
    assert count_values(drop_contaminated(docs, items), "doc_id", "score") == {
        (2, "mine"): 2
    }
    assert drop_contaminated(docs, items.limit(0)).count() == 5
    assert find_contamination(make_empty_corpus(spark), items).isEmpty()
