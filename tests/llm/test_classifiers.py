"""Tests for the language and toxicity classifiers, using synthetic languages and toxic terms."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, get, lit

from cabledger.llm import language, toxicity
from cabledger.llm.training import sample_balanced
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_in_id_order,
    make_empty_corpus,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.rows import count_values

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ro mi tu".split(),
    "bb": "sch ung ä tz".split(),
    "cc": "но ва ти ре".split(),
}


def make_multilingual_corpus(spark, seeds):
    lang_codes = list(SYLLABLES_BY_LANGUAGE)
    docs = corpus(
        spark,
        (
            generate_text(n, 2 + n % 40, SYLLABLES_BY_LANGUAGE[lang_codes[i % 3]])
            for i, n in enumerate(seeds)
        ),
    )
    return docs.withColumn("lang", get(lit(lang_codes), col("doc_id") % 3))


def insulting(seed):
    """Generate text that, by seed, is clean, contains a toxic word, or ends in an uppercase one."""
    suffix = ("", " blorp " + generate_text(50_000 + seed, 5), " SNARF!")[seed % 3]
    return generate_text(seed, 30) + suffix


@pytest.fixture(scope="module")
def languages(spark):
    return language.fit_language_model(
        make_multilingual_corpus(spark, range(150)), landmarks=24
    )


@pytest.fixture(scope="module")
def insults(spark):
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 3 > 0) AS toxic")
    return toxicity.fit_toxicity_model(
        corpus(spark, map(insulting, range(600))), labels
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id < 5, NULL, int(id < 20)) AS label"
    )
    sample_df, fractions = sample_balanced(df, 200)
    assert count_values(sample_df, "label") == {0: 100, 1: 15}
    assert fractions == {0: 100 / 8_980, 1: 1}
    assert count_values(
        sample_balanced(df.repartition(7), 200)[0], "doc_id"
    ) == count_values(sample_df, "doc_id")


def test_duplicate_id_is_sampled_once_without_displacing_other_ids(spark):
    df = spark.range(300).selectExpr("id AS doc_id", "0 AS label", "'b' AS text")
    sample_df, fractions = sample_balanced(df, 50)
    first_id = sample_df.orderBy("turn").first().doc_id
    duplicates_df = spark.range(5_000).selectExpr(
        f"{first_id}L", "0", "if(id = 7, 'a', 'c')"
    )
    resampled_df, resampled_fractions = sample_balanced(df.union(duplicates_df), 50)
    assert (count_values(resampled_df, "doc_id"), resampled_fractions) == (
        count_values(sample_df, "doc_id"),
        fractions,
    )
    assert count_values(resampled_df, "text") == {"a": 1, "b": 49}


def test_presence_vectors_give_the_blended_spectrum_kernel():
    def extract_ngrams(text):
        padded = f"    {text.lower()}    ".encode()
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = ["Abab abab", "babé", "", "xyz"]
    vectors = language.build_presence_matrix(pa.array(texts))
    shared_counts = [
        [len(extract_ngrams(a) & extract_ngrams(b)) for b in texts] for a in texts
    ]
    assert (vectors @ vectors.T).tolist() == shared_counts


def test_model_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    docs = make_multilingual_corpus(spark, range(12))
    texts = pa.array(collect_in_id_order(docs, "text"))
    vectors = language.build_presence_matrix(texts).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    kernel = vectors @ vectors.T
    targets = np.eye(3)[np.arange(12) % 3]
    expected = kernel @ np.linalg.solve(kernel + 0.1 * np.eye(12), targets)
    model = language.fit_language_model(docs, ridge=0.1)
    assert language.kernel_product(texts, model.weights) == pytest.approx(
        expected, abs=0.005
    )


def test_predicts_language_of_unseen_texts(spark, languages):
    predictions = language.predict_languages(
        make_multilingual_corpus(spark, range(1_000, 1_090)), languages
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_language_prediction_handles_edge_cases(spark, languages):
    long_text = "1234 " * 300_000 + generate_text(1, 30, SYLLABLES_BY_LANGUAGE["cc"])
    rows = [(None, None), (1, ""), (2, "12 + 3!"), (3, long_text), (3, long_text)]
    docs = with_conflicting_columns(make_df(spark, rows), "lang_pred", "score", "lang")
    predictions_df = language.predict_languages(docs, languages).withColumn(
        "sure", col("score") > 0
    )
    assert count_values(predictions_df, "doc_id", "lang_pred", "sure", "lang") == {
        (None, "und", False, "mine"): 1,
        (1, "und", False, "mine"): 1,
        (2, "und", False, "mine"): 1,
        (3, "cc", True, "mine"): 2,
    }
    edge_case_df = language.predict_languages(corpus(spark, EDGE_CASE_TEXTS), languages)
    assert all(0 <= score <= 1 for score in count_values(edge_case_df, "score"))
    assert language.predict_languages(make_empty_corpus(spark), languages).isEmpty()


def test_language_model_handles_missing_and_tied_labels(spark):
    docs = corpus(spark, ["same text"] * 2)
    unlabeled_model = language.fit_language_model(docs.withColumn("lang", lit(None)))
    assert count_values(
        language.predict_languages(docs, unlabeled_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    tied_model = language.fit_language_model(
        docs.withColumn("lang", expr("if(doc_id = 0, 'zz', 'aa')"))
    )
    assert count_values(
        language.predict_languages(docs, tied_model), "lang_pred", "score"
    ) == {("aa", 0.5): 2}


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="over 2 languages"):
        language.fit_language_model(make_multilingual_corpus(spark, range(6)))


def test_ftrl_matches_published_update_rule():
    learner = toxicity.FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=0.2, epochs=3)
    values, z, n = [1, 1, 0.25], [0.0] * 3, [0.0] * 3

    def compute_weight(i):
        l1 = 0.3 if i else 0
        shrunk = math.copysign(max(abs(z[i]) - l1, 0), z[i])
        return -shrunk / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)

    for _ in range(3):
        weights = list(map(compute_weight, range(3)))
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - 1
        for i, gradient in enumerate(error * value for value in values):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    actual = learner.fit([np.arange(3)], np.array([1]), np.array(values))
    assert actual == pytest.approx(list(map(compute_weight, range(3))))


def test_sparse_model_detects_unseen_toxic_texts(spark, insults):
    seeds = range(3_000, 3_300)
    scored_df = toxicity.score_toxicity(corpus(spark, map(insulting, seeds)), insults)
    assert collect_in_id_order(scored_df, "predicted") == [
        int(seed % 3 > 0) for seed in seeds
    ]
    assert len(insults.effects) < 20


@pytest.mark.parametrize("shards", [1, 4, 8])
def test_scores_match_reference_ftrl_regardless_of_shards_and_duplicates(spark, shards):
    texts = [f"{generate_text(n, 12, ['a', 'b'])} {insulting(n)}" for n in range(150)]
    docs = corpus(spark, texts)
    labels = spark.range(120).selectExpr(
        "id AS doc_id", "int(id % 3 > 0 AND id % 20 > 0) AS toxic"
    )
    sample_df, _ = sample_balanced(labels.withColumnRenamed("toxic", "label"), 1_000)
    examples = [
        (texts[row.doc_id], row.label)
        for row in sample_df.orderBy("turn", "label").collect()
    ]
    docs_with_duplicates = docs.union(make_df(spark, [(7, texts[7])] * 2_000))
    model = toxicity.fit_toxicity_model(
        docs_with_duplicates, labels.union(labels), max_rows=1_000, shards=shards
    )
    actual = collect_in_id_order(toxicity.score_toxicity(docs, model), "score")
    assert actual == pytest.approx(plain.compute_ftrl_scores(examples, texts))


def test_training_skips_only_the_text_exceeding_max_bytes(spark):
    docs = corpus(spark, [*map(insulting, range(90)), "blorp " * 100_000])
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) AS toxic")
    model = toxicity.fit_toxicity_model(docs, labels, max_bytes=100_000)
    assert collect_in_id_order(toxicity.score_toxicity(docs, model), "predicted") == [
        0,
        1,
        1,
    ] * 30 + [1]


def test_learns_toxic_pairs_of_non_adjacent_words(spark):
    def make_text(seed):
        first, second = (
            ("go", "away"),
            ("go", "home"),
            ("run", "away"),
            ("run", "home"),
        )[seed % 4]
        return f"{generate_text(seed, 5)} {first} {generate_text(50_000 + seed, 1)} {second}"

    docs = corpus(spark, map(make_text, range(4_000)))
    labels = docs.selectExpr("doc_id", "doc_id % 4 IN (0, 3) AS toxic")
    model = toxicity.fit_toxicity_model(docs, labels.filter("doc_id >= 100"))
    scored_df = toxicity.score_toxicity(docs.filter("doc_id < 100"), model)
    assert collect_in_id_order(scored_df, "predicted") == [1, 0, 0, 1] * 25


def test_toxicity_scoring_handles_edge_cases(spark, insults):
    long_text = "calm " * 300_000 + "blorp"
    rows = [(None, None), (1, ""), (2, long_text), (2, long_text)]
    docs = with_conflicting_columns(make_df(spark, rows), "score", "row")
    scored_df = toxicity.score_toxicity(docs, insults)
    assert count_values(scored_df, "doc_id", "predicted") == {
        (None, 0): 1,
        (1, 0): 1,
        (2, 1): 2,
    }
    non_toxic_df = toxicity.drop_toxic(docs, insults)
    assert count_values(non_toxic_df, "text", "score", "row") == {
        (None, "mine", "mine"): 1,
        ("", "mine", "mine"): 1,
    }
    min_score = min(count_values(scored_df, "score"))
    assert count_values(
        toxicity.score_toxicity(docs, insults, threshold=min_score), "predicted"
    ) == {1: 4}
    assert toxicity.score_toxicity(make_empty_corpus(spark), insults).isEmpty()


@pytest.mark.parametrize("label", ["NULL", "0", "7"])
def test_predicts_non_toxic_without_positive_examples(spark, label):
    docs = corpus(spark, EDGE_CASE_TEXTS)
    model = toxicity.fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"{label} AS toxic")
    )
    assert count_values(toxicity.score_toxicity(docs, model), "predicted") == {
        0: len(EDGE_CASE_TEXTS)
    }


def test_save_and_load_preserves_scores(spark, insults, tmp_path):
    texts = pa.array(["", *map(insulting, range(30))])
    empty_df = make_empty_corpus(spark)
    untrained_model = toxicity.fit_toxicity_model(
        empty_df, empty_df.selectExpr("doc_id", "1 AS toxic")
    )
    for name, model in {"taught": insults, "untaught": untrained_model}.items():
        model.save(spark, f"{tmp_path}/{name}")
        loaded = toxicity.ToxicityModel.load(spark, f"{tmp_path}/{name}")
        assert loaded.score(texts).tolist() == model.score(texts).tolist()


def test_compare_thresholds_handles_ties_duplicates_and_invalid_labels(spark):
    score_values = "(1, 0.5D), (1, 0.5D), (2, 0.2D), (3, 0.7D), (4, 0.7D), (NULL, 0.7D), (5, 0D), (6, 0D)"
    scored_df = with_conflicting_columns(
        spark.sql(f"FROM VALUES {score_values} AS t(doc_id, score)"), "label", "n"
    )
    label_values = (
        "(1, 1), (1, 0), (2, 1), (2, 1), (3, 0), (4, 7), (NULL, 1), (5, NULL), (9, 1)"
    )
    labels = spark.sql(f"FROM VALUES {label_values} AS t(doc_id, toxic)")
    assert sorted(
        toxicity.compare_thresholds(scored_df, labels, [1, 0.5, 0.1, 0.5]).collect()
    ) == [
        (0.1, 6, 6 / 8, 3, 0, 1, 3 / 4, 1),
        (0.5, 5, 5 / 8, 2, 1, 1, 2 / 3, 2 / 3),
        (1.0, 0, 0, 0, 3, 0, None, 0),
    ]
    assert toxicity.compare_thresholds(scored_df.limit(0), labels).isEmpty()
