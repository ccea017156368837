import random

import pytest

from cabledger.llm.quality_ledger import (
    RULE_BITS,
    CURRENT_POLICY,
    METRIC_COLUMNS,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    write_quality_metrics,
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
from tests.rows import count_values

CASES = {
    generate_text(1, 20): [],
    generate_text(1, 19): ["too_short"],
    f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}": [],
    f"{generate_text(2, 15)} {generate_text(3, 69)} {generate_text(2, 15)}": [
        "repeated_phrases"
    ],
    generate_text(4, 30).replace("a", "a" * 40): ["odd_word_length"],
    generate_text(5, 30) + "###": [],
    generate_text(5, 30) + "####": ["many_symbols"],
    generate_text(6, 20) + " 10 20 30 40 50 60": ["few_lettered_words"],
    generate_text(7, 30).upper(): ["mostly_capitals"],
    "\n".join(f"{generate_text(n, 7)}\nskip to content" for n in range(8)): [
        "repeated_lines"
    ],
    "\n".join(f"- {generate_text(n, 9)}" for n in range(5)): ["mostly_bullets"],
    "\n".join(f"{generate_text(n, 9)}..." for n in range(5)): ["many_ellipses"],
    " ".join(word for word in generate_text(8, 10).split() for _ in range(5)): [
        "stuttering"
    ],
    generate_text(9, 10).upper(): ["too_short", "mostly_capitals"],
}


@pytest.fixture(scope="module")
def ledger(spark):
    return write_quality_metrics(corpus(spark, CASES))


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices("aé# \n\r", [9, 1, 1, 6, 2, 1], k=400)) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a\n\n \na\na \n\n \na",
        "go " * 9,
        generate_text(1, 80_000) * 2,
    ]
    rows = write_quality_metrics(corpus(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert plain.compute_text_metrics(text).items() <= row.asDict().items()


def test_each_rule_rejects_violations_and_accepts_boundary_values(ledger):
    rows = apply_policy(ledger).orderBy("doc_id").collect()
    assert [row.reasons for row in rows] == list(CASES.values())
    assert [row.kept for row in rows] == [not reasons for reasons in CASES.values()]
    assert [row.failures for row in rows] == [
        sum(map(RULE_BITS.get, reasons)) for reasons in CASES.values()
    ]


def test_applies_custom_policy_to_stored_metrics(ledger):
    lenient_df = apply_policy(ledger, QualityPolicy("trial", ("mostly_capitals",)))
    assert count_values(lenient_df, "kept", "policy_version") == {
        (True, "trial"): 12,
        (False, "trial"): 2,
    }
    assert count_values(apply_policy(ledger, QualityPolicy("none", ())), "kept") == {
        True: len(CASES)
    }


def test_ablations_match_applying_policy_without_each_rule(ledger):
    ablations = {row.rule: row for row in ablate_rules(ledger).collect()}
    assert set(ablations) == set(CURRENT_POLICY.rules)
    for rule, row in ablations.items():
        assert row.failing == sum(rule in reasons for reasons in CASES.values())
        assert row.only_reason == sum(reasons == [rule] for reasons in CASES.values())
        assert row.kept_without == sum(
            set(reasons) <= {rule} for reasons in CASES.values()
        )
    too_short_row = ablations["too_short"]
    assert too_short_row.words_regained == 19
    assert (too_short_row.always_with, too_short_row.ever_with) == (
        0,
        RULE_BITS["mostly_capitals"],
    )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, None), (1, None), (None, "")]), "failures", "n_words"
    )
    metrics_df = write_quality_metrics(docs)
    assert count_values(metrics_df, "doc_id", "failures") == {(1, 1): 2, (None, 1): 1}
    assert set(count_values(metrics_df, *METRIC_COLUMNS)) == {
        (0,) * len(METRIC_COLUMNS)
    }
    assert ablate_rules(write_quality_metrics(make_empty_corpus(spark))).isEmpty()
