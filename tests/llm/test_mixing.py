import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cabledger import workspace
from cabledger.llm import mixing, queries
from cabledger.sources.tables import create_local_df
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.rows import count_values, count_shuffled_rows


def make_source_docs(spark, rows):
    return create_local_df(
        spark, rows, "doc_id long, source string, text string"
    ).repartition(3)


def make_source_weights(spark, *rows):
    return create_local_df(spark, rows, "source string, weight double")


def assert_meets_targets(ledger, rows, weights, budget=None, max_epochs=3):
    """Assert that targets match reference water-filling and are met to within half a document."""
    doc_sizes = defaultdict(list)
    for _, source, text in rows:
        doc_sizes[source].append(len(plain.split_words(text)))
    totals = {source: sum(sizes) for source, sizes in doc_sizes.items()}
    targets = plain.water_fill(
        totals, weights, budget or sum(totals.values()), max_epochs
    )
    sampled_words = Counter()
    for row, (_, source, text) in zip(sorted(ledger), sorted(rows), strict=True):
        assert (row.size, row.source_size) == (
            len(plain.split_words(text)),
            totals[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.size * row.repeats
        assert not row.size or abs(row.repeats - row.target / row.source_size) < 1
        sampled_words[source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= max(doc_sizes[source]) / 2 + 1e-6
    return targets


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 3_000
        + ["mid"] * 330
        + ["rare"] * 20
        + [None] * 700
        + ["unwanted"] * 50
    )
    rows = [(n, source, "w " * rng.randrange(60)) for n, source in enumerate(sources)]
    weights = {"hot": 1.0, "mid": 2.0, "rare": 7.0, None: 1.5, "absent": 3.0}
    weights_df = make_source_weights(
        spark, *weights.items(), ("unwanted", float("nan")), ("unwanted", -1.0)
    )
    docs = make_source_docs(spark, rows)
    mix = mixing.plan_mix(mixing.compute_corpus_stats(docs), weights_df)
    ledger = mix.ledger().collect()
    targets = assert_meets_targets(ledger, rows, weights)
    assert count_values(mix.sources.filter("target = 3 * source_size"), "source") == {
        "rare": 1,
        "mid": 1,
    }
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in ledger))
    assert count_values(mix.apply(docs), "doc_id", "epoch") == {
        (row.doc_id, epoch): 1 for row in ledger for epoch in range(row.repeats)
    }
    repartitioned_mix = mixing.plan_mix(
        mixing.compute_corpus_stats(docs.repartition(7)), weights_df
    )
    assert sorted(repartitioned_mix.ledger().collect()) == sorted(ledger)


def test_handles_many_sources_custom_seed_and_fractional_epoch_cap(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    rows = [(n, f"site{n % 300}", "w " * (1 + n * n % 37)) for n in range(3_000)]
    weights = {f"site{n}": 1.02**n for n in range(300)}
    stats = mixing.compute_corpus_stats(make_source_docs(spark, rows), seed=5)
    mix = mixing.plan_mix(
        stats, make_source_weights(spark, *weights.items()), 50_000, max_epochs=1.5
    )
    assert_meets_targets(mix.ledger().collect(), rows, weights, 50_000, 1.5)
    default_seed_stats = mixing.compute_corpus_stats(make_source_docs(spark, rows))
    assert stats.documents.join(
        default_seed_stats.documents, ["doc_id", "lot"]
    ).isEmpty()


def test_hot_source_is_not_shuffled_when_sources_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    rows = [
        (n, f"site{n % 50}" if n < 200 else None, "w " * (1 + n % 9))
        for n in range(3_000)
    ]
    weights = {**{f"site{n}": 1.0 for n in range(50)}, None: 400.0}
    docs = workspace.store(make_source_docs(spark, rows))
    mix = mixing.plan_mix(
        mixing.compute_corpus_stats(docs), make_source_weights(spark, *weights.items())
    )
    assert_meets_targets(mix.ledger().collect(), rows, weights)
    assert count_shuffled_rows(mix.apply(docs), "lot") == 200


def test_handles_edge_cases_and_budget_exceeding_all_caps(spark):
    rows = [
        (n, "odd", text) for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 300_000])
    ]
    rows += [
        (None, None, "no id"),
        (50, "twice", "a b"),
        (50, "twice", "a b"),
        (51, "void", None),
    ]
    docs = with_conflicting_columns(
        make_source_docs(spark, rows),
        "lot",
        "size",
        "epoch",
        "row",
        "repeats",
        "_source",
    )
    stats = mixing.compute_corpus_stats(docs)
    weights_df = mixing.assign_round_robin_weights(stats, (1, 2, 3))
    assert dict(weights_df.collect()) == {"odd": 1, "twice": 2, "void": 3, None: 1}
    mix = mixing.plan_mix(stats, weights_df, budget=1e9, max_epochs=2)
    assert count_values(mix.ledger(), "doc_id", "taken") == Counter(
        (doc_id, 2 * len(plain.split_words(text))) for doc_id, _, text in rows
    )
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    assert count_values(mixed_df.filter("doc_id = 50"), "epoch", "lot") == {
        (0, "mine"): 2,
        (1, "mine"): 2,
    }


def test_empty_corpus_produces_empty_mix(spark):
    stats = mixing.compute_corpus_stats(
        make_source_docs(spark, [(1, "a", "b")]).limit(0)
    )
    assert (
        mixing.plan_mix(stats, mixing.assign_round_robin_weights(stats, (1,)))
        .ledger()
        .isEmpty()
    )


def test_source_mix_query_meets_targets(spark, small_dir):
    table = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "source", "text"]
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    weights = {
        name: 1 + n % 3 for n, name in enumerate(sorted({row[1] for row in rows}))
    }
    assert_meets_targets(queries.source_mix(spark, small_dir).collect(), rows, weights)
