"""Tests for the corpus pipeline, using a synthetic corpus with a case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cabledger import workspace
from cabledger.llm.queries import WORD_TOKENIZER
from cabledger.llm.tables import resolve_tokenizer_path
from cabledger.workspace import store
from tests.llm.corpora import (
    make_empty_corpus,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.rows import count_values

BENCHMARK_ITEM = generate_text(1, 25)
SHARED_PASSAGE = generate_text(2, 60)
CLEAN_DOCS = {n: generate_text(1_000 + n, 50) for n in range(0, 300, 2)}
TOXIC_DOCS = {n: generate_text(1_000 + n, 50) + " blorp" for n in range(1, 300, 2)}
PLANTED_DOCS = {
    400: CLEAN_DOCS[0].upper(),
    401: f"{generate_text(3, 80)} {SHARED_PASSAGE}",
    402: f"{SHARED_PASSAGE} {generate_text(4, 80)}",
    403: SHARED_PASSAGE,
    404: f"{generate_text(5, 40)} {BENCHMARK_ITEM}",
    405: None,
    406: "",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | PLANTED_DOCS
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": pa.nulls(len(texts), pa.string()),
            "source": ["made up"] * len(texts),
            "n_chars": [text and len(text) or 0 for text in texts.values()],
        },
        "labels": {"doc_id": list(range(300)), "toxic": [0, 1] * 150},
        "benchmark": {"item_id": [0, 1], "text": [BENCHMARK_ITEM, None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, removed_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs = set(count_values(docs, "doc_id")), store(
            stage(spark, docs, data_dir)
        )
        removed_ids.append(ids_before - set(count_values(docs, "doc_id")))
        assert docs.dtypes == input_dtypes
    assert removed_ids == [set(TOXIC_DOCS), {400, 406}, {403}, {404}]
    assert all(
        n_chars == len(text) for text, n_chars in count_values(docs, "text", "n_chars")
    )


def test_run_tokenizes_remaining_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    remaining_docs = CLEAN_DOCS | {
        401: generate_text(3, 80),
        402: generate_text(4, 80),
        405: "",
    }
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in remaining_docs.items()
    }
    assert all(row.decoded == tokenizer.decode(row.ids, False) for row in rows)


@pytest.mark.parametrize(
    "place", range(5), ids=[name for name, _ in corpus_pipeline.STAGES]
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, place):
    stage = corpus_pipeline.STAGES[place][1]
    rows = [(None, None), (1, "twice"), (1, "twice"), (2, generate_text(6, 100_000))]
    docs = with_conflicting_columns(
        make_df(spark, rows), "row", "score", "n_words", "ids", "fingerprint"
    )
    result_df = stage(spark, docs, data_dir)
    assert count_values(result_df, "doc_id") == {
        None: 1,
        1: 1 if place == 1 else 2,
        2: 1,
    }
    if place < 4:
        assert result_df.dtypes == docs.dtypes
        assert set(count_values(result_df, "row", "score", "n_words", "note")) == {
            (*["mine"] * 3, None)
        }
    assert stage(spark, make_empty_corpus(spark), data_dir).isEmpty()


def test_at_most_two_stage_tables_exist_at_once(spark, data_dir, tmp_path, monkeypatch):
    def record_table_count(spark, docs, data_dir):
        table_counts.append(len(list(tmp_path.iterdir())))
        return docs

    table_counts = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", record_table_count)] * 5)
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    assert corpus_pipeline.run(spark, data_dir).count() == len(
        CLEAN_DOCS | TOXIC_DOCS | PLANTED_DOCS
    )
    assert table_counts == [0, 1, 1, 1, 1]
    assert len(list(tmp_path.iterdir())) == 1
