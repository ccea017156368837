"""Tests for token counting, encoding, decoding and storage against the tokenizers library."""

import json
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cabledger.llm import bpe_automaton
from cabledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cabledger.llm.tables import resolve_tokenizer_path
from cabledger.llm.token_counts import TokenCounter, count_merges, count_tokens
from cabledger.llm.token_store import (
    LibraryEncoder,
    read_token_store,
    write_token_store,
)
from cabledger.llm.vocabulary import (
    PieceCache,
    Vocabulary,
    to_list_array,
    load_tokenizer,
)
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
from tests.rows import settings as spark_settings

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 150_000)]
FRAGMENTS = st.sampled_from(
    [*" \n\t  \u3000.,!'sa1é\u0301日", "<|endoftext|>", "the", "  ", "ll"]
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def coders(path):
    vocabulary = Vocabulary(path)
    return (
        TokenCounter(vocabulary),
        bpe_automaton.AutomatonEncoder(vocabulary),
        bpe_automaton.LabelDecoder(vocabulary),
        LibraryEncoder(load_tokenizer(path)),
    )


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def apply_naive_bpe(word, merges):
    symbols = list(word)
    while candidates := [pair for pair in merges if pair in zip(symbols, symbols[1:])]:
        position = list(zip(symbols, symbols[1:])).index(candidates[0])
        symbols[position : position + 2] = ["".join(candidates[0])]
    return symbols


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12))
def test_heap_and_automaton_match_naive_bpe_for_arbitrary_merges(choices):
    tokens, merges = ["a", "b"], []
    for left, right in choices:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    automaton = bpe_automaton.TokenAutomaton(
        "ab", merges, {t: i for i, t in enumerate(tokens)}
    )
    for word in map(
        "".join, (w for size in range(1, 8) for w in product("ab", repeat=size))
    ):
        expected = apply_naive_bpe(word, merges)
        assert len(word) - count_merges(list(word), ranks) == len(expected)
        assert [tokens[token_id] for token_id in automaton.walk(word)] == expected


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.lists(FRAGMENTS).map("".join), min_size=1, max_size=6))
def test_tokenization_matches_reference_for_arbitrary_text(library, coders, texts):
    count, encode, decode, encode_with_library = coders
    expected = encode_with_reference(library, texts)
    batch = pa.array(texts, pa.string())
    assert count(batch).tolist() == list(map(len, expected))
    assert (
        encode(batch).to_pylist()
        == to_list_array(*encode_with_library(batch)).to_pylist()
        == expected
    )
    assert decode(encode(batch)).to_pylist() == library.decode_batch(expected, False)


def test_cache_stays_bounded_and_correct_under_hash_collisions(monkeypatch):
    monkeypatch.setattr(PieceCache, "MAX_BYTES", 2_000)
    monkeypatch.setattr(PieceCache, "_SLOT_BITS", 4)
    cache = PieceCache(lambda pieces: (piece.encode("utf-32-le") for piece in pieces))
    for seed in range(50):
        text = generate_text(seed % 7, 20)
        assert cache(pa.array([text]))[0].tolist() == list(map(ord, text))
        assert cache._pieces.size + cache._results.size < 3_500


def test_rejects_tokenizer_with_add_prefix_space(tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="across the ends"):
        Vocabulary(str(tmp_path / "prefixing.json"))


def test_counts_edge_case_and_long_texts_without_truncation(spark, path, library):
    docs = with_conflicting_columns(corpus(spark, TEXTS), "n_tokens", "n_bytes")
    actual = count_tokens(docs, path, limit=1).orderBy("doc_id").drop("text").collect()
    counts = list(map(len, encode_with_reference(library, TEXTS)))
    assert [row.n_tokens for row in actual] == counts
    assert [row.over_limit for row in actual] == [count > 1 for count in counts]
    assert [row.n_bytes for row in actual] == [
        len((text or "").encode()) for text in TEXTS
    ]
    assert {row.note for row in actual} == {None}


def test_encodes_and_decodes_edge_case_and_long_texts_without_truncation(
    spark, path, library
):
    docs = with_conflicting_columns(corpus(spark, TEXTS), "ids", "decoded")
    actual = bpe_automaton.encode(docs, path, decoded=True).orderBy("doc_id").collect()
    expected = encode_with_reference(library, TEXTS)
    assert [row.ids for row in actual] == expected
    assert [row.n_tokens for row in actual] == list(map(len, expected))
    assert [row.decoded for row in actual] == library.decode_batch(expected, False)


def test_decode_handles_nulls_unknown_ids_and_partial_characters(spark, path, library):
    id_arrays_sql = "array(NULL, array(), array(NULL, 65, 999999, -1), array(127, 65))"
    ids_df = spark.sql(f"SELECT posexplode({id_arrays_sql}) AS (doc_id, ids)")
    expected = ["", "", library.decode([65]), library.decode([127, 65])]
    assert (
        collect_in_id_order(bpe_automaton.decode(ids_df, path), "decoded") == expected
    )


@pytest.mark.parametrize("operator", [count_tokens, bpe_automaton.encode])
def test_handles_duplicate_rows_null_ids_invalid_utf8_and_empty_input(spark, operator):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    docs = make_df(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    invalid_utf8_df = spark.sql("SELECT 2L AS doc_id, string(X'FF') AS text")
    counts_df = operator(docs.union(invalid_utf8_df), path)
    assert count_values(counts_df, "doc_id", "n_tokens") == {
        (1, 2): 2,
        (None, 1): 1,
        (2, 1): 1,
    }
    assert operator(make_empty_corpus(spark), path).isEmpty()


def test_store_contains_all_token_ids_in_document_order(spark, tmp_path):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    store_dir = str(tmp_path / "store")
    rows = [(None, "first"), (-1, "a"), (-1, "a"), (-1, "b c"), *enumerate(TEXTS)]
    docs = with_conflicting_columns(
        make_df(spark, reversed(rows)), "ids", "shard", "offset", "start"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(docs, store_dir, path, end_id=2)
    expected = [
        [*ids, 2]
        for ids in encode_with_reference(
            Tokenizer.from_file(path), [t for _, t in rows]
        )
    ]

    actual = read_token_store(spark, store_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (r[0], e) for r, e in zip(rows, expected)
    ]
    assert [row.start for row in actual] == [
        sum(map(len, expected[:i])) for i in range(len(rows))
    ]
    assert [row.n_tokens for row in actual] == list(map(len, expected))
    files = sorted(Path(store_dir, "tokens").glob("*.orc"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == expected
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, store_dir, path, end_id=2)


@pytest.mark.parametrize(("rows", "shards"), [(100, 1), (1_000, 10)])
def test_shard_count_scales_with_total_text_size(spark, tmp_path, rows, shards):
    docs = spark.range(rows).selectExpr("id AS doc_id", "repeat('word ', 180) AS text")
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(docs, str(tmp_path), path, 2, shard_bytes=100_000)
    assert len(list(Path(tmp_path, "tokens").glob("*.orc"))) == shards
    stored_df = read_token_store(spark, str(tmp_path))
    assert stored_df.filter("start = doc_id * n_tokens").count() == rows


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_empty_corpus(spark),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_store_lookup_skips_stripes_and_row_groups(spark, tmp_path):
    docs = spark.range(0, 60_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(docs, str(tmp_path), path, 2, stripe_bytes=1 << 16)
    (file,) = Path(tmp_path, "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2

    def count_matched_and_scanned_rows(doc_id):
        matched_df = read_token_store(spark, str(tmp_path), [doc_id])
        rows = matched_df.collect()
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(rows), scan.metrics().apply("numOutputRows").value()

    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_matched_and_scanned_rows(1_000) == (1, 1_000)
        # This ID is absent but within a row group's min/max range, so only the Bloom filter can skip it.
        assert count_matched_and_scanned_rows(1_001) == (0, 0)
