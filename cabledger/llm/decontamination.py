"""Benchmark decontamination: detect documents that contain benchmark items.

Items are stored in a BM25 inverted index. Each document passage is run as a query, and block-max
WAND retrieves every item that reaches its score threshold. Each hit is then verified by measuring
the document's overlap with the item's question and answer. Matching ignores case and punctuation.

Terms are n-grams of ``TERM_WORDS`` words; a shorter item is indexed as a single term. With unigrams,
every passage would weakly match every item and the score bounds could not prune. An item's threshold
is a lower bound on the best passage score of a contaminated document, so there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    log1p,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from cabledger.llm import wand
from cabledger.llm.batches import sanitize_text, with_text_columns
from cabledger.llm.sieve import drop_by_ids
from cabledger.llm.words import (
    KeyIndex,
    window_coverage_mask,
    hash_windows,
    sizes_to_offsets,
    split_by_script,
)
from cabledger.operators.skew import skew_join
from cabledger.workspace import scratch_folder, store, store_and_count

TERM_WORDS = 3
# Passages are two strides long and overlap by one, so any span of up to one stride fits in a passage.
PASSAGE_STRIDE = 64
# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Floating-point sums depend on summation order, which must not affect the hits or the best passage.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-6
_SCORE_DIGITS = 6
_WORDS_PER_BATCH = 1 << 18
_QUERY_SCHEMA = "key binary, passage long, term long"
_HITS_TYPE = """array<struct<item_id: string, score: double, passage: long,
    sizes: array<long>, shared: array<long>>>"""


@dataclass(frozen=True)
class ContaminationRule:
    """Overlap thresholds at which a document counts as contaminated by an item.

    An item word is shared if it is part of an n-gram of ``run_words`` words that also occurs in the
    document. Shorter items must match in full. Across question and answer, the shared words must
    reach either the fraction ``enough_share`` or the count ``enough_words``. The latter catches
    excerpts of long items.
    """

    run_words: int = 8
    enough_share: float = 0.5
    enough_words: float = math.inf

    def __post_init__(self) -> None:
        if not (
            TERM_WORDS <= self.run_words <= PASSAGE_STRIDE
            and 0 < self.enough_share <= 1
        ):
            raise ValueError(
                f"A run has {TERM_WORDS} to {PASSAGE_STRIDE} words, and a share is in (0, 1]."
            )

    def needed(self, words: int) -> int:
        """Return the number of shared words required for an item of the given word count."""
        return math.ceil(min(self.enough_share * words, self.enough_words))

    def threshold(
        self, words: int, terms: list[int], weights: dict[int, float]
    ) -> float:
        """Return a lower bound on the best passage score of a contaminated document.

        Each shared word is part of a shared n-gram, and some passage contains all of that n-gram's
        terms. In the worst case, the shared words are those with the lowest minimum n-gram score.
        """
        ngram_size = min(self.run_words, words)
        starts = range(words - ngram_size + 1)
        terms_per_ngram = ngram_size - (words - len(terms))
        ngram_scores = [
            sum(map(weights.get, set(terms[start : start + terms_per_ngram])))
            for start in starts
        ]
        min_scores = sorted(
            min(ngram_scores[max(0, i - ngram_size + 1) : i + 1]) for i in range(words)
        )
        return min_scores[self.needed(words) - 1]

    def shared(
        self,
        item_words: np.ndarray,
        question_length: int,
        doc_ngrams: Callable[[int], np.ndarray],
    ) -> list[int]:
        """Count the shared words in the question (the first ``question_length`` words) and the answer."""
        ngram_size = min(self.run_words, len(item_words))
        matches = np.append(
            np.isin(_hash_ngrams(item_words, ngram_size), doc_ngrams(ngram_size)),
            np.zeros(ngram_size - 1, bool),
        )
        return [
            int(part.sum())
            for part in np.split(
                window_coverage_mask(matches, ngram_size), [question_length]
            )
        ]


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    return hash_windows(words, length)[: max(0, len(words) - length + 1)]


def _flatten_hash_lists(hash_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes and the list offsets."""
    offsets = sizes_to_offsets(pc.list_value_length(hash_lists).to_numpy())
    return hash_lists.flatten().to_numpy().view(np.uint64), offsets


def _to_hash_arrays(hash_lists: pa.Array) -> list[np.ndarray]:
    hashes, offsets = _flatten_hash_lists(hash_lists)
    return np.split(hashes, offsets[1:-1])


def _words(texts: pa.Array) -> list[pa.Array]:
    words = split_by_script(texts)
    return [
        pa.ListArray.from_arrays(
            words.first.astype(np.int32), words.hashes.view(np.int64)
        )
    ]


def _terms(words: pa.Array) -> pa.Array:
    terms = [
        _hash_ngrams(hashes, min(len(hashes), TERM_WORDS)).view(np.int64)
        for hashes in _to_hash_arrays(words)
    ]
    return pa.array(terms, pa.list_(pa.int64()))


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Deduplicate and tokenize items, dropping those without words.

    Each row has an ``item`` key, ``item_id``, ``words``, ``terms``, and the question and answer
    word counts in ``sizes``.
    """
    distinct_items = items.select(
        col("item_id").cast("string"), "question", "answer"
    ).distinct()
    with_question_words = with_text_columns(
        distinct_items, "asked array<long>", _words, "question"
    )
    full_text = concat_ws(" ", "question", "answer")
    tokenized = with_text_columns(
        with_question_words, "words array<long>", _words, full_text
    ).filter("size(words) > 0")
    return tokenized.select(
        xxhash64(to_json(struct(*distinct_items.columns))).alias("item"),
        "item_id",
        "words",
        arrow_udf(_terms, "array<long>")("words").alias("terms"),
        expr("array(size(asked), size(words) - size(asked))")
        .cast("array<long>")
        .alias("sizes"),
    )


def _add_bm25_weights(
    items: DataFrame, item_count: int, mean_length: float, rule: ContaminationRule
) -> DataFrame:
    """Replace each item's ``terms`` with ``postings`` (term and BM25 weight) and add its ``threshold``."""

    def compute_thresholds(
        words: pa.Array, terms: pa.Array, postings: pa.Array
    ) -> pa.Array:
        weights = (
            {posting["term"]: posting["weight"] for posting in row.as_py()}
            for row in postings
        )
        thresholds = map(
            rule.threshold, words.to_pylist(), (row.as_py() for row in terms), weights
        )
        return pa.array(thresholds, pa.float64())

    occurrences = items.selectExpr(
        "item", "size(terms) AS length", "explode(terms) AS term"
    )
    term_freqs = occurrences.groupBy("item", "length", "term").agg(
        count("*").alias("repeats")
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("holders"))
    idf = log1p((item_count - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = K1 * (1 - B + B * col("length") / mean_length)
    weight = idf * col("repeats") * (K1 + 1) / (col("repeats") + length_norm)
    postings_agg = collect_list(struct("term", weight.alias("weight"))).alias(
        "postings"
    )
    postings = term_freqs.join(doc_freqs, "term").groupBy("item").agg(postings_agg)
    threshold = arrow_udf(compute_thresholds, "double")(
        size("words"), "terms", "postings"
    )
    return items.join(postings, "item").withColumn("threshold", threshold).drop("terms")


def _build_passage_queries(
    hashes: np.ndarray,
    offsets: np.ndarray,
    lengths: Sequence[int],
    lookup_terms: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (passage, term) pairs as two arrays, for the terms ``lookup_terms`` matches.

    Passages are encoded as ``text_index << 32 | passage_index``.
    """
    pairs = [np.zeros((2, 0), np.int64)]
    for length in lengths:
        positions, terms = lookup_terms(hash_windows(hashes, length))
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        strides = (positions - offsets[text_indices]) // PASSAGE_STRIDE
        for passages in (strides, strides - 1):
            in_bounds = (passages >= 0) & (
                positions + length <= offsets[text_indices + 1]
            )
            pairs.append(np.stack([terms, text_indices << 32 | passages])[:, in_bounds])
    pairs = np.concatenate(pairs, axis=1)
    pairs = pairs[:, np.lexsort(pairs)]
    terms, passages = pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]
    return passages, terms


class ItemIndex:
    """Inverted index of benchmark items. ``lengths`` lists the n-gram sizes of the indexed terms."""

    def __init__(
        self, items: pa.Table, lengths: Sequence[int], rule: ContaminationRule
    ):
        self._rule, self._lengths = rule, lengths
        self._ids = items["item_id"].to_pylist()
        self._sizes = items["sizes"].to_pylist()
        self._words, self._first_word = _flatten_hash_lists(
            items["words"].combine_chunks()
        )
        self._thresholds = items["threshold"].to_numpy()
        postings = items["postings"].combine_chunks()
        item_indices = pc.list_parent_indices(postings).to_numpy().astype(np.int32)
        terms, weights = (column.to_numpy() for column in postings.flatten().flatten())
        order = np.argsort(terms.view(np.uint64), kind="stable")
        self._holders = item_indices[order]
        # Normalise weights by each item's threshold so that one search cutoff applies to all items.
        self._impacts = (weights / self._thresholds[item_indices])[order]
        keys, term_offsets = np.unique(terms.view(np.uint64)[order], return_index=True)
        self._terms = KeyIndex(keys)
        self._firsts = np.append(term_offsets, len(order))
        self._bests = np.maximum.reduceat(self._impacts, term_offsets)

    def _postings_of(self, term: int) -> wand.Postings:
        span = slice(self._firsts[term], self._firsts[term + 1])
        return wand.Postings.of(
            self._holders[span].tolist(), self._impacts[span].tolist()
        )

    def _retrieve(self, passages: np.ndarray, terms: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, passage, item, score) for each hit, in passage order."""
        get_postings = cache(self._postings_of)
        bounds = np.flatnonzero(np.diff(passages, prepend=-1, append=-1))
        # Vectorise the first WAND step across passages, since most have no pivot and can be skipped.
        for i in np.flatnonzero(
            np.add.reduceat(self._bests[terms], bounds[:-1])
            >= _THRESHOLD_TOLERANCE_FACTOR
        ):
            posting_lists = map(get_postings, terms[bounds[i] : bounds[i + 1]].tolist())
            for item, impact in wand.search(posting_lists, _THRESHOLD_TOLERANCE_FACTOR):
                score = round(float(impact * self._thresholds[item]), _SCORE_DIGITS)
                yield *divmod(int(passages[bounds[i]]), 1 << 32), item, score

    def hits(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the items retrieved for each text, with their best passage and shared word counts."""
        words = split_by_script(texts)
        queries = _build_passage_queries(
            words.hashes, words.first, self._lengths, self._terms.find
        )
        results = [[] for _ in range(len(texts))]
        for text_index, hits in groupby(self._retrieve(*queries), lambda hit: hit[0]):
            best_hits: dict[int, tuple[float, int]] = {}
            for _, passage, item, score in hits:
                if item not in best_hits or score > best_hits[item][0]:
                    best_hits[item] = score, passage
            doc_ngrams = cache(
                partial(
                    _hash_ngrams,
                    words.hashes[words.first[text_index] : words.first[text_index + 1]],
                )
            )
            for item, hit in best_hits.items():
                item_words = self._words[
                    self._first_word[item] : self._first_word[item + 1]
                ]
                shared_counts = self._rule.shared(
                    item_words, self._sizes[item][0], doc_ngrams
                )
                results[text_index].append(
                    (self._ids[item], *hit, self._sizes[item], shared_counts)
                )
        return results


def _search_broadcast(
    docs: DataFrame, items: DataFrame, lengths: Sequence[int], rule: ContaminationRule
) -> DataFrame:
    """Broadcast the full index and find hits in a single pass over the documents."""
    index = docs.sparkSession.sparkContext.broadcast(
        ItemIndex(items.toArrow(), lengths, rule)
    )
    with_hits = with_text_columns(
        docs, f"hits {_HITS_TYPE}", lambda texts: [index.value.hits(texts)]
    )
    return with_hits.select("doc_id", inline("hits"))


def _generate_query_batches(
    lengths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    def match_all_terms(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(hashes)), hashes.view(np.int64)

    for batch in batches:
        _, offsets = _flatten_hash_lists(batch["document"])
        starts = np.flatnonzero(
            np.diff(offsets[:-1] // _WORDS_PER_BATCH, prepend=-1)
        ).tolist()
        for chunk in (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        ):
            passages, terms = _build_passage_queries(
                *_flatten_hash_lists(chunk["document"]), lengths, match_all_terms
            )
            columns = [chunk["key"].take(passages >> 32), passages & 0xFFFFFFFF, terms]
            yield pa.record_batch(columns, ["key", "passage", "term"])


def _search_by_join(
    docs: DataFrame,
    items: DataFrame,
    lengths: Sequence[int],
    rule: ContaminationRule,
    scratch_dir: str,
) -> DataFrame:
    """Find the same hits as ``_search_broadcast`` by joining passages to postings on term."""

    def count_shared_words(
        words: pa.Array, question_lengths: pa.Array, documents: pa.Array
    ) -> pa.Array:
        doc_ngrams = (
            partial(_hash_ngrams, document) for document in _to_hash_arrays(documents)
        )
        shared_counts = map(
            rule.shared,
            _to_hash_arrays(words),
            question_lengths.to_pylist(),
            doc_ngrams,
        )
        return pa.array(shared_counts, pa.list_(pa.int64()))

    keyed_docs = docs.withColumn("key", unhex(sha2(sanitize_text(), 256)))
    tokenized_docs = with_text_columns(keyed_docs, "document array<long>", _words).drop(
        "text"
    )
    tokenized_docs = store(tokenized_docs, f"{scratch_dir}/documents")
    distinct_texts = store(
        tokenized_docs.drop("doc_id").dropDuplicates(["key"]), f"{scratch_dir}/texts"
    )
    queries = distinct_texts.mapInArrow(
        partial(_generate_query_batches, lengths), _QUERY_SCHEMA
    )
    postings = items.select("item", "threshold", inline("postings"))
    best_passages = (
        skew_join(store(queries, f"{scratch_dir}/queries"), postings, ["term"])
        .groupBy("key", "item", "threshold", "passage")
        .agg(F.sum("weight").alias("score"))
        .filter(col("score") >= col("threshold") * _THRESHOLD_TOLERANCE_FACTOR)
        .groupBy("key", "item")
        .agg(
            expr(
                f"min(struct(-round(score, {_SCORE_DIGITS}) AS rank, passage)) AS best"
            )
        )
    )
    shared_counts = arrow_udf(count_shared_words, "array<long>")(
        "words", get("sizes", 0), "document"
    )
    hits = (
        best_passages.join(items, "item")
        .join(distinct_texts, "key")
        .withColumn("shared", shared_counts)
    )
    hits = hits.selectExpr(
        "key", "item_id", "-best.rank score", "best.passage", "sizes", "shared"
    )
    return store(
        tokenized_docs.drop("document").join(store(hits, f"{scratch_dir}/hits"), "key")
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    max_index_terms: int = 4_000_000,
) -> DataFrame:
    """Return one row for each document and benchmark item it contains.

    ``items`` must have ``item_id``, ``question`` and ``answer``. The output has ``doc_id``,
    ``item_id``, the BM25 ``score`` and ``passage_start`` (a word offset) of the best passage (the
    earliest on ties), ``shared_words``, and the fractions ``question_overlap`` and
    ``answer_overlap``, which are null if that part has no words. Text is tokenized with
    ``split_by_script``, and any item with at least one word can be detected.

    Null and empty texts never match, and long texts are not truncated. Duplicate documents are each
    reported, and null ids are preserved. Items are deduplicated. Other columns are ignored, and the
    result is empty if either input is.

    Documents are scanned once. An index of up to ``max_index_terms`` terms (about 45 bytes each) is
    broadcast, with no further shuffle. A larger index is joined on term, with the same result.
    """
    docs = docs.select("doc_id", "text")
    with scratch_folder(docs.sparkSession, "leaks") as scratch_dir:
        tokenized_items = store(_tokenize_items(items), f"{scratch_dir}/items")
        item_count, term_count, lengths = tokenized_items.selectExpr(
            "count(*)",
            "sum(size(terms))",
            f"collect_set(least(size(words), {TERM_WORDS}))",
        ).first()
        if not item_count:
            hits = docs.limit(0).select("doc_id", inline(lit(None).cast(_HITS_TYPE)))
        elif term_count <= max_index_terms:
            weighted_items = _add_bm25_weights(
                tokenized_items, item_count, term_count / item_count, rule
            )
            hits = _search_broadcast(docs, weighted_items, lengths, rule)
        else:
            weighted_items = store(
                _add_bm25_weights(
                    tokenized_items, item_count, term_count / item_count, rule
                ),
                f"{scratch_dir}/postings",
            )
            hits = _search_by_join(docs, weighted_items, lengths, rule, scratch_dir)
    shared_words = expr("shared[0] + shared[1]")
    total_words = expr("sizes[0] + sizes[1]")
    return hits.filter(
        shared_words >= least(total_words * rule.enough_share, lit(rule.enough_words))
    ).select(
        "doc_id",
        col("item_id").cast(items.schema["item_id"].dataType),
        "score",
        (col("passage") * PASSAGE_STRIDE).alias("passage_start"),
        shared_words.alias("shared_words"),
        expr("try_divide(shared[0], sizes[0]) AS question_overlap"),
        expr("try_divide(shared[1], sizes[1]) AS answer_overlap"),
    )


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``first_item_id`` for each document row.

    ``n_items`` counts distinct item ids, including null. Rows with the same ``doc_id``, including
    null, share their matches, as in ``drop_contaminated``.
    """
    distinct_matches = matches.selectExpr("doc_id AS leaky", "item_id").distinct()
    doc_stats = distinct_matches.groupBy("leaky").agg(
        count("*").alias("n"), F.min("item_id").alias("first")
    )
    return (
        docs.select("doc_id")
        .join(doc_stats, expr("doc_id <=> leaky"), "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "first AS first_item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return uncontaminated rows unchanged. Rows with the same id, including null, are dropped together."""
    contaminated_ids = find_contamination(docs, items, rule).select("doc_id").distinct()
    return drop_by_ids(docs, *store_and_count(contaminated_ids))
