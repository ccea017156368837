"""Group rare spelling variants under frequent words at edit distance 1.

Two distinct words differ by one inserted, deleted or substituted code point if and only if their
lengths differ by at most one and their common prefix and suffix lengths sum to at least the longer
length minus one. The test is vectorized over pairs of word tiles, using right-padded code point
matrices in forward and reverse order.

Blocking limits the comparisons to candidate pairs. A block (*lane*) is keyed by the longer word's
length, a range of positions that must contain the first mismatch, and the text before and after that
range. Blocks are bisected until they are small enough or cover a single position, which leaves at
most one word per letter of the alphabet. Each neighbor pair is counted in exactly one block, and
blocks emit only per-word aggregates, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
)

from cabledger.llm.batches import ship_package_to_workers
from cabledger.llm.words import sizes_to_offsets
from cabledger.workspace import (
    broadcast_if_small,
    scratch_folder,
    store,
    store_and_count,
)

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCKING_KEY = ["lane", "longer", "start", "stop"]
_NEIGHBOR_STATS_SCHEMA = "word string, n_near long, rarity long, form string"
# Number of code point pairs compared in one vectorized operation.
_TILE_CELLS = 1 << 22


def extract_words(
    docs: DataFrame, letter_pattern: str = LATIN_LETTER, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Letters are defined by ``letter_pattern``, and A-Z are lowercased. Null and empty texts produce no
    words, long texts are not truncated, and duplicate rows each produce their words. Null ids are
    kept, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{min_length},}}"), lit(0)
    )
    words = docs.select("doc_id", explode_outer(matches).alias("word")).dropna(
        subset="word"
    )
    return words.withColumn(
        "word", translate("word", _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower())
    )


def _split_blocks(members: DataFrame) -> DataFrame:
    """Bisect each block's position range and assign every member to a sub-block for each half."""
    midpoint_expr = "int((start + stop) div 2)"
    halves_expr = f"struct(start, {midpoint_expr} AS stop), struct({midpoint_expr} AS start, stop)"
    bisected = members.selectExpr(
        "word", "n", "longer", f"inline(array({halves_expr}))"
    )
    key_expr = "concat(left(word, start), right(word, longer - stop))"
    return bisected.filter("start < stop").selectExpr("*", f"{key_expr} AS lane")


def _build_candidate_blocks(
    vocabulary: DataFrame, max_words: int, scratch_dir: str
) -> DataFrame:
    """Return blocks with multiple ``members``. Each word is blocked on its length and length + 1."""
    exploded = vocabulary.withColumn(
        "longer", expr("explode(array(len(word), len(word) + 1))")
    )
    members = _split_blocks(exploded.selectExpr("*", "0 AS start", "longer AS stop"))
    finalized = []
    for level in count():
        block_sizes = members.filter("stop - start > 1").groupBy(*_BLOCKING_KEY).count()
        oversized = block_sizes.filter(col("count") > max_words).select(*_BLOCKING_KEY)
        split_keys, n_oversized = store_and_count(
            oversized, f"{scratch_dir}/crowded-{level}"
        )
        if not n_oversized:
            break
        split_keys = broadcast_if_small(split_keys, n_oversized)
        finalized.append(members.join(split_keys, _BLOCKING_KEY, "left_anti"))
        members = store(
            _split_blocks(members.join(split_keys, _BLOCKING_KEY, "left_semi")),
            f"{scratch_dir}/{level}",
        )
    by_block = reduce(DataFrame.unionByName, finalized, members).groupBy(*_BLOCKING_KEY)
    # Sort so that a word's first neighbor is its most frequent one, with ties broken by word order.
    ranked = sort_array(collect_list(struct((-col("n")).alias("rarity"), "word")))
    return (
        by_block.agg(ranked.alias("members")).filter(F.size("members") > 1).drop("lane")
    )


class _WordBatch:
    """The words in a batch of blocks, stored as code points."""

    def __init__(self, words: pa.Array):
        self._codes = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<i4"
        )
        # Append an empty sentinel word to pad the unused rows of a tile.
        self.lengths = np.append(pc.utf8_length(words).to_numpy(), 0)
        self._starts = sizes_to_offsets(self.lengths)

    def _matrix(
        self, tile: np.ndarray, width: int, padding: int, reverse: bool
    ) -> np.ndarray:
        lengths = self.lengths[tile][..., None]
        positions = np.arange(width)
        indices = self._starts[tile][..., None] + (
            lengths - 1 - positions if reverse else positions
        )
        return np.where(
            positions < lengths, self._codes.take(indices, mode="clip"), padding
        )

    def common(
        self, left: np.ndarray, right: np.ndarray, width: int, suffix: bool
    ) -> np.ndarray:
        """Return the common prefix or suffix length of every left/right word pair in each block.

        The sides are padded with different values past the longest word, so every pair has a mismatch.
        """
        left_codes = self._matrix(left, width, -1, suffix)
        right_codes = self._matrix(right, width, -2, suffix)
        return (left_codes[:, :, None] != right_codes[:, None]).argmax(axis=-1)


def _tile_pairs(
    offsets: np.ndarray, longer: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ids of same-shaped blocks with left and right tiles of member indices, padded with -1."""
    sizes = np.diff(offsets)
    padded_sizes = np.ceil(2 ** (np.ceil(2 * np.log2(sizes)) / 2)).astype(np.int64)
    shapes, shape_ids = np.unique(
        np.stack([padded_sizes, longer], axis=1), axis=0, return_inverse=True
    )
    for shape_id, (size, length) in enumerate(shapes.tolist()):
        tile_size = min(size, max(1, math.isqrt(_TILE_CELLS // length)))
        batch_size = max(1, _TILE_CELLS // (tile_size * tile_size * length))
        matching_blocks = np.flatnonzero(shape_ids == shape_id)
        chunks = np.split(np.arange(size), range(tile_size, size, tile_size))
        for block_ids in np.split(
            matching_blocks, range(batch_size, len(matching_blocks), batch_size)
        ):
            block_ids_2d = block_ids[:, None]
            tiles = [
                np.where(chunk < sizes[block_ids_2d], offsets[block_ids_2d] + chunk, -1)
                for chunk in chunks
            ]
            for left, right in product(tiles, repeat=2):
                yield block_ids, left, right


def _count_neighbors(lanes: pa.RecordBatch) -> pa.RecordBatch:
    """Return the neighbor count and top-ranked neighbor of each word with neighbors in its block."""
    rarity, texts = lanes["members"].flatten().flatten()
    offsets = sizes_to_offsets(pc.list_value_length(lanes["members"]).to_numpy())
    longer, start, stop = (
        lanes[name].to_numpy() for name in ("longer", "start", "stop")
    )
    words = _WordBatch(texts)
    n_neighbors = np.zeros(len(texts), np.int64)
    best = np.full(len(texts), len(texts))
    for block_ids, left, right in _tile_pairs(offsets, longer):
        length = longer[block_ids[0]]
        prefix, suffix = (
            words.common(left, right, length + 1, is_suffix)
            for is_suffix in (False, True)
        )
        is_neighbor = (
            (prefix + suffix >= length - 1)
            & (prefix >= start[block_ids, None, None])
            & (prefix < stop[block_ids, None, None])
            & (
                np.maximum(
                    words.lengths[left][:, :, None], words.lengths[right][:, None]
                )
                == length
            )
            & (right >= 0)[:, None]
        )
        match_counts = is_neighbor.sum(axis=-1) * (left >= 0)
        matched = match_counts > 0
        first_match = np.take_along_axis(right, is_neighbor.argmax(axis=-1), axis=-1)
        n_neighbors[left[matched]] += match_counts[matched]
        best[left[matched]] = np.minimum(best[left[matched]], first_match[matched])
    matched = np.flatnonzero(n_neighbors)
    columns = (
        texts.take(matched),
        n_neighbors[matched],
        rarity.take(best[matched]),
        texts.take(best[matched]),
    )
    return pa.record_batch(list(columns), ["word", "n_near", "rarity", "form"])


def _resolve_roots(forms: DataFrame, scratch_dir: str) -> DataFrame:
    """Find the ``root`` of each ``word`` with a form. Pointer jumping doubles the depth each pass."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    for step in count():
        joined = roots.join(roots.toDF("root", "further"), "root", "left")
        ancestors = store(joined, f"{scratch_dir}/roots-{step}")
        roots = ancestors.selectExpr("word", "coalesce(further, root) AS root")
        if ancestors.filter("further IS NOT NULL").isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: float = 5,
    max_lane_words: int = 256,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    ``n`` is the word's count, and ``n_near`` is the number of such words at edit distance 1. ``form``
    is the most frequent of these neighbors, with ties broken by code point order, provided its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last
    word in the chain of forms, or the word itself if it has no form.

    Words of any length are compared exactly. Null words and other columns are ignored, and empty
    input gives empty output. ``max_lane_words`` controls the block size and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle.")
    spark = occurrences.sparkSession
    ship_package_to_workers(spark)
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate keeps the length check from being pushed below the aggregation,
    # where it would be evaluated for every occurrence.
    is_eligible = when(col("n") >= min_count, F.length("word")) >= min_length
    with scratch_folder(spark, "spelling") as scratch_dir:
        vocabulary = store(word_counts.filter(is_eligible), f"{scratch_dir}/vocabulary")
        blocks = _build_candidate_blocks(vocabulary, max_lane_words, scratch_dir)
        partial_stats = blocks.mapInArrow(
            lambda batches: map(_count_neighbors, batches), _NEIGHBOR_STATS_SCHEMA
        )
        neighbor_stats = partial_stats.groupBy("word").agg(
            F.sum("n_near").alias("n_near"),
            F.min(struct("rarity", "form")).alias("best"),
        )
        dominant_neighbor = when(
            -col("best.rarity") >= dominance * col("n"), col("best")
        )
        forms = store(
            vocabulary.join(neighbor_stats, "word", "left").select(
                "word",
                dominant_neighbor["form"].alias("form"),
                "n",
                coalesce("n_near", lit(0)).alias("n_near"),
                (-dominant_neighbor["rarity"]).alias("form_n"),
            )
        )
        roots = store(_resolve_roots(forms, scratch_dir))
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
