"""Remove passages that occur more than once in a corpus, doubling the window length at each level.

A window can only be a duplicate if all of its sub-windows are. The first level therefore checks all
short windows for duplicates. Each later level checks only the windows of twice the length whose
sub-windows were all duplicates, until the target length is reached or no candidates remain.

The texts are shuffled once into blocks of a few megabytes, and every level reuses that shuffle
output. Each block sends the fingerprint of each distinct candidate to a bucket (see ``relay``) and
receives a flag saying whether another block also sent it. Even a passage found in a third of all
documents costs only one entry per block. Positions are never shuffled, because a block can recompute
which window each entry refers to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from cabledger.llm.batches import ROW_BYTES, ship_package_to_workers, sanitize_text
from cabledger.llm.relay import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    BucketRouter,
    unpack_responses,
)
from cabledger.llm.words import (
    TokenizedTexts,
    to_binary_array,
    window_coverage_mask,
    hash_windows,
    mix,
    sizes_to_offsets,
    split_words,
    segment_sum,
)
from cabledger.sources.tables import create_local_df

_OUTPUT_COLUMN_TYPES = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start: long, end: long>>",
}
_BLOCKS_PER_TASK = 64


def window_lengths(first: int, last: int) -> list[int]:
    """Return lengths doubling from ``first`` to ``last``. The last step may join overlapping windows."""
    return [last] if first >= last else [first, *window_lengths(2 * first, last)]


@dataclass(frozen=True)
class _LevelConfig:
    lengths: Sequence[int]
    routing: BucketRouter

    def entry_bytes(self, length: int) -> int:
        """Return the entry size. Early levels use fewer bytes, as false positives are rechecked later."""
        return 8 if length == self.lengths[-1] else 4


class _BlockState:
    """Tracks which windows in a block are still duplicate candidates, given the responses so far."""

    def __init__(self, levels: _LevelConfig, rows: pa.Table, answers: pa.Table):
        self._levels = levels
        self.words = split_words(rows["text"].combine_chunks())
        self.candidates = self.words.room >= levels.lengths[-1]
        self._answers = answers
        self._hashes, self._length = self.words.hashes, 1

    def _parts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the candidates' ``length``-word sub-windows."""
        self._hashes, self._length = (
            hash_windows(self._hashes, length, self._length),
            length,
        )
        positions = np.flatnonzero(
            window_coverage_mask(self.candidates, self._levels.lengths[-1] - length + 1)
        )
        return positions, self._hashes[positions]

    def narrow(self, length: int) -> None:
        """Prune candidates containing a ``length``-word sub-window that occurs only once."""
        positions, hashes = self._parts(length)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_duplicate = unpack_responses(
            self._answers.filter(pc.field("length") == length)
        ) | (counts > 1)
        is_unique = np.zeros(len(self.candidates), bool)
        is_unique[positions] = ~is_duplicate[inverse]
        self.candidates &= ~window_coverage_mask(
            is_unique[::-1], self._levels.lengths[-1] - length + 1
        )[::-1]

    def questions(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket id and entry of each distinct sub-window, sorted by hash."""
        positions, hashes = self._parts(length)
        if length == self._levels.lengths[-1]:
            distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
            entries = np.empty_like(distinct_hashes)
            # Use a second, independent hash so that the bucket id and the entry share no bits.
            entries[inverse] = hash_windows(mix(self.words.hashes), length)[positions]
        else:
            distinct_hashes = np.sort(hashes)
            distinct_hashes = distinct_hashes[
                np.append(True, distinct_hashes[1:] != distinct_hashes[:-1])
            ]
            entries = distinct_hashes.astype(np.uint32)
        high_bits = (distinct_hashes >> np.uint64(32)).astype(np.int64)
        return high_bits * self._levels.routing.buckets >> 32, entries


def _rebuild_block_state(
    levels: _LevelConfig,
    completed_lengths: Sequence[int],
    rows: pa.Table,
    answers: pa.Table,
) -> _BlockState:
    block = _BlockState(levels, rows, answers)
    for length in completed_lengths:
        if not block.candidates.any():
            break
        block.narrow(length)
    return block


def _build_requests(
    levels: _LevelConfig, length: int, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _rebuild_block_state(
        levels, [n for n in levels.lengths if n < length], rows, answers
    )
    buckets_and_entries = (
        block.questions(length)
        if block.candidates.any()
        else np.zeros((2, 0), np.int64)
    )
    return levels.routing.pack(rows["block"][0].as_py(), *buckets_and_entries)


def _remove_words(words: TokenizedTexts, remove_mask: np.ndarray) -> list[pa.Array]:
    """Remove the masked words and the whitespace after them; return the texts, counts and spans."""
    is_last_word = words.room == 1
    first_words = np.flatnonzero(
        remove_mask & (np.roll(is_last_word, 1) | ~np.roll(remove_mask, 1))
    )
    last_words = np.flatnonzero(
        remove_mask & (is_last_word | ~np.roll(remove_mask, -1))
    )
    doc_indices = words.owner[first_words]
    line_breaks = words.offsets[1:] - 1
    end_offsets = np.where(
        is_last_word[last_words],
        line_breaks[doc_indices],
        np.roll(words.starts, -1)[last_words],
    )
    boundaries = np.stack([words.starts[first_words], end_offsets], axis=1).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[line_breaks] = False
    sizes = np.add.reduceat(keep_mask, words.offsets[:-1], dtype=np.int64)
    spans = pa.StructArray.from_arrays(
        [
            first_words - words.first[doc_indices],
            last_words + 1 - words.first[doc_indices],
        ],
        ["start", "end"],
    )
    return [
        to_binary_array(words.data[keep_mask], sizes_to_offsets(sizes)).cast(
            pa.string()
        ),
        pa.array(words.counts),
        pa.array(segment_sum(remove_mask, words.first)),
        pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.first).astype(np.int32), spans
        ),
    ]


def _deduplicate_block(
    levels: _LevelConfig, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _rebuild_block_state(levels, levels.lengths, rows, answers)
    columns = _remove_words(
        block.words, window_coverage_mask(block.candidates, levels.lengths[-1])
    )
    return pa.table([rows["others"], *columns], names=["others", *_OUTPUT_COLUMN_TYPES])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    first_length: int = 9,
    block_bytes: int = 3 << 20,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Remove from ``text`` every word covered by a duplicate window of ``window`` words.

    Words are split on ASCII whitespace and compared exactly. A window is a duplicate if the same
    words occur at any other position, in the same text or another. All occurrences are removed,
    including the first. Whitespace in the remaining text is preserved. Adds ``n_words`` (before
    removal), ``n_removed``, and the ``removed`` spans as zero-based word indices, ``end`` exclusive.

    Null texts become empty, texts with fewer than ``window`` words are unchanged, and long texts are
    searched in full. Ids may be null or non-unique: every row is a separate document, so identical
    rows are duplicates of each other. Empty input gives empty output. Other columns pass through
    unless they share a name with an added column. Windows are compared by hash, with a collision
    probability below 1e-12.

    Each block sends at most ``max_fan_out`` rows per level. With the defaults, routing takes one hop
    for up to 50 GB of text and two for up to 200 TB. The number of hops does not affect the result.
    """
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    total_bytes = (
        docs.agg(F.sum(octet_length(sanitize_text()).cast("long") + ROW_BYTES)).first()[
            0
        ]
        or 0
    )
    num_blocks = max(
        total_bytes // block_bytes + 1, 2 * spark.sparkContext.defaultParallelism
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_blocks // _BLOCKS_PER_TASK,
    )
    levels = _LevelConfig(
        window_lengths(first_length, window),
        BucketRouter.among(num_blocks, max_fan_out),
    )

    rows = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).alias("block"),
        struct("*").dropFields(*_OUTPUT_COLUMN_TYPES).alias("others"),
        sanitize_text().alias("text"),
    )
    by_block = rows.repartition(num_partitions, "block").groupBy("block")

    responses = create_local_df(spark, [], f"{RESPONSE_SCHEMA}, length int")
    for length in levels.lengths:
        build_requests = partial(_build_requests, levels, length)
        requests = by_block.cogroup(responses.groupBy("sender")).applyInArrow(
            build_requests, REQUEST_SCHEMA
        )
        level_responses = levels.routing.answer(requests, num_partitions)
        responses = responses.union(level_responses.withColumn("length", lit(length)))

    output_fields = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_COLUMN_TYPES.items())
    )
    deduplicated = by_block.cogroup(responses.groupBy("sender")).applyInArrow(
        partial(_deduplicate_block, levels),
        StructType([rows.schema["others"], *output_fields]),
    )
    return deduplicated.select("others.*", *_OUTPUT_COLUMN_TYPES)
