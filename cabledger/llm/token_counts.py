"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from cabledger.llm.batches import sanitize_text, with_text_columns
from cabledger.llm.vocabulary import PieceCache, Vocabulary
from cabledger.llm.words import segment_sum


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    Symbols are kept in a linked list and candidate pairs in a heap, so this runs in O(n log n).
    Heap entries invalidated by an earlier merge are skipped when popped.
    """
    num_symbols = len(symbols)
    prev_idx = list(range(-1, num_symbols))
    next_idx = list(range(1, num_symbols + 1))
    pair_ranks = enumerate(map(ranks.get, zip(symbols, symbols[1:])))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    symbols = [*symbols, None]
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        num_merges += 1
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
        if (rank := ranks.get((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
    return num_merges


class TokenCounter:
    """Counts tokens per text as the number of initial symbols minus the number of merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = vocabulary.split
        self._word_end = vocabulary.word_end
        self._ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self._memo = PieceCache(self._count_pieces)

    def _count_word(self, word: str | int) -> int:
        if isinstance(word, int):
            return 1
        return len(word) - count_merges(
            [*word[:-1], word[-1] + self._word_end], self._ranks
        )

    def _count_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        return (
            pack("i", sum(map(self._count_word, self._split(piece))))
            for piece in pieces
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return segment_sum(*self._memo(texts))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) columns.

    Counts match the tokenizers library without BOS/EOS tokens, truncation or padding. A special
    token that appears literally in a text counts as one token. Null and empty texts have zero
    tokens, and long texts are counted in full. Duplicate rows are counted independently, and empty
    input gives empty output. Other columns pass through unchanged, including nulls, unless they
    share a name with an added column. Only the vocabulary is broadcast, and there is no shuffle.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(Vocabulary(tokenizer_path))
    )
    with_bytes_df = docs.withColumn(
        "n_bytes", octet_length(sanitize_text()).cast("long")
    )
    counts_df = with_text_columns(
        with_bytes_df, "n_tokens long", lambda texts: [counter_bc.value(texts)]
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
