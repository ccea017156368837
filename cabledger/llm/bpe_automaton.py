"""Byte-pair encoding (BPE) using a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE merges can produce (Berglund, Martens and
van der Merwe, "Constructing a BPE tokenization DFA", 2024). Construction starts from a single
state with a self-loop for every byte. Each merge (u, v), in order, adds uv transitions with the
same target as v and redirects the u transitions to a copy of their target with no v transition.
A word's tokens are the labels of the unique path that matches it, so no merges are applied at
encoding time.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from cabledger.llm.batches import ship_package_to_workers, with_text_columns
from cabledger.llm.vocabulary import PieceCache, Vocabulary, to_list_array
from cabledger.llm.words import to_binary_array, flatten

# End-of-word sentinel used inside the automaton. No byte maps to this character.
_WORD_END = chr(0xFFFF)
# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _assign_token_columns(
    symbols: Sequence[str], merges: Sequence[tuple[str, str]]
) -> tuple[dict[str, int], list[int]]:
    """Return each token's transition table column and the number of columns each merge removes.

    A state with no transition on v also has none on tokens later built by appending to v. Those
    tokens are assigned the columns directly after v, so each merge removes one contiguous range.
    """
    subtree_sizes = dict.fromkeys(
        [*symbols, *(left + right for left, right in merges)], 1
    )
    column_offsets, widths = {}, []
    for left, right in reversed(merges):
        column_offsets[left + right] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[left + right]
        widths.append(subtree_sizes[right])
    columns = dict(
        zip(symbols, np.cumsum([0, *(subtree_sizes[s] for s in symbols)]).tolist())
    )
    for left, right in merges:
        if left not in columns or right not in columns or left + right in columns:
            raise ValueError(
                f"The merge {left!r} {right!r} makes no new token of known ones."
            )
        columns[left + right] = columns[left] + column_offsets[left + right]
    return columns, widths[::-1]


def _remove_transitions(row: array, low: int, high: int) -> array:
    """Return a copy of a state's row without the transitions in columns ``[low, high)``.

    A row is a sorted array of the alternating start and end boundaries of removed column ranges.
    """
    low_index = bisect_left(row, low)
    high_index = bisect_right(row, high)
    boundaries = [low] * (1 - low_index % 2) + [high] * (1 - high_index % 2)
    return row[:low_index] + array("i", boundaries) + row[high_index:]


class TokenAutomaton:
    """Tokenization DFA with a prefix index for finding the transitions that match the input."""

    def __init__(
        self, symbols: Sequence[str], merges: Sequence[tuple[str, str]], ids: dict
    ):
        columns, widths = _assign_token_columns(symbols, merges)
        self._start = array("i")
        # All transitions with the same label share a target state, represented by its row.
        targets = dict.fromkeys(symbols, self._start)
        for (left, right), width in zip(merges, widths):
            left_target = targets.get(left)
            if (
                left_target is None
                or right not in targets
                or bisect_right(left_target, columns[right]) % 2
            ):
                continue
            targets[left + right] = targets[right]
            targets[left] = _remove_transitions(
                left_target, columns[right], columns[right] + width
            )

        # Map each label prefix to a linked list of the transitions matching its start, longest first.
        self._arcs: dict[str, tuple | None] = {}
        for label in sorted(targets):
            candidates = None
            for length in range(1, len(label)):
                candidates = self._arcs.setdefault(label[:length], candidates)
            self._arcs[label] = (
                len(label),
                columns[label],
                targets[label],
                ids[label],
                candidates,
            )

    def _longest_fit(self, word: str, pos: int) -> tuple | None:
        transitions, candidates = self._arcs, None
        for end in range(pos + 1, len(word) + 1):
            if (prefix_match := transitions.get(word[pos:end], False)) is False:
                break
            candidates = prefix_match
        return candidates

    def walk(self, word: str) -> list[int]:
        """Return the token IDs along the path that matches ``word``.

        At most one path reaches each position in the word, so the backtracking search never visits
        a position twice and runs in linear time.
        """
        stack, state, pos = [], self._start, 0
        transition = self._longest_fit(word, 0)
        while True:
            if transition is None:
                state, pos, _, transition = stack.pop()
                continue
            length, column, target, token_id, transition = transition
            if bisect_right(state, column) % 2 == 0:
                stack.append((state, pos, token_id, transition))
                state, pos = target, pos + length
                if pos == len(word):
                    return [frame[2] for frame in stack]
                transition = self._longest_fit(word, pos)


class AutomatonEncoder:
    """Pre-tokenizes texts into words and encodes each word with the vocabulary's automaton."""

    def __init__(self, vocabulary: Vocabulary):
        suffix = vocabulary.word_end

        def mark_word_end(token: str) -> str:
            return (
                token.removesuffix(suffix) + _WORD_END
                if suffix and token.endswith(suffix)
                else token
            )

        ids = {
            mark_word_end(token): token_id for token, token_id in vocabulary.ids.items()
        }
        symbols = [token for token in ids if len(token.removesuffix(_WORD_END)) == 1]
        merges = [
            (mark_word_end(left), mark_word_end(right))
            for left, right in vocabulary.merges
        ]
        self._automaton = TokenAutomaton(symbols, merges, ids)
        self._split = vocabulary.split
        self._word_end = _WORD_END if suffix else ""
        self._memo = PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: Iterable[str]) -> Iterator[bytes]:
        encode_word = self._automaton.walk
        word_end = self._word_end
        for piece in pieces:
            ids = array("i")
            for word in self._split(piece):
                ids.extend(
                    [word] if isinstance(word, int) else encode_word(word + word_end)
                )
            yield ids.tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return to_list_array(*self._memo(texts))


class LabelDecoder:
    """Decodes token IDs to text: byte-level, or space-joined if the vocabulary has no decoder."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {vocabulary.decoder} isn't supported.")
        self._spaced = vocabulary.decoder is None
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        codepoint_to_byte = {
            0x100 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        labels = [b""] * (max(vocabulary.ids.values()) + 2)
        for token, token_id in vocabulary.ids.items():
            if self._spaced:
                labels[token_id] = f"{token} ".encode()
            elif token in vocabulary.added:
                labels[token_id] = token.encode()
            else:
                labels[token_id] = token.translate(codepoint_to_byte).encode("latin-1")
        self._labels = pa.array(labels, pa.large_binary())

    def __call__(self, ids: pa.Array) -> pa.Array:
        empty_id = len(self._labels) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy().astype(np.uint32)
        data, offsets = flatten(self._labels.take(np.minimum(flat_ids, empty_id)))
        row_offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
        text_bytes = to_binary_array(data, offsets[row_offsets])
        if self._spaced:
            return pc.binary_slice(text_bytes, 0, -1).cast(pa.string())
        texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        return pa.array(texts, pa.string())


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Tokenize each text, adding ``ids``, ``n_tokens`` and, optionally, the ``decoded`` text.

    The IDs match those of the tokenizers library without BOS/EOS tokens, truncation or padding.
    A special token that appears literally in the text is encoded as its ID. Null and empty texts
    produce no IDs and decode to an empty string; long texts are encoded in full.

    Rows are encoded independently, duplicates included, and empty input gives empty output. Other
    columns pass through unchanged, nulls included, unless they share a name with an output column.
    The automaton is broadcast, and its size depends only on the vocabulary.
    """
    vocabulary = Vocabulary(tokenizer_path)
    broadcast_codecs = docs.sparkSession.sparkContext.broadcast(
        (AutomatonEncoder(vocabulary), LabelDecoder(vocabulary) if decoded else None)
    )

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = broadcast_codecs.value
        ids = encoder(texts)
        return [ids, decoder(ids)] if decoder else [ids]

    schema = "ids array<int>, decoded string" if decoded else "ids array<int>"
    encoded_df = with_text_columns(docs, schema, encode_chunk)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null and unknown IDs are skipped, and a null array decodes to an empty string.
    """
    ship_package_to_workers(df.sparkSession)
    broadcast_decoder = df.sparkSession.sparkContext.broadcast(
        LabelDecoder(Vocabulary(tokenizer_path))
    )

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_decoder.value(ids)

    return df.withColumn("decoded", decode_ids("ids"))
