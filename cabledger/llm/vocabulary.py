"""Load BPE vocabularies in the tokenizers JSON format, and split text into cacheable pieces.

Tokens never span word boundaries, so a text can be split at those boundaries and each piece
tokenized independently. Most pieces repeat, so each worker caches its results.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cabledger.llm.words import (
    to_binary_array,
    flatten,
    hash_spans,
    is_whitespace,
    sizes_to_offsets,
)

_UNSUPPORTED_SETTINGS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")
_PROBE_TEXT = "It's  two Words,\n\nthen 3.5 more!? \t Zoë:  end. "


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pieces and each text's offset into it, ending with the total count.

    A piece starts at ASCII whitespace that follows a visible character, or at a period, comma or
    exclamation mark that follows an ASCII letter.
    """
    data, offsets = flatten(texts)
    previous, current = data[:-1], data[1:]
    after_letter = (previous | 32) - np.uint8(ord("a")) < 26
    is_punctuation = (
        (current == ord(".")) | (current == ord(",")) | (current == ord("!"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace(current) & (previous > 32)) | (
        after_letter & is_punctuation
    )
    # Don't split whitespace runs: non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def _ensure_capacity(
    buffer: np.ndarray, used_size: int, required_size: int
) -> np.ndarray:
    """Return the buffer, or a larger copy if needed. Unwritten capacity uses no physical memory."""
    if required_size <= len(buffer):
        return buffer
    resized = np.empty(8 * required_size, buffer.dtype)
    resized[:used_size] = buffer[:used_size]
    return resized


class _BlobBuffer:
    """An append-only buffer of variable-length binary values."""

    def __init__(self) -> None:
        self._data = np.zeros(1, np.uint8)
        self._offsets = np.zeros(1, np.int64)
        self.count = 0

    @property
    def size(self) -> int:
        return int(self._offsets[self.count])

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten(values)
        start_byte, start_idx = self.size, self.count
        self._data = _ensure_capacity(self._data, start_byte, start_byte + len(data))
        self._offsets = _ensure_capacity(
            self._offsets, start_idx, start_idx + len(offsets)
        )
        self._data[start_byte : start_byte + len(data)] = data
        self._offsets[start_idx : start_idx + len(offsets)] = start_byte + offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, self._offsets[: self.count + 1]).take(
            indices
        )


class PieceCache:
    """Caches the result of ``compute`` for each piece as packed 32-bit integers.

    The cache is direct-mapped: a piece's hash selects a slot, which points to the last piece stored
    there. Pieces are compared in full, so a hash collision only costs a recomputation. The cache is
    cleared once it exceeds ``MAX_BYTES``.
    """

    MAX_BYTES = 60 << 20
    _SLOT_BITS = 23

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]]):
        self._compute = compute
        self._slots: np.ndarray | None = None

    def _forget(self) -> None:
        self._slots = np.zeros(1 << self._SLOT_BITS, np.int32)
        self._pieces, self._results = _BlobBuffer(), _BlobBuffer()
        for buffer in (self._pieces, self._results):
            buffer.extend(pa.array([b""]))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all pieces, and each text's offset into them."""
        if (
            self._slots is None
            or self._pieces.size + self._results.size > self.MAX_BYTES
        ):
            self._forget()
        pieces, text_offsets = split_into_pieces(texts)
        data, boundaries = flatten(pieces)
        hashes = hash_spans(data, boundaries[:-1], boundaries[1:])
        slots = (hashes >> np.uint64(64 - self._SLOT_BITS)).view(np.int64)
        entry_ids = self._slots.take(slots)
        is_miss = pc.not_equal(
            self._pieces.take(entry_ids), to_binary_array(data, boundaries)
        )
        miss_idx = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        misses = pieces.take(miss_idx).dictionary_encode()
        results = self._compute(
            misses.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        entry_ids[miss_idx] = self._pieces.count + misses.indices.to_numpy()
        self._results.extend(pa.array(results, pa.large_binary()))
        self._pieces.extend(misses.dictionary)
        self._slots[slots[miss_idx]] = entry_ids[miss_idx]
        packed, byte_offsets = flatten(self._results.take(entry_ids))
        return packed.view(np.int32), byte_offsets[text_offsets] // 4


def to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), sizes_to_offsets(np.diff(offsets) + 1)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Raises ``ValueError`` if encoding piece by piece differs from encoding the whole text, for
    example when the tokenizer adds a prefix space.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe = (
        _PROBE_TEXT + " x".join(token.content for token in added_tokens) + _PROBE_TEXT
    )
    full_text_ids, *piece_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *split_into_pieces(pa.array([probe]))[0].to_pylist()]
    )
    if full_text_ids != sum(piece_ids, []):
        raise ValueError(f"The tokens of {path} reach across the ends of words.")
    return tokenizer


class WordSplitter:
    """Normalizes and pre-tokenizes a text into the words that BPE merges operate on."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def __call__(self, text: str) -> Iterator[str | int]:
        """Yield each word (one character per byte), or the id of a literal special token."""
        for i, segment in enumerate(self._added.split(text)):
            if i % 2:
                yield self._added_ids[segment]
            elif segment:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    yield word


class Vocabulary:
    """The tokens and merges of a byte-level BPE model. Unsupported models raise ``ValueError``."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        if (
            model["type"] != "BPE"
            or any(model.get(name) for name in _UNSUPPORTED_SETTINGS)
            or any(
                token[flag]
                for token in config["added_tokens"]
                for flag in _UNSUPPORTED_FLAGS
            )
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or not set(ByteLevel.alphabet()) <= model["vocab"].keys()
        ):
            raise ValueError(f"{path} is no plain byte-level byte-pair model.")
        self.split = WordSplitter(tokenizer)
        self.ids: dict[str, int] = tokenizer.get_vocab()
        self.added: set[str] = {token["content"] for token in config["added_tokens"]}
        self.merges: list[tuple[str, str]] = [tuple(pair) for pair in model["merges"]]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.decoder: str | None = config["decoder"] and config["decoder"]["type"]
