"""Vectorized tokenization and n-gram hashing of text batches, using NumPy over UTF-8 bytes."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32
_NOT_ALPHANUMERIC = np.array(
    [code < 128 and not chr(code).isalnum() for code in range(256)]
)
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPT_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of ``flatten``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def pair_up(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix(left * _HASH_MULTIPLIER + right)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, reading short spans in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = pair_up(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = pair_up(hashes[pending], chunks)
        pending = pending[remaining > 8]
    view = memoryview(padded)
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans), np.uint64
    )
    return hashes


def hash_windows(
    hashes: np.ndarray, length: int, current_length: int = 1
) -> np.ndarray:
    """Extend n-gram hashes from ``current_length`` to ``length`` words by combining them in pairs.

    Returns one hash per word. Hashes of windows that run past the end of their text are invalid.
    """
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = pair_up(hashes, np.roll(hashes, -step))
        current_length += step
    return hashes


def window_coverage_mask(start_mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of ``length`` starting at ``start_mask``."""
    window_counts = np.cumsum(start_mask, dtype=np.int32)
    window_counts[length:] -= window_counts[:-length].copy()
    return window_counts > 0


def duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of all keys that occur more than once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ties = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Word i is ``data[starts[i]:ends[i]]``.

    Text t is ``data[offsets[t]:offsets[t + 1]]``, including an appended newline. Its word indices
    run from ``first[t]`` (inclusive) to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def _flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
    return flatten(pc.binary_join_element_wise(texts, empty, newline))


def _split_on_delimiters(
    data: np.ndarray, offsets: np.ndarray, is_delimiter: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(is_delimiter, prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace without normalization. Null texts yield no words."""
    data, offsets = _flatten_with_newlines(texts)
    return _split_on_delimiters(data, offsets, is_whitespace(data))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase words for case- and punctuation-insensitive matching."""
    data, offsets = _flatten_with_newlines(pc.utf8_lower(texts))
    is_delimiter = _NOT_ALPHANUMERIC.take(data)
    # In UTF-8, Latin-1 symbols start with C2, and general and CJK punctuation with E2/E3 80.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data | 1 == 0xE3)
    punctuation = punctuation[data[punctuation + 1] == 0x80]
    is_delimiter[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = True
    return _split_on_delimiters(data, offsets, is_delimiter)


@cache
def _code_point_mask(pattern: str, end: int) -> np.ndarray:
    """Return a mask of the code points below ``end`` that match ``pattern``."""
    characters = pa.array(
        chr(code).encode(errors="replace").decode() for code in range(end)
    )
    return pc.match_substring_regex(characters, pattern).to_numpy(zero_copy_only=False)


def split_by_script(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters, marks and digits.

    Han, Hiragana, Katakana and Thai are written without spaces, so each character is a word.
    """
    data, offsets = _flatten_with_newlines(pc.utf8_lower(texts))
    is_delimiter = _NOT_ALPHANUMERIC.take(data)
    char_starts = np.flatnonzero(data >= 0xC0)
    char_sizes = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    end = min(1 << int(code_points.max(initial=1)).bit_length(), sys.maxunicode + 1)
    is_unspaced = _code_point_mask(_UNSPACED_SCRIPT_CHARACTER, end)[code_points]
    is_non_word = ~(is_unspaced | _code_point_mask(_WORD_CHARACTER, end)[code_points])
    for byte_offset in range(4):
        is_delimiter[
            char_starts[is_non_word & (char_sizes > byte_offset)] + byte_offset
        ] = True
    is_boundary = np.diff(is_delimiter, prepend=True)
    is_boundary[char_starts[is_unspaced]] = is_boundary[
        (char_starts + char_sizes)[is_unspaced]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    # Every text ends with a delimiter, so each word ends at the next boundary after its start.
    start_indices = np.flatnonzero(~is_delimiter[boundaries])
    starts = boundaries[start_indices]
    return TokenizedTexts(
        data,
        offsets,
        starts,
        boundaries[start_indices + 1],
        np.searchsorted(starts, offsets),
    )


class KeyIndex:
    """Lookup index over ascending ``keys``, optimized for large hash arrays with few matches."""

    _SIEVE_BITS = 22

    def __init__(self, keys: np.ndarray):
        self.keys = keys

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & hashes.dtype.type((1 << self._SIEVE_BITS) - 1)).astype(np.intp)

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << self._SIEVE_BITS, bool)
        prefilter[self._slots(self.keys)] = True
        return prefilter

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and their corresponding indices in ``keys``."""
        candidates = np.flatnonzero(self._sieve.take(self._slots(hashes)))
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
