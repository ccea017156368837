"""Vectorized XXH64 for many short spans of one buffer, following the public specification."""

from __future__ import annotations

import numpy as np
import xxhash

# The five XXH64 prime constants.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
# XXH64 processes inputs of at least this length in stripes, where a library call is worth its cost.
_STRIPE_BYTES = 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> 64 - bits)


def _hash_fixed_length(
    uint64_view: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + int(_PRIME_5) + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        lane = _rotate_left(uint64_view[starts + offset] * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state ^ lane, 27) * _PRIME_1 + _PRIME_4
    tail = uint64_view[starts + (length - length % 8)]
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ (tail & 0xFFFFFFFF) * _PRIME_1, 23) * _PRIME_2
            + _PRIME_3
        )
        tail >>= 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * _PRIME_5, 11) * _PRIME_1
        tail >>= 8
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of each ``data[start:end]``, batching short spans by length."""
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    split_points = np.cumsum(np.bincount(lengths, minlength=_STRIPE_BYTES + 1))[:-1]
    *short_groups, long_indices = np.split(
        np.argsort(lengths, kind="stable"), split_points
    )
    hashes = np.empty(len(starts), np.uint64)
    for length, indices in enumerate(short_groups):
        hashes[indices] = _hash_fixed_length(uint64_view, starts[indices], length, seed)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    digests = (xxhash.xxh64_intdigest(padded[start:end], seed) for start, end in spans)
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes
