"""Vectorized XXH64 hashing of integer arrays."""

from __future__ import annotations

import numpy as np

# The five primes of the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def hash_numbers(values: np.ndarray, seed: int) -> np.ndarray:
    """Return the XXH64 hash of each unsigned 64-bit value.

    When `seed` is Spark's `xxhash64(a)`, the result is bit-identical to `xxhash64(a, value)`.
    """
    state = np.uint64((seed + int(_PRIME_5) + 8) % 2**64)
    mixed = (
        _rotate_left(state ^ (_rotate_left(values * _PRIME_2, 31) * _PRIME_1), 27)
        * _PRIME_1
        + _PRIME_4
    )
    mixed = (mixed ^ (mixed >> 33)) * _PRIME_2
    mixed = (mixed ^ (mixed >> 29)) * _PRIME_3
    return mixed ^ (mixed >> 32)
