"""Helpers for hashing the words and n-grams of a text inside a task.

Words are delimited by ASCII whitespace, as in ``bytes.split``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_CACHE_ENTRY_BYTES = 150


def generate_odd_multipliers(count: int, seed: str) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across processes."""
    return hash_words(
        [f"{seed} {index}".encode() for index in range(count)]
    ) | np.uint64(1)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``len(multipliers)`` words, or an empty array if the text is shorter."""
    return (
        np.correlate(hashes, multipliers)
        if 0 < len(multipliers) <= len(hashes)
        else hashes[:0]
    )


def drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    """Keep the first value of each run of equal values."""
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``numpy.unique`` on short integer arrays."""
    return drop_consecutive_duplicates(np.sort(values))


class WordCache(dict):
    """Memoizes an expensive per-word encoding function, clearing the cache once it exceeds ``max_bytes``."""

    def __init__(self, encode: Callable[[bytes], bytes], max_bytes: int):
        super().__init__()
        self._encode = encode
        self._max_bytes = max_bytes
        self._size = 0

    def __missing__(self, word: bytes) -> bytes:
        if self._size > self._max_bytes:
            self.clear()
            self._size = 0
        self[word] = encoded = self._encode(word)
        self._size += len(word) + len(encoded) + _CACHE_ENTRY_BYTES
        return encoded
