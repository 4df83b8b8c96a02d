"""SetSketch: a small mergeable summary of a set (Ertl, "SetSketch", VLDB 2021).

Each element is hashed to one exponentially distributed value per register. A register stores the
logarithm of its minimum value, quantized to an integer, so the representable minima are exponentially
spaced. With a base near 1, the register collision probability of two sets approximates their Jaccard
similarity.
"""

from __future__ import annotations

import math

import numpy as np

from waycairn.llm.words import generate_odd_multipliers

REGISTER_DTYPE = np.dtype("<u2")
# With these parameters, 16-bit registers cover every cardinality from 1 up with negligible clipping.
_BASE, _RATE = 1.001, 20.0
_ELEMENT_BATCH_SIZE = 512
# Grid steps for the similarity estimate. This is finer than a few hundred registers can resolve.
_ESTIMATE_STEPS = 64


class SetSketch:
    """Builds and compares sketches with a given number of registers."""

    def __init__(self, n_registers: int):
        self._multipliers = generate_odd_multipliers(n_registers, "register").astype(
            np.uint32
        )
        self._offsets = (
            generate_odd_multipliers(n_registers, "offset") >> np.uint64(32)
        ).astype(np.uint32)

    def registers_of(self, elements: np.ndarray) -> np.ndarray:
        """Build the sketch of a set of 64-bit hashes. All registers are zero for the empty set."""
        merged = np.zeros(len(self._multipliers), REGISTER_DTYPE)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            keys = (
                elements[start : start + _ELEMENT_BATCH_SIZE] >> np.uint64(32)
            ).astype(np.uint32)
            hashes = keys[:, None] * self._multipliers
            hashes += self._offsets
            minima = -np.log1p((hashes.min(axis=0) + 0.5) / -(2**32)) / _RATE
            batch_sketch = np.clip(
                1 - np.log(minima) / math.log(_BASE), 0, np.iinfo(REGISTER_DTYPE).max
            ).astype(REGISTER_DTYPE)
            merged = merge(merged, batch_sketch)
        return merged


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum likelihood estimate of the Jaccard similarity between one set and each of several others.

    The likelihood uses the set cardinalities and the counts of greater, smaller and equal registers,
    which is more accurate than using only the fraction of equal registers.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(registers > other_registers, axis=1)
        self._less = np.count_nonzero(registers < other_registers, axis=1)
        self._equal = len(registers) - self._greater - self._less
        self._share = size / (size + other_sizes)
        self._ceiling = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)

        grid = np.arange(_ESTIMATE_STEPS + 1) / _ESTIMATE_STEPS
        log_likelihoods = self._log_likelihood(grid[:, None] * self._ceiling)
        self._peak = log_likelihoods.max(axis=0)
        self.similarity = grid[log_likelihoods.argmax(axis=0)] * self._ceiling

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return a mask of pairs that may reach ``threshold``. ``false_negative_rate`` is an approximate upper bound."""
        log_ratio = (
            self._log_likelihood(np.minimum(threshold, self._ceiling)) - self._peak
        )
        return (self._ceiling >= threshold) & (
            (self.similarity >= threshold)
            | (log_ratio >= math.log(false_negative_rate))
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        p_greater = _prob_register_greater(self._share - (1 - self._share) * similarity)
        p_less = _prob_register_greater(1 - self._share - self._share * similarity)
        outcomes = (
            (self._greater, p_greater),
            (self._less, p_less),
            (self._equal, 1 - p_greater - p_less),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union exclusive to it."""
    return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(_BASE)
