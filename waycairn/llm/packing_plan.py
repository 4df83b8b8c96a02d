"""Compute sequence packing patterns and their repeat counts from a histogram of chunk lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The problem has
one equation per length, so it scales with the context window rather than the corpus.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SWEEPS, _STEPS_PER_SWEEP = 24, 40
# Minimum step, in repeats, for a combination to enter the active set.
_MIN_STEP = 0.01


class PackingPattern(NamedTuple):
    """A sequence layout with ``copies[length]`` chunks of each length, used for ``repeats`` sequences."""

    copies: dict[int, int]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[length]`` chunks of each length.

    The histogram's last index is the window size. Least-squares repeat counts are rounded and capped
    by the available chunks. Any remaining chunks are packed greedily.
    """
    combinations, repeats = solve_repeats(histogram)
    remaining = histogram.tolist()
    patterns = []
    for index in np.argsort(-repeats, kind="stable"):
        copies = Counter(length for length in combinations[index].tolist() if length)
        patterns.append(_take(remaining, copies, round(repeats[index])))
    return [pattern for pattern in patterns if pattern.repeats] + list(
        _greedy_patterns(remaining)
    )


def solve_repeats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return combinations of up to three lengths that fill the window, and their non-negative repeat counts.

    Each combination is a row of three lengths, padded with 0. The counts minimize the squared error against
    the histogram, measured in tokens because short chunks are easy to place later. Few of the millions of
    combinations are used, so each sweep scans them all and adds the promising ones to an active set.
    Projected gradient descent then updates only that set.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2
    active_set: Counter[tuple[int, int, int]] = Counter()
    combinations = np.empty((0, 3), int)
    repeats = np.empty(0)
    for _ in range(_SWEEPS):
        residual = histogram - _count_pieces_used(combinations, repeats, len(histogram))
        steps = dict(_improving_steps(histogram, residual, weights))
        if not steps:
            break
        active_set.update(steps)
        combinations = np.array(list(active_set))
        repeats = _projected_gradient_descent(
            combinations, np.array(list(active_set.values())), histogram, weights
        )
        active_set = +Counter(dict(zip(active_set, repeats.tolist())))
    return combinations[repeats > 0], repeats[repeats > 0]


def _count_pieces_used(
    combinations: np.ndarray, repeats: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(combinations.ravel(), np.repeat(repeats, 3), n_bins)


def _improving_steps(
    histogram: np.ndarray, residual: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[tuple[int, int, int], float]]:
    """For each choice of longest chunk, yield the steepest-descent combination and its optimal step size."""
    window = len(histogram) - 1
    gain = np.where(histogram > 0, weights * residual, -np.inf)
    gain[0] = 0
    for longest in np.flatnonzero(histogram)[::-1].tolist():
        capacity = window - longest
        candidates = np.arange((capacity + 1) // 2, min(longest, capacity) + 1)
        if not len(candidates):
            break
        second = int(
            candidates[np.argmax(gain[candidates] + gain[capacity - candidates])]
        )
        combination = (longest, second, capacity - second)
        curvature = sum(
            weights[length] * combination.count(length) for length in combination
        )
        step = sum(gain[length] for length in combination) / curvature
        if step >= _MIN_STEP:
            yield combination, step
            for length in combination:
                gain[length] -= weights[length] * step


def _projected_gradient_descent(
    combinations: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run projected gradient descent with Nesterov momentum, scaling down steps for shared lengths to converge."""
    usage_counts = _count_pieces_used(
        combinations, np.ones(len(repeats)), len(histogram)
    )
    step = 1 / (weights * usage_counts)[combinations].sum(axis=1)
    lookahead = repeats
    for iteration in range(_STEPS_PER_SWEEP):
        residual = histogram - _count_pieces_used(
            combinations, lookahead, len(histogram)
        )
        updated = np.maximum(
            lookahead + step * (weights * residual)[combinations].sum(axis=1), 0
        )
        lookahead = updated + (updated - repeats) * iteration / (iteration + 3)
        repeats = updated
    return repeats


def _take(
    remaining: list[int], copies: dict[int, int], max_repeats: int
) -> PackingPattern:
    """Allocate up to ``max_repeats`` repeats of a pattern, deducting its chunks from ``remaining`` in place."""
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in copies.items())
    )
    for length, count in copies.items():
        remaining[length] -= repeats * count
    return PackingPattern(dict(copies), repeats)


def _greedy_patterns(remaining: list[int]) -> Iterator[PackingPattern]:
    """Greedily pack all remaining chunks, longest first, repeating each pattern as often as possible."""
    lengths = [length for length, count in enumerate(remaining) if count and length]
    while lengths:
        copies = {}
        capacity = len(remaining) - 1
        end = len(lengths)
        while end := bisect.bisect_right(lengths, capacity, hi=end):
            end -= 1
            length = lengths[end]
            copies[length] = min(remaining[length], capacity // length)
            capacity -= length * copies[length]
        yield _take(remaining, copies, remaining[lengths[-1]])
        for length in copies:
            if not remaining[length]:
                del lengths[bisect.bisect_left(lengths, length)]
