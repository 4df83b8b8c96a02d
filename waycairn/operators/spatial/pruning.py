"""Top-k candidate pruning within one tile of a skewed cell.

Nearby points have nearly the same top-k items, so the points are bisected recursively and each
half drops the candidates that cannot rank in the top k for any of its points. These filters are
conservative and never drop a true match; Spark applies the exact filters to the remaining pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from waycairn.functions.geo import EARTH_RADIUS_KM
from waycairn.operators.spatial.grid import AXES, POSITION_COLUMNS, TOLERANCE_KM

_PAIR_BATCH_SIZE = 16_384


class PruningRules(NamedTuple):
    """A layer's top-k selection criteria. ``item_key`` names the field that identifies an item."""

    item_key: str
    keep: int
    radius_km: float
    box_deg: float | None
    by_priority: bool


def get_pair_row_indices(
    probes: pa.Table, candidates: pa.Table, layer_rules: Sequence[PruningRules]
) -> np.ndarray:
    """Return a (2, n) array of row indexes pairing a tile's ``probes`` with its distinct ``candidates``."""
    if not len(probes) or not len(candidates):
        return np.empty((2, 0), np.int64)
    rules = layer_rules[probes["layer"][0].as_py()]
    sort_cols = ["priority", rules.item_key]
    positions = (
        candidates.select([*sort_cols, *POSITION_COLUMNS])
        .to_pandas()
        .sort_values(sort_cols)
    )
    # Items at identical coordinates rank in the same order for every point, so only the first k can qualify.
    positions = positions.groupby(["lat", "lon"], sort=False).head(rules.keep)
    points = np.column_stack([probes[f"at_{name}"] for name in POSITION_COLUMNS])
    item_ids = pd.factorize(positions[rules.item_key])[0]
    point_idx, candidate_idx = find_candidate_pairs(
        points, positions[list(POSITION_COLUMNS)].to_numpy(), item_ids, rules
    )
    return np.stack([point_idx, positions.index[candidate_idx]])


def find_candidate_pairs(
    points: np.ndarray,
    candidates: np.ndarray,
    item_ids: np.ndarray,
    rules: PruningRules,
) -> np.ndarray:
    """Return a (2, n) array of indexes into ``points`` and ``candidates`` covering every possible top-k pair.

    Both inputs have the columns ``POSITION_COLUMNS``. ``item_ids`` identifies each candidate's item and must
    be sorted ascending; a lower ID takes precedence when ranking by priority.
    """

    def search(
        point_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        batch = points[point_idx]
        if (
            len(point_idx) == 1
            or len(point_idx) * len(candidate_idx) <= _PAIR_BATCH_SIZE
        ):
            rows, cols = np.nonzero(
                _candidate_mask(
                    batch,
                    batch,
                    candidates[candidate_idx],
                    item_ids[candidate_idx],
                    rules,
                )
            )
            yield np.stack([point_idx[rows], candidate_idx[cols]])
            return
        low = batch.min(axis=0, keepdims=True)
        high = batch.max(axis=0, keepdims=True)
        candidate_idx = candidate_idx[
            _candidate_mask(
                low, high, candidates[candidate_idx], item_ids[candidate_idx], rules
            )[0]
        ]
        split_axis = (high - low)[0, : len(AXES)].argmax()
        for half in np.array_split(point_idx[batch[:, split_axis].argsort()], 2):
            yield from search(half, candidate_idx)

    return np.hstack(list(search(np.arange(len(points)), np.arange(len(candidates)))))


def _candidate_mask(
    low: np.ndarray,
    high: np.ndarray,
    candidates: np.ndarray,
    item_ids: np.ndarray,
    rules: PruningRules,
) -> np.ndarray:
    """Return a mask of the candidates that may be top-k for a point in each bounding box (``low`` to ``high``)."""
    centre = (low + high) / 2
    chord = np.sqrt(
        sum((candidates[:, axis] - centre[:, [axis]]) ** 2 for axis in range(len(AXES)))
    )
    margin = (
        np.linalg.norm((high - centre)[:, : len(AXES)], axis=1, keepdims=True)
        + TOLERANCE_KM
    )
    min_chord = chord - margin
    max_chord = chord + margin

    chord_limit = (
        2 * EARTH_RADIUS_KM * math.sin(rules.radius_km / (2 * EARTH_RADIUS_KM))
    )
    maybe_in_range = min_chord <= chord_limit
    always_in_range = max_chord <= chord_limit
    if rules.box_deg is not None:
        maybe_in_range &= _within_bounds(
            candidates, low - rules.box_deg, high + rules.box_deg
        )
        always_in_range &= _within_bounds(
            candidates, high - rules.box_deg, low + rules.box_deg
        )

    min_score, max_score = (
        (item_ids, item_ids) if rules.by_priority else (min_chord, max_chord)
    )
    is_item_start = np.diff(item_ids, prepend=-1) > 0
    item_bounds = np.minimum.reduceat(
        np.where(always_in_range, max_score, np.inf),
        np.flatnonzero(is_item_start),
        axis=1,
    )
    # A candidate's best-case score must not exceed the upper bound of its own item or of the k-th best item.
    threshold = item_bounds[:, is_item_start.cumsum() - 1]
    if item_bounds.shape[1] > rules.keep:
        threshold = np.minimum(
            threshold,
            np.partition(item_bounds, rules.keep - 1, axis=1)[:, [rules.keep - 1]],
        )
    return maybe_in_range & (min_score <= threshold)


def _within_bounds(
    candidates: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    lat_in_bounds, lon_in_bounds = (
        (candidates[:, axis] >= low[:, [axis]])
        & (candidates[:, axis] <= high[:, [axis]])
        for axis in map(POSITION_COLUMNS.index, ("lat", "lon"))
    )
    return lat_in_bounds & lon_in_bounds
