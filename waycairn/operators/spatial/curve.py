"""Z-order (Morton) encoding that turns a spatial query into a few range filters on one sorted column.

A position's key interleaves the bits of its row and column indexes in a fine lat/lon grid. Each cell of a
coarser grid maps to one key range, which allows data skipping with Parquet statistics and per-file key bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    expr,
    floor,
    forall,
    lit,
    struct,
    when,
)

from waycairn.functions.arrays import coalesce_array
from waycairn.functions.geo import EARTH_RADIUS_KM, distance_km

# Sentinel keys for rows that every search reads, and for rows without a position, which no search reads.
EVERYWHERE, NOWHERE = -1, -2
# A feature is indexed by its reference point if its outline stays within this distance of that point.
MAX_FEATURE_EXTENT_KM = 10.0

_KEY_BITS = 24
# Searches cover cells of about 10 km. There are 4 million of them, which bounds what is collected to the driver.
_CELL_BITS = 11
# Maximum number of ranges pushed down to a scan; any excess is merged across the smallest gaps. With a few
# times more, the code that Spark generates for the predicate is too large for the JVM to compile.
_MAX_PUSHDOWN_RANGES = 16


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, disjoint integer ranges with inclusive bounds."""

    firsts: np.ndarray
    lasts: np.ndarray

    @staticmethod
    def of_cells(cells: Iterable[int], cell_bits: int) -> KeyRanges:
        """Build the ranges of keys that are in ``cells`` when shifted right by ``cell_bits``."""
        cells = np.unique(np.fromiter(cells, np.int64))
        starts = cells[~np.isin(cells - 1, cells)]
        ends = cells[~np.isin(cells + 1, cells)]
        return KeyRanges(starts << cell_bits, ends << cell_bits | (1 << cell_bits) - 1)

    def overlap(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the given ranges that overlap any of these ranges."""
        return np.searchsorted(self.lasts, starts) < np.searchsorted(
            self.firsts, ends, side="right"
        )

    def may_hold(self, column: str) -> Column:
        """Build a pushdown predicate that matches every key in the ranges, with possible false positives."""
        if not len(self.firsts):
            return lit(False)
        gaps = self.firsts[1:].astype(float) - self.lasts[:-1]
        split_indexes = np.sort(np.argsort(-gaps)[: _MAX_PUSHDOWN_RANGES - 1])
        merged_ranges = zip(
            self.firsts[[0, *(split_indexes + 1)]], self.lasts[[*split_indexes, -1]]
        )
        return expr(
            " OR ".join(
                f"{column} >= {first}L AND {column} <= {last}L"
                for first, last in merged_ranges
            )
        )


def curve_key(lat: Column, lon: Column) -> Column:
    """Return the Z-order key of a position, or ``NOWHERE`` if either coordinate is null."""
    # Parsing binary digits as base 4 inserts a zero bit between them, ready for interleaving.
    row, column = (
        conv(F.bin(index), 4, 10).cast("bigint")
        for index in _grid_indexes(lat, lon, _KEY_BITS)
    )
    return coalesce(2 * row + column, lit(NOWHERE))


def feature_key() -> Column:
    """Return the key of a map feature's reference point, or ``EVERYWHERE`` if it exceeds the maximum extent."""
    ref_point = struct("lat", "lon")
    within_extent = forall(
        coalesce_array(col("outline")),
        lambda vertex: distance_km(ref_point, vertex) <= MAX_FEATURE_EXTENT_KM,
    )
    return when(within_extent, curve_key(col("lat"), col("lon"))).otherwise(EVERYWHERE)


def compute_covering_ranges(points: DataFrame, radius_km: float) -> KeyRanges:
    """Return key ranges covering ``EVERYWHERE`` and all positions in range of a point (``at_lat``, ``at_lon``)."""
    grid_size = 1 << _CELL_BITS
    radius_rad = radius_km / EARTH_RADIUS_KM + 1e-9
    cells = (
        points.select(*_grid_indexes(col("at_lat"), col("at_lon"), _CELL_BITS))
        .distinct()
        .toArrow()
        .drop_null()
    )
    occupied, covered = np.zeros((2, grid_size, grid_size), bool)
    occupied[tuple(indexes.to_numpy() for indexes in cells.columns)] = True

    row_pad = math.ceil(radius_rad / math.pi * grid_size)
    for row in np.flatnonzero(occupied.any(axis=1)):
        pole_angle = min(row, grid_size - 1 - row) / grid_size * math.pi
        lon_delta = (
            math.asin(math.sin(radius_rad) / math.sin(pole_angle))
            if radius_rad < pole_angle
            else math.pi
        )
        col_pad = math.ceil(lon_delta / math.tau * grid_size)
        columns = np.unique(
            (np.flatnonzero(occupied[row])[:, None] + np.arange(-col_pad, col_pad + 1))
            % grid_size
        )
        covered[max(row - row_pad, 0) : row + row_pad + 1, columns] = True

    spread_bits = np.array([int(f"{index:b}", 4) for index in range(grid_size)])
    row, column = np.nonzero(covered)
    ranges = KeyRanges.of_cells(
        2 * spread_bits[row] + spread_bits[column], 2 * (_KEY_BITS - _CELL_BITS)
    )
    return KeyRanges(
        np.append(EVERYWHERE, ranges.firsts), np.append(EVERYWHERE, ranges.lasts)
    )


def _grid_indexes(lat: Column, lon: Column, bits: int) -> list[Column]:
    size = 1 << bits
    normalized = (lat + 90) / 180, (lon + 180) / 360
    return [
        when(coord >= 1, size - 1).when(coord < 0, 0).otherwise(floor(coord * size))
        for coord in normalized
    ]
