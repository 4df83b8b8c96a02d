"""Radius joins, and radius aggregations that avoid materializing every pair."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from waycairn.functions.geo import EARTH_RADIUS_KM
from waycairn.operators import tiles
from waycairn.operators.relational import repartition_by, union_all
from waycairn.operators.spatial import grid
from waycairn.operators.spatial.grid import POINT_KEY, TILE_KEY, Crowding
from waycairn.sources.scratch import staged


class Region(NamedTuple):
    """The search area around a point, defined by spatial predicates.

    Attributes:
        reach_km: Bounding radius of the region.
        holds: Whether the region contains a candidate.
        covers: True only if the probed subcell is entirely inside the region.
        touches: False only if the probed subcell is entirely outside the region.
    """

    reach_km: float
    holds: Column
    covers: Column
    touches: Column

    @staticmethod
    def circle(radius_km: float) -> Region:
        """Create a circular region with the given radius."""
        covers = grid.max_distance_km() <= radius_km
        intersects = grid.min_distance_km() <= radius_km
        return Region(radius_km, grid.pair_in_range(lit(radius_km)), covers, intersects)

    @staticmethod
    def box(degrees: float) -> Region:
        """Create a box extending ``degrees`` in each direction. It does not wrap at the antimeridian."""

        def within_bounds(lower_prefix: str, upper_prefix: str) -> Column:
            lat_in_bounds, lon_in_bounds = (
                (col(lower_prefix + axis) >= col(centre) - degrees)
                & (col(upper_prefix + axis) <= col(centre) + degrees)
                for axis, centre in zip(("lat", "lon"), POINT_KEY)
            )
            return lat_in_bounds & lon_in_bounds

        radius_km = math.radians(degrees) * EARTH_RADIUS_KM * math.sqrt(2)
        return Region(
            radius_km,
            within_bounds("", ""),
            within_bounds("min_", "max_"),
            within_bounds("max_", "min_"),
        )


def within_radius(
    points: DataFrame, df: DataFrame, radius_km: float, crowding: Crowding = Crowding()
) -> DataFrame:
    """Join each point (``at_lat``, ``at_lon``) to every row of ``df`` (``lat``, ``lon``) within the radius.

    The result has the columns of both sides, which must not share a name, and ``distance_km``.
    Points are replicated across eight cells, so they should be the smaller side.
    """
    pairs = join_on_cell(*_assign_grid_cells(points, df, radius_km), crowding)
    in_range = pairs.filter(grid.pair_in_range(lit(radius_km)))
    return in_range.select(
        *points.columns, *df.columns, grid.pair_distance_km().alias("distance_km")
    )


def join_on_cell(
    probes: DataFrame, candidates: DataFrame, crowding: Crowding = Crowding()
) -> DataFrame:
    """Join narrow probe and candidate rows on ``cell``, which must be their only shared column.

    Skewed cells are joined in tiles. They are small in bytes but produce many pairs, so adaptive query
    execution does not detect the skew.
    """
    tile_size = math.isqrt(crowding.pairs)
    stats = grid.collect_join_stats(
        probes,
        candidates,
        crowding._replace(tile_probes=tile_size, tile_candidates=tile_size),
    )
    if stats.crowded_cells:
        left = tiles.assign_left_tiles(
            probes.join(stats.layout, "cell"), struct(*probes.columns)
        )
        right = tiles.assign_right_tiles(
            candidates.join(stats.layout, "cell"), struct(*candidates.columns)
        )
        tiled = (
            repartition_by(left, *TILE_KEY)
            .hint("merge")
            .join(repartition_by(right, *TILE_KEY), list(TILE_KEY))
        )
        non_skewed = stats.join(
            grid.exclude_cells(probes, stats.layout),
            grid.exclude_cells(candidates, stats.layout),
        )
        return non_skewed.unionByName(tiled.drop(*tiles.TILE))
    return stats.join(probes, candidates)


def summarize_nearby(
    points: DataFrame,
    df: DataFrame,
    within: float | Region,
    summaries: Sequence[Column],
    merges: Sequence[Column],
    crowding: Crowding = Crowding(),
) -> DataFrame:
    """Aggregate the rows ``within`` a region or radius (km) of each distinct point, omitting unmatched points.

    ``summaries`` compute partial aggregates, and ``merges`` combine them. Oversized cells are subdivided.
    Subcells entirely inside a point's region contribute one precomputed aggregate, and only those on its
    boundary are joined row by row or subdivided again.
    """
    region = within if isinstance(within, Region) else Region.circle(within)
    radius_km = region.reach_km

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.filter(region.holds).groupBy(*POINT_KEY).agg(*summaries)

    def compute_partials(
        probes: DataFrame, candidates: DataFrame, depth: int
    ) -> list[DataFrame]:
        stats = grid.collect_join_stats(
            probes, candidates, crowding._replace(tile_probes=1, tile_candidates=1)
        )
        if not stats.oversized_cells or depth == grid.MAX_DEPTH:
            return [aggregate_pairs(stats.join(probes, candidates))]

        oversized = stats.layout.filter(stats.is_oversized)
        is_covered = region.covers
        unsplit_aggs = aggregate_pairs(
            stats.join(
                grid.exclude_cells(probes, oversized),
                grid.exclude_cells(candidates, oversized),
            )
        )
        split_rows = staged(
            grid.filter_to_cells(candidates, oversized).withColumn(
                "part", _cell(radius_km, depth + 1)
            )
        )
        subcells = staged(grid.summarize_subcells(split_rows, *summaries))
        subcell_probes = grid.expand_probes_to_subcells(
            repartition_by(grid.filter_to_cells(probes, oversized), *POINT_KEY),
            subcells,
        )
        boundary_probes = staged(
            subcell_probes.filter(~is_covered & region.touches).select(*probes.columns)
        )
        subcell_candidates = split_rows.drop("cell").withColumnRenamed("part", "cell")
        return [
            unsplit_aggs,
            subcell_probes.filter(is_covered).select(*unsplit_aggs.columns),
            *compute_partials(boundary_probes, subcell_candidates, depth + 1),
        ]

    partials = compute_partials(
        *_assign_grid_cells(points.select(*POINT_KEY), df, radius_km), depth=0
    )
    return union_all(partials).groupBy(*POINT_KEY).agg(*merges)


def _cell(radius_km: float, depth: int = 0) -> Column:
    return grid.cell_key(lit(radius_km), lit(0), depth)


def _assign_grid_cells(
    points: DataFrame, df: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    probes = grid.with_probed_cells(
        grid.with_position(points, "at_"), lit(radius_km), lit(0)
    )
    return probes, grid.with_position(df).withColumn("cell", _cell(radius_km))
