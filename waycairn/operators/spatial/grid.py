"""Grid index shared by all spatial joins.

Positions are converted to Cartesian coordinates in kilometres and bucketed into cubic cells, so the poles
and the antimeridian need no special handling. With cells twice as wide as the search radius, everything in
range of a point lies in a 2x2x2 block of cells.

A *probe* is a search point (``at_lat``, ``at_lon``) paired with one of the cells it must search.
A *candidate* is a row (``lat``, ``lon``) keyed by the cell that contains it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    cos,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    inline_outer,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from waycairn.functions.geo import EARTH_RADIUS_KM, haversine_km, to_millimetres
from waycairn.operators import tiles
from waycairn.operators.relational import join_lookup
from waycairn.sources.scratch import staged

POINT_KEY = ("at_lat", "at_lon")
AXES = ("x", "y", "z")
POSITION_COLUMNS = (*AXES, "lat", "lon")
TILE_KEY = ("cell", *tiles.TILE)

# Added to every coarse filter, so that rounding never drops a row that the exact filter would keep.
TOLERANCE_KM = 2e-6
# Number of subcells along each axis when a cell is subdivided.
SPLIT_FACTOR = 8
# After this many subdivisions a cell is about a millimetre wide.
MAX_DEPTH = 8
# Maximum number of probes to broadcast (about 40 MB).
BROADCAST_PROBES = 500_000
# Cell keys alone are several times smaller than probe rows, so more can be broadcast.
BROADCAST_CELLS = 2_000_000


class Crowding(NamedTuple):
    """Skew thresholds that control when a cell is tiled or subdivided. They do not affect results.

    Attributes:
        pairs: A cell is skewed if it has more probe-candidate pairs than this.
        tile_probes: Number of probes per tile in a top-k search.
        tile_candidates: Number of candidates per tile in a top-k search.
        fan_out: Maximum row replication factor before a skewed cell is subdivided instead.
    """

    pairs: int = 1_000_000
    tile_probes: int = 4_096
    tile_candidates: int = 131_072
    fan_out: int = 8


def with_position(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` from ``lat`` and ``lon``, dropping rows where either is null."""
    lat = radians(f"{prefix}lat")
    lon = radians(f"{prefix}lon")
    unit = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    has_coords = col(f"{prefix}lat").isNotNull() & col(f"{prefix}lon").isNotNull()
    return df.filter(has_coords).withColumns(
        {prefix + axis: value * EARTH_RADIUS_KM for axis, value in zip(AXES, unit)}
    )


def cell_key(radius_km: Column, scope: Column, depth: int = 0) -> Column:
    """Return a candidate's cell key after ``depth`` subdivisions. Cells with different ``scope`` never match."""
    width = _width(radius_km) / float(SPLIT_FACTOR**depth)
    return xxhash64(scope, lit(depth), *(floor(col(axis) / width) for axis in AXES))


def with_probed_cells(points: DataFrame, radius_km: Column, scope: Column) -> DataFrame:
    """Explode each point (with Cartesian coordinates) into the eight top-level cells covering its radius."""
    width = _width(radius_km)
    indexes = (
        floor(col(f"at_{axis}") / width - 0.5) + getbit("corner", lit(bit))
        for bit, axis in enumerate(AXES)
    )
    corners = points.withColumn("corner", explode(sequence(lit(0), lit(7))))
    return corners.select(
        *points.columns, xxhash64(scope, lit(0), *indexes).alias("cell")
    )


def _width(radius_km: Column) -> Column:
    return (radius_km + TOLERANCE_KM) * 2


def pair_in_range(radius_km: Column) -> Column:
    """Check whether a pair is in range by chord length, falling back to haversine near the boundary."""
    chord = _length([col(axis) - col(f"at_{axis}") for axis in AXES])
    safe_chord = (
        sin(radius_km / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM) - TOLERANCE_KM
    )
    exact_check = to_millimetres(pair_distance_km()) <= to_millimetres(radius_km)
    return (chord <= radius_km + TOLERANCE_KM) & ((chord <= safe_chord) | exact_check)


def pair_distance_km() -> Column:
    """Return the haversine distance between a pair's search point and its candidate."""
    return haversine_km(col("at_lat"), col("at_lon"), col("lat"), col("lon"))


def min_distance_km() -> Column:
    """Return a lower bound on the distance from the search point to any candidate in the probed subcell."""
    return (
        _length([greatest(below, above, lit(0.0)) for below, above in _box_offsets()])
        - TOLERANCE_KM
    )


def max_distance_km() -> Column:
    """Return an upper bound on the distance from the search point to any candidate in the probed subcell."""
    chord = _length([least(below, above) for below, above in _box_offsets()])
    # Use an upper bound on the chord's arc length to avoid computing an arcsine.
    return chord * (1 + (chord / (2 * EARTH_RADIUS_KM)) ** 2) + TOLERANCE_KM


def _box_offsets() -> list[tuple[Column, Column]]:
    return [
        (col(f"min_{axis}") - col(f"at_{axis}"), col(f"at_{axis}") - col(f"max_{axis}"))
        for axis in AXES
    ]


def _length(offsets: list[Column]) -> Column:
    x, y, z = offsets
    return sqrt(x * x + y * y + z * z)


class GridJoinStats(NamedTuple):
    """Row counts and skew statistics for a grid join.

    Attributes:
        layout: The skewed cells, with block counts for their probes (left) and candidates (right).
        is_oversized: Predicate for skewed cells that need more than ``fan_out`` blocks on both sides.
        crowded_cells: Number of skewed cells.
        oversized_cells: Number of skewed cells that are oversized.
        probe_rows: Total number of probes across all cells.
        probed_cells: Number of cells with at least one probe.
    """

    layout: DataFrame
    is_oversized: Column
    crowded_cells: int
    oversized_cells: int
    probe_rows: int
    probed_cells: int

    def join(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join probes and candidates on ``cell``, choosing the join strategy from the collected counts.

        Spark's size estimates do not account for the exploded points. Probes too numerous to broadcast
        may still occupy few cells, in which case only the candidates in those cells are shuffled.
        """
        if self.probe_rows <= BROADCAST_PROBES:
            return broadcast(probes).join(candidates, "cell")
        if self.probed_cells <= BROADCAST_CELLS:
            candidates = filter_to_cells(
                candidates, broadcast(probes.select("cell").distinct())
            )
        return probes.hint("merge").join(candidates, "cell")


def collect_join_stats(
    probes: DataFrame, candidates: DataFrame, crowding: Crowding
) -> GridJoinStats:
    """Count probes and candidates by cell. Only positions are read, and only counts are shuffled."""
    is_probe = col("is_probe")
    observation = Observation()
    is_skewed = col("probes").cast("double") * col("candidates") > crowding.pairs
    is_oversized = least("left_blocks", "right_blocks") > crowding.fan_out
    cell_counts = (
        probes.select("cell", lit(True).alias("is_probe"))
        .union(candidates.select("cell", lit(False)))
        .groupBy("cell")
        .agg(
            count_if(is_probe).alias("probes"), count_if(~is_probe).alias("candidates")
        )
        .withColumn(
            "left_blocks", tiles.block_count(col("probes"), crowding.tile_probes)
        )
        .withColumn(
            "right_blocks",
            tiles.block_count(col("candidates"), crowding.tile_candidates),
        )
        .observe(
            observation,
            count_if(is_skewed).alias("crowded_cells"),
            count_if(is_skewed & is_oversized).alias("oversized_cells"),
            zeroifnull(F.sum("probes")).alias("probe_rows"),
            count_if(col("probes") > 0).alias("probed_cells"),
        )
    )
    layout = staged(
        cell_counts.filter(is_skewed).select("cell", "left_blocks", "right_blocks")
    )
    return GridJoinStats(layout, is_oversized, **observation.get)


def filter_to_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the rows whose cell is in ``cells``."""
    return df.join(cells, "cell", "left_semi")


def exclude_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the rows whose cell is not in ``cells``."""
    return df.join(cells, "cell", "left_anti")


def summarize_subcells(candidates: DataFrame, *summaries: Column) -> DataFrame:
    """Compute the bounding box and any ``summaries`` of the candidates in each subcell (``part``) of a ``cell``."""
    bbox = [
        agg(axis).alias(f"{bound}_{axis}")
        for axis in POSITION_COLUMNS
        for bound, agg in (("min", F.min), ("max", F.max))
    ]
    return candidates.groupBy("part", "cell").agg(*bbox, *summaries)


def expand_probes_to_subcells(probes: DataFrame, subcells: DataFrame) -> DataFrame:
    """Explode each probe into one row per subcell of its cell, adding that subcell's columns.

    A cell has at most ``SPLIT_FACTOR ** 3`` subcells, so they are collected into one array to avoid join fan-out.
    """
    lookup = subcells.groupBy("cell").agg(
        collect_list(struct(*subcells.drop("cell").columns)).alias("parts")
    )
    joined = join_lookup(probes, lookup, {"cell": col("cell")})
    return joined.select(
        *probes.drop("cell").columns, inline_outer("parts")
    ).withColumnRenamed("part", "cell")
