"""Distance join between paths and lines, measured along their full length rather than only at vertices.

Both sides are split into short arcs and joined on grid cell. Steps shared by many paths are deduplicated
before distances are computed, and skewed cells are salted across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from waycairn.functions.geo import EARTH_RADIUS_KM, to_millimetres
from waycairn.functions.sphere import Arc, Vector
from waycairn.operators.relational import salted_join
from waycairn.operators.spatial import arcs, grid
from waycairn.sources.scratch import staged

_STEP_KEY = ["from_lat", "from_lon", "to_lat", "to_lon"]
# Below this length, the extra rows from splitting long arcs outweigh the benefit of smaller cells.
_MIN_SEGMENT_KM = 0.2


def steps_near_lines(
    steps: DataFrame, shapes: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per step and line within ``radius_km``, with the ``shape_id`` and minimum ``distance_km``.

    A step runs from ``previous`` to ``point``, two structs with ``lat`` and ``lon``; its other columns are
    preserved. Steps and lines may have zero length. The radius is inclusive and compared to the millimetre.
    """
    endpoint_coords = (
        col(end)[axis] for end in ("previous", "point") for axis in ("lat", "lon")
    )
    steps = staged(
        steps.withColumns(dict(zip(_STEP_KEY, endpoint_coords))).drop(
            "previous", "point"
        )
    )
    step_counts = staged(steps.groupBy(*_STEP_KEY).agg(count("*").alias("size")))
    matches = _pairs_within_distance(step_counts.drop("size"), shapes, radius_km)
    hashed_steps = steps.withColumn("draw", xxhash64(*steps.columns))
    return salted_join(
        hashed_steps, matches, _STEP_KEY, spread_by="draw", sizes=step_counts
    ).drop("draw", *_STEP_KEY)


def _pairs_within_distance(
    steps: DataFrame, shapes: DataFrame, radius_km: float
) -> DataFrame:
    step = arcs.arc_from_columns()
    line = Arc(*(Vector.named(f"line_{part}") for part in ("start", "end", "axis")))
    segment_km = max(2 * radius_km, _MIN_SEGMENT_KM)
    # Maximum distance between the midpoints of two segments that are in range of each other.
    grid_km = lit(radius_km + segment_km)

    line_segments = arcs.split_arcs(
        arcs.explode_arcs(shapes.select("shape_id", "vertices"), closed=False),
        segment_km,
    ).drop("piece")
    line_segments = staged(
        line_segments.withColumnsRenamed(
            {name: f"line_{name}" for name in arcs.ARC_COLUMNS}
        )
    )
    line_segments = arcs.explode_neighbor_cells(
        line_segments, arcs.chord_midpoint(line), grid_km
    )
    endpoints = (
        struct(col(f"{end}_lat").alias("lat"), col(f"{end}_lon").alias("lon"))
        for end in ("from", "to")
    )
    step_segments = arcs.split_arcs(arcs.with_arc(steps, *endpoints), segment_km).drop(
        "piece"
    )
    step_segments = staged(
        arcs.with_grid_cell(step_segments, arcs.chord_midpoint(step), grid_km)
    )
    cell_counts = staged(step_segments.groupBy("cell").agg(count("*").alias("size")))

    pairs = salted_join(
        step_segments,
        line_segments.hint("merge"),
        ["cell"],
        spread_by="end_x",
        sizes=cell_counts,
    )
    midpoint_distance_km = (
        arcs.chord_midpoint(step) - arcs.chord_midpoint(line)
    ).length() * EARTH_RADIUS_KM
    return (
        pairs.filter(midpoint_distance_km <= grid_km + grid.TOLERANCE_KM)
        .groupBy(*_STEP_KEY, "shape_id")
        .agg(F.min(step.gap_to(line) * EARTH_RADIUS_KM).alias("distance_km"))
        .filter(to_millimetres(col("distance_km")) <= to_millimetres(lit(radius_km)))
    )
