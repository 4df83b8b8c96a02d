"""Point-in-polygon joins and path-polygon intersection lengths.

Containment uses ray casting. A ring's first vertex is its anchor (``hub``), whose antipode is treated as
outside. A point is inside if a ray cast from it directly away from the anchor crosses an odd number of arcs.
Two equi-joins find those arcs. The first is on a grid whose resolution matches the ring's size, so that any
ring takes eight cells. The second is on the angular *sector* around the anchor that contains the ray.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    atan2,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from waycairn.functions.arrays import coalesce_array
from waycairn.functions.geo import EARTH_RADIUS_KM, distance_km
from waycairn.functions.sphere import Vector, vector_columns
from waycairn.operators.relational import with_computed
from waycairn.operators.spatial import arcs, grid
from waycairn.operators.spatial.arcs import arc_from_columns
from waycairn.operators.spatial.radius import join_on_cell
from waycairn.sources.scratch import staged, stage_with_metrics

# Search radius of the finest grid. Each coarser level multiplies it by four.
_MIN_CELL_KM = 0.25
# Paths and ring boundaries are split into segments of at most this length before intersection tests.
_SEGMENT_KM = 0.25
# Rounding tolerance for intersection tests, in radians; well under a millimetre on the ground.
_TOUCH_TOLERANCE = 1e-12
# Rounding tolerance for bearings, in turns.
_BEARING_TOLERANCE = 1e-6


class Rings:
    """Polygon rings built from the ``shapes`` with at least three vertices, staged for reuse across searches."""

    def __init__(self, shapes: DataFrame, crowding: grid.Crowding = grid.Crowding()):
        anchor = col("vertices")[0]
        max_vertex_km = array_max(
            transform("vertices", lambda vertex: distance_km(anchor, vertex))
        )
        # A circle around all vertices is only guaranteed to contain the arcs between them up to a hemisphere.
        bounding_radius = when(
            col("farthest") < EARTH_RADIUS_KM * math.pi / 2,
            col("farthest") + grid.TOLERANCE_KM,
        )
        level = ceil(log(4.0, (col("reach_km") + _SEGMENT_KM) / _MIN_CELL_KM))
        self._rings, metrics = stage_with_metrics(
            shapes.filter(size("vertices") >= arcs.MIN_RING_VERTICES)
            .select("shape_id", "vertices", max_vertex_km.alias("farthest"))
            .withColumns(arcs.location_to_vector(anchor).stored_as("hub"))
            .withColumn(
                "reach_km", bounding_radius.otherwise(EARTH_RADIUS_KM * math.pi)
            )
            .withColumn("sectors", ceil(sqrt(size("vertices"))))
            .withColumn("grid_km", _MIN_CELL_KM * F.pow(4.0, level))
            .drop("farthest"),
            grids=collect_set("grid_km"),
        )
        self._grids = sorted(metrics["grids"]) or [_MIN_CELL_KM]
        self._crowding = crowding

    def around(self, points: DataFrame) -> DataFrame:
        """Return each distinct point (``at_lat``, ``at_lon``) with the ``shape_id`` of every ring containing it."""
        point_vectors = points.withColumns(
            Vector.at(*map(col, grid.POINT_KEY)).stored_as("spot")
        )
        return self._enclosed(
            self._within_reach(point_vectors, margin_km=0), grid.POINT_KEY
        )

    def lengths_inside(self, steps: DataFrame, path_col: str) -> DataFrame:
        """Compute the length (``inside_km``) of each path within each ring that it enters.

        ``steps`` are arcs keyed by ``path_col`` and ``position``. Each is split where it intersects a ring's
        boundary. Every resulting interval is entirely inside or outside, so only its midpoint is tested.
        """
        arc = arc_from_columns()
        segment_key = [path_col, "position", "piece", "shape_id"]
        nonzero_steps = steps.filter(arc.axis.length() > 0).select(
            path_col, "position", *arcs.ARC_COLUMNS
        )
        segments = staged(arcs.split_arcs(nonzero_steps, _SEGMENT_KM))
        pairs = self._within_reach(
            segments.withColumns(arcs.chord_midpoint(arc).stored_as("spot")),
            _SEGMENT_KM / 2,
        )

        splits = (
            self._meetings(segments)
            .groupBy(*segment_key)
            .agg(sort_array(collect_set("after")).alias("cuts"))
        )
        split_angles = coalesce_array(col("cuts"))
        bounds = arrays_zip(
            array_prepend(split_angles, 0.0), array_append(split_angles, arc.angle())
        )
        intervals = (
            pairs.join(splits, segment_key, "left")
            .select("*", inline(bounds).alias("since", "until"))
            .drop("cuts")
        )
        midpoint = arc.position_after((col("since") + col("until")) / 2)
        inside = self._enclosed(
            intervals.withColumns(midpoint.stored_as("spot")),
            [*segment_key, "since", "until"],
        )
        length_km = F.sum(col("until") - col("since")) * EARTH_RADIUS_KM
        return inside.groupBy(path_col, "shape_id").agg(length_km.alias("inside_km"))

    def _within_reach(self, points: DataFrame, margin_km: float) -> DataFrame:
        """Join each point (``spot``) to the rings whose bounding circle is within ``margin_km`` of it."""
        anchor = Vector.named("hub")
        point = Vector.named("spot")
        grid_km = col("grid_km")
        ring_cells = arcs.explode_neighbor_cells(
            self._rings.drop("vertices"), anchor, grid_km
        ).drop("grid_km")
        point_cells = arcs.with_grid_cell(
            points.withColumn("grid_km", explode(lit(self._grids))), point, grid_km
        )
        pairs = join_on_cell(ring_cells, point_cells.drop("grid_km"), self._crowding)
        return pairs.filter(
            (point - anchor).length() * EARTH_RADIUS_KM <= col("reach_km") + margin_km
        )

    def _enclosed(self, pairs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return ``key_cols`` and ``shape_id`` for the pairs whose ring contains the point (``spot``)."""
        anchor, point, normal, start, end = map(
            Vector.named, ("hub", "spot", "normal", "first", "last")
        )
        key_cols = list(dict.fromkeys([*key_cols, "shape_id"]))
        sector = pmod(floor(_bearing(point) * col("sectors")), "sectors")
        rays = pairs.select(
            *key_cols, *vector_columns("hub", "spot"), sector.alias("sector")
        )
        rays = rays.withColumns(anchor.cross(point - anchor).stored_as("normal"))

        # A vertex gets the same side for both of its arcs, so a ray through it keeps the correct crossing parity.
        start_side = normal.dot(start - anchor)
        end_side = normal.dot(end - anchor)
        straddling = rays.join(self._arcs_by_sector(), ["shape_id", "sector"]).filter(
            (start_side > 0) != (end_side > 0)
        )
        crossing = Vector.named("crossing")
        is_on_ray = (normal.cross(point).dot(crossing - point) > 0) & (
            normal.cross(anchor).dot(crossing - anchor) > 0
        )
        return (
            straddling.withColumn(
                "share", try_divide(start_side, start_side - end_side)
            )
            .withColumns((start + (end - start) * col("share")).stored_as("crossing"))
            .groupBy(*key_cols)
            .agg(count_if(is_on_ray).alias("crossings"))
            .filter(col("crossings") % 2 == 1)
            .select(*key_cols)
        )

    def _arcs_by_sector(self) -> DataFrame:
        """Return each arc's endpoints (``first``, ``last``), with one row per sector that it passes through."""
        arc = arc_from_columns()
        sectors = col("sectors")
        bearing = col("bearing")
        sweep = col("sweep")
        min_sector = floor(
            (least(bearing, bearing + sweep) - _BEARING_TOLERANCE) * sectors
        )
        max_sector = floor(
            (greatest(bearing, bearing + sweep) + _BEARING_TOLERANCE) * sectors
        )
        return (
            arcs.explode_arcs(self._rings, closed=True)
            .withColumn("bearing", _bearing(arc.start))
            .withColumn(
                "sweep", pmod(_bearing(arc.end) - bearing + 0.5, lit(1.0)) - 0.5
            )
            .withColumn(
                "sector",
                explode(
                    sequence(min_sector, least(max_sector, min_sector + sectors - 1))
                ),
            )
            .withColumns(arc.start.stored_as("first") | arc.end.stored_as("last"))
            .select(
                "shape_id",
                pmod("sector", sectors).alias("sector"),
                *vector_columns("first", "last"),
            )
        )

    def _meetings(self, segments: DataFrame) -> DataFrame:
        """Find where path segments intersect ring boundaries, as an angle along the segment (``after``)."""
        arc = arc_from_columns()
        radius_km = lit(_SEGMENT_KM)
        edges = arcs.split_arcs(
            arcs.explode_arcs(self._rings.select("shape_id", "vertices"), closed=True),
            _SEGMENT_KM,
        )
        edges = arcs.explode_neighbor_cells(edges, arcs.chord_midpoint(arc), radius_km)
        edges = edges.withColumns(
            arc.start.stored_as("first") | arc.end.stored_as("last")
        )
        pairs = join_on_cell(
            edges.select("cell", "shape_id", *vector_columns("first", "last")),
            arcs.with_grid_cell(segments, arcs.chord_midpoint(arc), radius_km),
            self._crowding,
        )
        edge_start = Vector.named("first")
        edge_end = Vector.named("last")
        nearby = pairs.filter(
            (edge_start - arc.start).length() * EARTH_RADIUS_KM
            <= 2 * _SEGMENT_KM + grid.TOLERANCE_KM
        )
        intersections = with_computed(
            nearby, "after", arc.meets_after(edge_start, edge_end, _TOUCH_TOLERANCE)
        )
        return intersections.filter((col("after") > 0) & (col("after") < arc.angle()))


def _bearing(position: Vector) -> Column:
    """Return a position's bearing from the row's anchor, in turns from a reference direction fixed per anchor."""
    anchor = Vector.named("hub")
    is_polar = (F.abs(anchor.z) > 0.5).cast("double")
    tangent = Vector(is_polar, lit(0.0), 1 - is_polar).cross(anchor)
    return (
        atan2(
            tangent.dot(position - anchor), anchor.cross(tangent).dot(position - anchor)
        )
        / math.tau
    )
