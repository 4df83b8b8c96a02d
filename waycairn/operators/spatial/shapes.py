"""K-nearest-neighbor search from points to lines and polygons, using the distance to the full geometry.

Outlines are split into short arcs, and each arc is replicated to the grid cells within its search radius.
A cell with many points and many arcs would produce a quadratic number of pairs, so it is split into
subcells and each subcell's center is searched instead of its points. Distances from a point and from the
center differ by at most the subcell's radius, so most arcs can be pruned safely. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, least, lit, pi, when

from waycairn.functions.geo import EARTH_RADIUS_KM, to_millimetres
from waycairn.functions.sphere import Vector, vector_columns
from waycairn.operators.relational import (
    join_lookup,
    repartition_by,
    top_per_group,
    union_all,
    with_computed,
)
from waycairn.operators.spatial import arcs, grid
from waycairn.operators.spatial.arcs import arc_from_columns
from waycairn.operators.spatial.grid import POINT_KEY, Crowding
from waycairn.operators.spatial.rings import Rings
from waycairn.sources.scratch import staged


def nearest_shapes(
    points: DataFrame,
    shapes: DataFrame,
    radius_km: float,
    top_k: int,
    closed: bool = False,
    skew_config: Crowding = Crowding(),
) -> DataFrame:
    """Return ``shape_id``, ``distance_km`` and ``ord`` of the nearest shapes per distinct (``at_lat``, ``at_lon``).

    If ``closed``, shapes with three or more vertices are polygons, at distance 0 from any point they contain.
    Distances are compared at millimetre precision, the radius is inclusive, and ties are broken by lowest id.
    """
    shapes = staged(
        top_per_group(
            shapes.select("shape_id", "vertices"), ["vertices"], ["shape_id"], top_k
        ).drop("ord")
    )
    distances = outline_distances(
        points, arcs.explode_arcs(shapes, closed), radius_km, top_k, skew_config
    )
    if closed:
        distances = distances.unionByName(
            Rings(shapes, skew_config)
            .around(points)
            .withColumn("distance_km", lit(0.0))
        )
    min_distances = distances.groupBy(*POINT_KEY, "shape_id").agg(
        F.min("distance_km").alias("distance_km")
    )
    distance_mm = to_millimetres(col("distance_km"))
    in_range = min_distances.filter(distance_mm <= to_millimetres(lit(radius_km)))
    return top_per_group(in_range, POINT_KEY, [distance_mm, "shape_id"], top_k)


def outline_distances(
    points: DataFrame,
    outlines: DataFrame,
    radius_km: float,
    top_k: int,
    skew_config: Crowding = Crowding(),
) -> DataFrame:
    """Return point-to-arc distances, including the minimum to each of a point's ``top_k`` nearest outlines."""
    arc = arc_from_columns()
    point = Vector.named("spot")
    segment_km = radius_km / 2
    grid_km = lit(radius_km + segment_km / 2)
    cell_points = points.select(*POINT_KEY).withColumns(
        Vector.at(*map(col, POINT_KEY)).stored_as("spot")
    )
    cell_points = arcs.with_grid_cell(cell_points, point, grid_km)
    cell_arcs = arcs.explode_neighbor_cells(
        arcs.split_arcs(outlines, segment_km).drop("piece"),
        arcs.chord_midpoint(arc),
        grid_km,
    )
    cell_arcs = cell_arcs.withColumn("limit_km", lit(radius_km + grid.TOLERANCE_KM))
    limit_km = col("limit_km")
    # Splitting only helps when a cell has more points than it will have subcells, and far more arcs than top_k.
    skew_config = skew_config._replace(
        tile_probes=2 * grid.SPLIT_FACTOR, tile_candidates=top_k
    )

    pairs = []
    for depth in range(1, grid.MAX_DEPTH + 1):
        join_stats = grid.collect_join_stats(cell_points, cell_arcs, skew_config)
        if not join_stats.oversized_cells or depth == grid.MAX_DEPTH:
            break
        oversized = join_stats.layout.filter(join_stats.is_oversized)
        pairs.append(
            join_stats.join(
                grid.exclude_cells(cell_points, oversized),
                grid.exclude_cells(cell_arcs, oversized),
            )
        )
        subcell_points = staged(
            arcs.with_grid_cell(
                grid.filter_to_cells(cell_points, oversized),
                point,
                grid_km,
                depth,
                name="part",
            )
        )
        cell_arcs = staged(
            _assign_arcs_to_subcells(
                subcell_points, grid.filter_to_cells(cell_arcs, oversized), top_k
            )
        )
        cell_points = subcell_points.drop("cell").withColumnRenamed("part", "cell")

    is_candidate = (
        point - arcs.chord_midpoint(arc)
    ).length() * EARTH_RADIUS_KM <= limit_km + segment_km / 2
    candidates = union_all([*pairs, join_stats.join(cell_points, cell_arcs)]).filter(
        is_candidate
    )
    distances = with_computed(
        candidates, "distance_km", arc.angle_to(point) * EARTH_RADIUS_KM
    )
    return distances.filter(col("distance_km") <= limit_km).select(
        *POINT_KEY, "shape_id", "distance_km"
    )


def _assign_arcs_to_subcells(
    subcell_points: DataFrame, cell_arcs: DataFrame, top_k: int
) -> DataFrame:
    """Assign each arc to the subcells of its cell where it could be the nearest arc of a top-k shape.

    ``limit_km`` is tightened to an upper bound on the distance from any point in the subcell to a top-k shape.
    """
    point, low, high = map(Vector.named, ("spot", "low", "high"))
    bounding_box = Vector(*map(F.min, point)).stored_as("low") | Vector(
        *map(F.max, point)
    ).stored_as("high")
    half_diagonal = (high - low).length() / 2
    subcells = (
        subcell_points.groupBy("part", "cell")
        .agg(*(bound.alias(name) for name, bound in bounding_box.items()))
        .withColumns((low + high).unit().stored_as("middle"))
        .withColumn(
            "part_km",
            when(half_diagonal < 1, asin(half_diagonal)).otherwise(pi())
            * EARTH_RADIUS_KM,
        )
        .select("part", "cell", "part_km", *vector_columns("middle"))
    )
    center_distance_km = col("away_km")
    subcell_radius_km = col("part_km") + grid.TOLERANCE_KM
    candidates = grid.expand_probes_to_subcells(
        repartition_by(cell_arcs, "shape_id", "start_x"), staged(subcells)
    )
    candidates = candidates.withColumn(
        "away_km", arc_from_columns().angle_to(Vector.named("middle")) * EARTH_RADIUS_KM
    )

    shape_distances = candidates.groupBy("cell", "shape_id").agg(
        F.min(center_distance_km).alias("last_kept_km")
    )
    kth_nearest = top_per_group(
        shape_distances, ["cell"], ["last_kept_km"], top_k
    ).filter(col("ord") == top_k)
    with_kth_distance = join_lookup(
        candidates,
        staged(kth_nearest.select("cell", "last_kept_km")),
        {"cell": col("cell")},
    )
    bounded = with_kth_distance.withColumn(
        "limit_km", least(col("last_kept_km") + subcell_radius_km, "limit_km")
    )
    return bounded.filter(
        center_distance_km <= col("limit_km") + subcell_radius_km
    ).select(*cell_arcs.columns)
