"""Spatial queries on the full line and ring geometries of ways and protected areas.

A road can pass close to a start point, and a park can contain it, even when no vertex is nearby.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from waycairn.functions.geo import EARTH_RADIUS_KM, to_millimetres
from waycairn.operators import access, surroundings, tracks
from waycairn.operators.relational import join_lookup, union_all
from waycairn.operators.spatial import Crowding, Rings, arcs
from waycairn.operators.spatial.lines import steps_near_lines
from waycairn.operators.surroundings import build_feature_shapes
from waycairn.sources.scratch import staged

ACCESS, AREA = "access", "area"
# Minimum overlap for a track to count as passing through an area.
MIN_INSIDE_KM = 0.001


def find_nearest_ways_and_areas(
    requests: DataFrame, features: DataFrame, crowding: Crowding = Crowding()
) -> DataFrame:
    """Return the nearest features per plan and ``lookup``, with ``name``, ``access``, ``barrier`` and ``distance_km``.

    The lookups use the candidates and limits of ``surroundings.access_features`` and ``protected_areas``.
    Each distinct start point is searched once.
    """
    starts = surroundings.distinct_starts(requests)
    layers = {
        ACCESS: surroundings.access_features(),
        AREA: surroundings.protected_areas(),
    }
    fields = {
        path.rpartition(".")[2]: col(path)
        for path in ("feature_id", "name", "tags.access", "tags.barrier")
    }

    def search_layer(layer_name: str) -> DataFrame:
        hits = surroundings.rank_by_shape(
            starts, features, replace(layers[layer_name], fields=fields), crowding
        )
        return hits.withColumn("lookup", lit(layer_name))

    hits = union_all(map(search_layer, layers))
    return (
        join_lookup(
            requests.select("plan_id", "activity_start"),
            hits,
            surroundings.at(col("activity_start")),
        )
        .filter(col("ord").isNotNull())
        .select("plan_id", "lookup", "ord", *fields, "distance_km")
    )


def find_track_restrictions(
    files: DataFrame, features: DataFrame, buffer_km: float = access.PROXIMITY_KM
) -> DataFrame:
    """Count the ``features`` whose line is within ``buffer_km`` of the track, per GPX file and access ``code``.

    ``crossed`` counts those the track intersects. ``first_point`` is the position by which the track first comes
    within range of any, and ``nearest_km`` is the minimum distance. Gaps between track segments are excluded.
    """
    restrictions = access.assign_access_codes(features)
    nearby = steps_near_lines(
        tracks.steps_with_segment_starts(files),
        build_feature_shapes(restrictions),
        buffer_km,
    )
    by_feature = nearby.groupBy("gpx_path", "shape_id").agg(
        F.min("position").alias("position"), F.min("distance_km").alias("distance_km")
    )
    return (
        join_lookup(
            by_feature,
            restrictions.select("feature_id", "code"),
            {"feature_id": col("shape_id")},
        )
        .groupBy("gpx_path", "code")
        .agg(
            count("*").alias("features"),
            count_if(to_millimetres(col("distance_km")) == 0).alias("crossed"),
            F.min("position").alias("first_point"),
            F.min("distance_km").alias("nearest_km"),
        )
    )


def measure_protected_area_overlap(
    files: DataFrame, features: DataFrame, crowding: Crowding = Crowding()
) -> DataFrame:
    """Return ``inside_km`` and the total ``track_km`` for each GPX file and protected area it passes through.

    Elevation is ignored. Sections traversed twice count twice, and overlapping areas each count in full.
    """
    steps = arcs.with_arc(tracks.step_endpoints(files), col("previous"), col("point"))
    steps = staged(steps.drop("previous", "point"))
    areas = features.filter(surroundings.protected_areas().where)
    overlaps = Rings(build_feature_shapes(areas), crowding).lengths_inside(
        steps, "gpx_path"
    )
    overlaps = overlaps.filter(col("inside_km") >= MIN_INSIDE_KM).withColumnRenamed(
        "shape_id", "feature_id"
    )
    lengths = steps.groupBy("gpx_path").agg(
        (F.sum(arcs.arc_from_columns().angle()) * EARTH_RADIUS_KM).alias("track_km")
    )
    with_names = join_lookup(
        overlaps, areas.select("feature_id", "name"), {"feature_id": col("feature_id")}
    )
    with_lengths = join_lookup(with_names, lengths, {"gpx_path": col("gpx_path")})
    return with_lengths.select(
        "gpx_path", "feature_id", "name", "inside_km", "track_km"
    )
