"""Access restrictions and barriers, as codes such as ``access=private`` and ``barrier=gate``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)

from waycairn.functions.arrays import coalesce_array, array_of_non_null
from waycairn.functions.text import map_lookup
from waycairn.operators.relational import salted_join
from waycairn.operators.spatial import within_radius
from waycairn.sources.scratch import staged

# Values of the OSM ``access`` and ``barrier`` tags that produce an access note.
RESTRICTIONS = ("private", "no", "permit")
BARRIERS = ("gate", "lift_gate", "bollard")

MAP_SOURCE = "OpenStreetMap"
NONE_FOUND = "none_found"
UNAVAILABLE = "unavailable"
PROXIMITY_KM = 0.1

_NOTES = {
    "access=private": "A private way is mapped nearby; ask before using it.",
    "access=no": "A way that is closed to the public is mapped nearby.",
    "access=permit": "A way that needs a permit is mapped nearby.",
    "barrier=gate": "Expect a gate nearby.",
    "barrier=lift_gate": "Expect a lift gate nearby.",
    "barrier=bollard": "Expect a bollard nearby.",
    NONE_FOUND: "The map shows nothing that limits access, but it may be incomplete.",
    UNAVAILABLE: "The map could not be consulted, so access is unchecked.",
}


def access_codes(access: Column, barrier: Column) -> Column:
    """Return the codes for a map element's access and barrier tags, restriction first."""
    return array_of_non_null(
        when(access.isin(*RESTRICTIONS), concat(lit("access="), access)),
        when(barrier.isin(*BARRIERS), concat(lit("barrier="), barrier)),
    )


def access_notes(codes_per_element: Column) -> Column:
    """Return one note per distinct code, in order of first occurrence. The result is never empty.

    Map data cannot prove that a way is open, so finding no restrictions is ``uncertain``. A null
    input means the source failed and produces the ``unavailable`` note instead.
    """
    codes = array_distinct(flatten(codes_per_element))
    codes_or_fallback = coalesce(
        when(array_size(codes) == 0, lit([NONE_FOUND])).otherwise(codes),
        lit([UNAVAILABLE]),
    )

    def build_note(code: Column) -> Column:
        certainty = when(code.isin(NONE_FOUND, UNAVAILABLE), "uncertain").otherwise(
            "likely"
        )
        return struct(
            code.alias("code"),
            certainty.alias("certainty"),
            map_lookup(code, _NOTES).alias("note"),
            lit(MAP_SOURCE).alias("source"),
        )

    return transform(codes_or_fallback, build_note)


def assign_access_codes(features: DataFrame) -> DataFrame:
    """Explode nodes and ways into one row per access ``code``. Barrier codes apply only to nodes."""
    kind, tags = col("kind"), col("tags")
    codes = access_codes(tags["access"], when(kind == "node", tags["barrier"]))
    return features.filter(kind.isin("node", "way")).withColumn("code", explode(codes))


def summarize_access_along_tracks(
    points: DataFrame, features: DataFrame, radius_km: float = PROXIMITY_KM
) -> DataFrame:
    """Return the nearby feature count, first matching point and minimum distance per track and code.

    Only features with an access code are joined. Coordinates are deduplicated within and across tracks
    before the spatial join, and each matches a feature once, at the feature's nearest vertex.
    """
    vertices = concat(array(struct("lat", "lon")), coalesce_array(col("outline")))
    obstacles = assign_access_codes(features).select(
        "feature_id", "code", inline(vertices).alias("at_lat", "at_lon")
    )
    visits = points.groupBy("gpx_path", "lat", "lon").agg(
        F.min("position").alias("position")
    )
    location_counts = staged(visits.groupBy("lat", "lon").agg(count("*").alias("size")))
    matches = (
        within_radius(obstacles, location_counts.drop("size"), radius_km)
        .groupBy("lat", "lon", "code", "feature_id")
        .agg(F.min("distance_km").alias("distance_km"))
    )
    return (
        salted_join(
            visits, matches, ["lat", "lon"], spread_by="gpx_path", sizes=location_counts
        )
        .groupBy("gpx_path", "code")
        .agg(
            count_distinct("feature_id").alias("features"),
            F.min("position").alias("first_point"),
            F.min("distance_km").alias("nearest_km"),
        )
    )
