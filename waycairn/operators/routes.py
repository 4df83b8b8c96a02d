"""Select each plan's route: its uploaded track, falling back to the router's path, then to a straight line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from waycairn.functions.geo import distance_km
from waycairn.functions.numbers import round_exact
from waycairn.functions.text import null_if_empty
from waycairn.operators.relational import join_nullable_lookup
from waycairn.operators.tracks import LOOP_KM

SERVICES = ("route",)

# Route sources: an uploaded track, the router, and estimates for when routing failed or was never requested.
SOURCE_TRACK = "user_gpx"
SOURCE_ROUTER = "openrouteservice"
SOURCE_ROUTING_FALLBACK = "estimate"
SOURCE_STRAIGHT_LINE = "straight-line-estimate"

DEFAULT_START_LABEL = "Start point"
MEETING_HINT = "The car park or stop closest to the start"

_METRIC_FIELDS = ("distance_km", "ascent_m", "descent_m", "point_count")


def with_route(requests: DataFrame, track_summaries: DataFrame) -> DataFrame:
    """Add ``route`` to requests, which must already include their latest replies from ``SERVICES``."""
    tracks = track_summaries.filter("readable").select(
        "gpx_path", struct(*_METRIC_FIELDS, "is_loop").alias("track")
    )
    track = col("track")
    reply = col("route_reply")
    straight_km = col("straight_km")
    straight_metrics = struct(
        round_exact(straight_km, 2).alias("distance_km"),
        lit(0.0).alias("ascent_m"),
        lit(0.0).alias("descent_m"),
        lit(0).cast("bigint").alias("point_count"),
    )
    start_label = coalesce(
        null_if_empty(col("activity_start.label")), lit(DEFAULT_START_LABEL)
    )

    def build_route(source: str, metrics: Column, is_loop: Column) -> Column:
        return struct(
            lit(source).alias("source"),
            *(metrics[name].alias(name) for name in _METRIC_FIELDS),
            is_loop.alias("is_loop"),
            array(lit(MEETING_HINT), start_label).alias("meeting_points"),
        )

    selected_route = (
        when(track.isNotNull(), build_route(SOURCE_TRACK, track, track["is_loop"]))
        .when(
            reply["answer"].isNotNull(),
            build_route(SOURCE_ROUTER, reply["answer"], straight_km < LOOP_KM),
        )
        .when(
            reply.isNotNull(),
            build_route(SOURCE_ROUTING_FALLBACK, straight_metrics, lit(False)),
        )
        .otherwise(
            build_route(SOURCE_STRAIGHT_LINE, straight_metrics, straight_km < LOOP_KM)
        )
    )
    return (
        join_nullable_lookup(
            requests, tracks, "gpx_path", col("gpx_path"), spread_by=col("plan_id")
        )
        .withColumn(
            "straight_km", distance_km(col("activity_start"), col("activity_end"))
        )
        .withColumn("route", selected_route)
        .drop("track", "straight_km")
    )
