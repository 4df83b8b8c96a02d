"""Parse GPX recordings into points, steps and route summaries.

Each document is a single row, so its points are paired and aggregated in the task that parsed it.
Computing a summary never shuffles individual points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    rint,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from waycairn.functions.geo import distance_km
from waycairn.functions.numbers import round_exact
from waycairn.operators.relational import broadcast_if_small, spread
from waycairn.sources.gpx import limit_parser_batch_size, parse_track_points
from waycairn.sources.scratch import staged

# A track is a loop if its start and end are closer than this.
LOOP_KM = 0.3

STEP_MEASURES = ("length_m", "climb_m", "drop_m")


def _pair_consecutive_points(files: DataFrame) -> DataFrame:
    """Return a ``pair`` of each ``point`` and the ``previous`` one in its file, with a 0-based ``index``."""
    parsed = spread(files.select("gpx_path", "gpx_xml")).withColumn(
        "points", parse_track_points(col("gpx_xml"))
    )
    shifted = F.slice(array_prepend("points", lit(None)), 1, array_size("points"))
    pairs = arrays_zip(col("points").alias("point"), shifted.alias("previous"))
    return parsed.select("gpx_path", posexplode_outer(pairs).alias("index", "pair"))


def step_endpoints(files: DataFrame) -> DataFrame:
    """Return each step from ``previous`` to ``point`` within a segment, with the point's ``position`` in the file."""
    steps = _pair_consecutive_points(files).filter(col("pair.point.pt") > 0)
    return steps.select("gpx_path", (col("index") + 1).alias("position"), "pair.*")


def steps_with_segment_starts(files: DataFrame) -> DataFrame:
    """Return ``step_endpoints`` plus a zero-length step at each segment start, so single-point segments are kept."""
    point = col("pair.point")
    previous = when(point["pt"] > 0, col("pair.previous")).otherwise(point)
    position = (col("index") + 1).cast("bigint")
    return (
        _pair_consecutive_points(files)
        .filter(point.isNotNull())
        .select(
            "gpx_path",
            position.alias("position"),
            previous.alias("previous"),
            point.alias("point"),
        )
    )


def points_with_step_metrics(files: DataFrame) -> DataFrame:
    """Return each point with its 1-based ``position`` in the file and the metrics of the step ending at it.

    The metrics are the distance, ascent and descent in metres from the segment's previous point. Missing
    elevations are treated as flat. An unreadable file produces one row of nulls.
    """
    point = col("pair.point")
    previous = when(point["pt"] > 0, col("pair.previous"))
    horizontal_m = distance_km(previous, point) * 1000
    vertical_m = coalesce(point["ele"] - previous["ele"], lit(0.0))
    return _pair_consecutive_points(files).select(
        "gpx_path",
        (col("index") + 1).cast("bigint").alias("position"),
        "pair.point.*",
        sqrt(horizontal_m**2 + vertical_m**2).alias("length_m"),
        when(vertical_m > 0, vertical_m).otherwise(0.0).alias("climb_m"),
        when(vertical_m < 0, -vertical_m).otherwise(0.0).alias("drop_m"),
    )


def track_points(files: DataFrame) -> DataFrame:
    """Return the points of all readable files."""
    return (
        points_with_step_metrics(files)
        .filter(col("position").isNotNull())
        .drop(*STEP_MEASURES)
    )


def track_steps(files: DataFrame) -> DataFrame:
    """Return the metrics of the step ending at each point. Steps never cross segment boundaries."""
    return (
        points_with_step_metrics(files)
        .filter(col("pt") > 0)
        .select("gpx_path", "trk", "seg", "pt", *STEP_MEASURES)
    )


def track_summaries(files: DataFrame) -> DataFrame:
    """Return a staged summary of each file: whether it is ``readable`` and, if so, its metrics and endpoints."""
    with limit_parser_batch_size(files.sparkSession):
        return staged(summarize_points(points_with_step_metrics(files)))


def get_referenced_summaries(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return summaries covering the ``gpx_path`` values in ``df``.

    ``tracks`` holds either precomputed summaries or raw files. Only files referenced by ``df`` are parsed.
    """
    if "gpx_xml" not in tracks.columns:
        return tracks
    referenced_paths = broadcast_if_small(df.select("gpx_path").dropna().distinct())
    return track_summaries(tracks.join(referenced_paths, "gpx_path", "left_semi"))


def summarize_points(points: DataFrame) -> DataFrame:
    """Aggregate the output of ``points_with_step_metrics`` into one row per file, as in ``track_summaries``."""
    totals = points.groupBy("gpx_path").agg(
        F.max("position").alias("point_count"),
        *(F.sum(name).alias(name) for name in STEP_MEASURES),
        *(
            agg_func(axis, "position").alias(f"{end}_{axis}")
            for end, agg_func in (("start", min_by), ("end", max_by))
            for axis in ("lat", "lon")
        ),
    )
    is_readable = col("point_count").isNotNull()

    def round_to_metres(col_name: str) -> Column:
        # Round to millimetres first so accumulated floating-point error cannot affect the final tie-break.
        return when(is_readable, rint(round_exact(col(col_name), 3)))

    return totals.select(
        "gpx_path",
        is_readable.alias("readable"),
        "point_count",
        when(is_readable, round_exact(zeroifnull("length_m") / 1000, 2)).alias(
            "distance_km"
        ),
        round_to_metres("climb_m").alias("ascent_m"),
        round_to_metres("drop_m").alias("descent_m"),
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        (distance_km(endpoint("start"), endpoint("end")) < LOOP_KM).alias("is_loop"),
    )


def endpoint(end: str) -> Column:
    """Return a summary's ``start`` or ``end`` as a struct of ``lat`` and ``lon``."""
    return struct(col(f"{end}_lat").alias("lat"), col(f"{end}_lon").alias("lon"))
