"""Select the places to enrich in a refresh and the raw responses to ingest for them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from waycairn.functions.payloads import read_json
from waycairn.operators.relational import union_all, with_computed
from waycairn.schemas import CALL_FAILED, HTTP_OK, POINT_SCHEMA

DEMAND_DAYS = 7
# A start point this close to the equator is treated as a place name that was never geocoded.
MIN_ABS_LATITUDE = 0.001
NO_RESPONSE = "no response"


def get_listed_places(features: DataFrame) -> DataFrame:
    """Return curated places as ``place, lat, lon``, deduplicated by name, keeping the lowest feature id."""
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    return (
        features.filter(col("listed") & (col("name") != "") & has_coordinates)
        .groupBy(col("name").alias("place"))
        .agg(
            min_by("lat", "feature_id").alias("lat"),
            min_by("lon", "feature_id").alias("lon"),
        )
    )


def demand_events(audit: DataFrame, run_ts: str, days: int = DEMAND_DAYS) -> DataFrame:
    """Return the geocoded start point of each request submitted since ``days`` days before the run."""
    recent = audit.filter(
        (col("action") == "submit_inputs")
        & (col("ts") >= _format_cutoff_timestamp(run_ts, days))
    )
    start = read_json(
        col("payload"),
        f"struct<activity_start: {POINT_SCHEMA}>",
        lambda doc: doc["activity_start"],
    )
    return (
        with_computed(recent, "start", start)
        .select(
            "event_id",
            "ts",
            col("start.label").alias("place"),
            "start.lat",
            "start.lon",
        )
        .filter(
            (col("place") != "") & (F.abs("lat") > MIN_ABS_LATITUDE) & (col("lon") != 0)
        )
        .distinct()
    )


def _format_cutoff_timestamp(run_ts: str, days: int) -> str:
    """Return the lowest-sorting ISO string for the cutoff. Comparing strings allows predicate pushdown."""
    cutoff = datetime.fromisoformat(run_ts) - timedelta(days=days)
    if cutoff.tzinfo:
        cutoff = cutoff.astimezone(UTC).replace(tzinfo=None)
    return cutoff.isoformat(timespec="microseconds").rstrip("0").rstrip(".")


def get_places_to_refresh(listed: DataFrame, demand: DataFrame) -> DataFrame:
    """Return one row per place name, with its listed coordinates or else those of its earliest request."""
    candidates = union_all(
        [
            listed.withColumn("origin", lit("listed")),
            demand.withColumn("origin", lit("demand")),
        ]
    )
    precedence = struct(col("origin") == "demand", "ts", "event_id")
    return (
        candidates.groupBy("place")
        .agg(
            min_by(struct("lat", "lon", "origin"), precedence).alias("chosen"),
            count("event_id").alias("demand_events"),
        )
        .select("place", "chosen.*", "demand_events")
    )


def build_service_calls(places: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Build one service call per place and source, as ``place, lat, lon, source``."""
    return places.select(
        "place", "lat", "lon", explode(lit(list(sources))).alias("source")
    )


def join_captured_responses(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each call to the ``status`` and ``payload`` of its preferred captured response.

    Successes take precedence over failures. Failures are kept unchanged, and a call with no response is
    recorded as failed, so errors remain visible in the bronze layer.
    """
    preference = struct((col("status") == HTTP_OK).alias("ok"), "status", "payload")
    preferred_responses = responses.groupBy("place", "source").agg(
        F.max(preference).alias("answer")
    )
    return calls.join(preferred_responses, ["place", "source"], "left").select(
        *calls.columns,
        coalesce("answer.status", lit(CALL_FAILED)).alias("status"),
        when(col("answer").isNull(), NO_RESPONSE)
        .otherwise(col("answer.payload"))
        .alias("payload"),
    )
