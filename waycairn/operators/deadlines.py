"""Evaluate each plan's stage events against a deadline. Duplicates and row order do not affect the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    size,
    struct,
    when,
)

from waycairn.functions.arrays import array_of_non_null
from waycairn.functions.payloads import is_json_object, read_json, variant_as_string
from waycairn.operators.events import UNKNOWN_PLAN, plan_events
from waycairn.operators.relational import join_lookup, with_computed

REQUEST, COMPOSE = "request", "compose"
# The stages that publish a dossier part, mapped to the fields parsed from their messages.
PART_SCHEMAS = {
    "access": "count: bigint",
    "culture": "pois: bigint, species: bigint",
    "recommend": "flags: bigint",
    "route": "distance_km: double, source: variant",
    "weather": "source: variant, is_forecast: boolean",
}


def seconds(num_seconds: float) -> Column:
    """Return an interval that can be added to a timestamp."""
    return expr(f"INTERVAL {round(num_seconds * 1e6)} MICROSECONDS")


def get_progress_steps(events: DataFrame) -> DataFrame:
    """Return ``plan_id, stage, ts`` for request, dossier part and compose events."""
    return _filter_known_plan_events(events, REQUEST, COMPOSE, *PART_SCHEMAS).select(
        "plan_id", "stage", "ts"
    )


def detect_stalled_plans(steps: DataFrame, timeout_seconds: float) -> DataFrame:
    """Flag each plan as ``stalled`` if it was not composed within ``timeout_seconds`` of its first step.

    ``waiting_for`` lists the parts still missing at the deadline, and ``overdue_events`` counts the
    distinct steps after it.
    """
    stage, ts = col("stage"), col("ts")
    is_on_time = ts <= col("opened_at") + seconds(timeout_seconds)
    start_times = steps.groupBy("plan_id").agg(F.min(ts).alias("opened_at"))

    def is_missing(stage_name: str) -> Column:
        return ~bool_or(is_on_time & (stage == stage_name))

    return (
        join_lookup(
            steps.select("plan_id", "stage", "ts").distinct(),
            start_times,
            {"plan_id": col("plan_id")},
        )
        .groupBy("plan_id", "opened_at")
        .agg(
            F.max(when(is_on_time, ts)).alias("last_progress_at"),
            array_of_non_null(
                *(when(is_missing(part), part) for part in PART_SCHEMAS)
            ).alias("waiting_for"),
            count_if(~is_on_time).alias("overdue_events"),
            F.min(when(stage == COMPOSE, ts)).alias("composed_at"),
            is_missing(COMPOSE).alias("stalled"),
        )
    )


def get_request_and_part_events(events: DataFrame) -> DataFrame:
    """Return ``plan_id, stage, ts, message`` for requests and for parts whose message is a JSON object."""
    is_valid = (col("stage") == REQUEST) | is_json_object(col("message"))
    return (
        _filter_known_plan_events(events, REQUEST, *PART_SCHEMAS)
        .filter(is_valid)
        .select("plan_id", "stage", "ts", "message")
    )


def assemble_drafts(events: DataFrame, timeout_seconds: float) -> DataFrame:
    """Build one draft per requested plan from the earliest event for each part.

    Only events up to ``timeout_seconds`` after the plan's first request are used. A missing part is listed
    in ``missing_parts`` and its fields are null (0 for ``access_count`` and ``flags``). Advice requires
    route and weather, so the ``recommendation`` is skipped if either is missing.
    """
    stage = col("stage")
    ts = col("ts")
    deadline = col("requested_at") + seconds(timeout_seconds)
    request_times = (
        events.filter(stage == REQUEST)
        .groupBy("plan_id")
        .agg(F.min(ts).alias("requested_at"))
    )
    earliest_parts = (
        join_lookup(events, request_times, {"plan_id": col("plan_id")})
        .filter(ts.between(col("requested_at"), deadline))
        .groupBy("plan_id", "requested_at")
        .agg(
            *(
                F.min(when(stage == part, struct("ts", "message"))).alias(part)
                for part in PART_SCHEMAS
            )
        )
    )
    parsed_parts = (
        read_json(col(part)["message"], f"struct<{fields}>").alias(part)
        for part, fields in PART_SCHEMAS.items()
    )
    missing_parts = array_of_non_null(
        *(when(col(part).isNull(), part) for part in PART_SCHEMAS)
    )
    last_part_at = greatest(*(col(part)["ts"] for part in PART_SCHEMAS))
    recommendation = (
        when(col("route").isNull() | col("weather").isNull(), "skipped")
        .when(col("recommend").isNull(), "not_produced")
        .otherwise("attached")
    )
    return with_computed(earliest_parts, "said", struct(*parsed_parts)).select(
        "plan_id",
        "requested_at",
        when(size(missing_parts) > 0, deadline)
        .otherwise(last_part_at)
        .alias("composed_at"),
        "said.route.distance_km",
        variant_as_string(col("said.route.source")).alias("route_source"),
        variant_as_string(col("said.weather.source")).alias("weather_source"),
        "said.weather.is_forecast",
        when(col("access").isNull(), 0)
        .otherwise(col("said.access.count"))
        .alias("access_count"),
        "said.culture.pois",
        "said.culture.species",
        recommendation.alias("recommendation"),
        when(recommendation == "attached", col("said.recommend.flags"))
        .otherwise(0)
        .alias("flags"),
        missing_parts.alias("missing_parts"),
    )


def _filter_known_plan_events(events: DataFrame, *stages: str) -> DataFrame:
    return plan_events(events).filter(
        (col("plan_id") != UNKNOWN_PLAN) & col("stage").isin(*stages)
    )
