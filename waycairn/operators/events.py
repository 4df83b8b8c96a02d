"""Stage events: progress messages on topics of the form ``<prefix>/plan/<plan_id>/<stage>``."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    octet_length,
    percentile_approx,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    unhex,
    unix_micros,
    when,
)

from waycairn.functions.arrays import array_of_non_null
from waycairn.functions.numbers import format_plain_decimal
from waycairn.functions.payloads import is_json_object
from waycairn.functions.times import utc_hour_start
from waycairn.operators import advice
from waycairn.operators.dossiers import DRAFT

TOPIC_PREFIX = "outing"
MALFORMED = "(malformed)"
# Placeholder plan ID that a stage publishes under when it cannot identify the plan.
UNKNOWN_PLAN = "unknown"

# The topic patterns each agent subscribes to; * matches any plan ID.
SUBSCRIPTIONS = {
    "weather_agent": ["outing/plan/*/request"],
    "geo_access_agent": ["outing/plan/*/request"],
    "route_agent": ["outing/plan/*/request"],
    "heritage_agent": ["outing/plan/*/request"],
    "recommend_agent": ["outing/plan/*/route", "outing/plan/*/weather"],
    "dossier_agent": [
        "outing/plan/*/recommend",
        "outing/plan/*/access",
        "outing/plan/*/culture",
    ],
    "governance_agent": ["outing/plan/*/hitl_decision"],
}

# The upstream stages that must finish before each downstream step can start.
REQUIRED_STAGES = {
    "recommend": ("route", "weather"),
    "compose": ("recommend", "access", "culture"),
}

# Approximate quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000


def _is_well_formed(prefix: str) -> Column:
    return col("topic").rlike(rf"\A{re.escape(prefix)}/plan/[^/]+/[^/]+\z")


def _topic_parts() -> dict[str, Column]:
    topic_suffix = substring_index("topic", "/", -2)
    return {
        "plan_id": substring_index(topic_suffix, "/", 1),
        "stage": substring_index("topic", "/", -1),
    }


def with_topic_parts(events: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Add ``plan_id`` and ``stage``; both are null if the topic is malformed or has a different prefix."""
    return events.withColumns(
        {
            name: when(_is_well_formed(prefix), part)
            for name, part in _topic_parts().items()
        }
    )


def plan_events(events: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Filter to events with a well-formed topic and add ``plan_id`` and ``stage``."""
    return events.filter(_is_well_formed(prefix)).withColumns(_topic_parts())


def build_progress_events(plans: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Build a ``topic, message`` row for each stage of each plan. Plans must be enriched and have risk flags."""

    def build_event(
        stage: str, condition: Column = lit(True), **fields: Column
    ) -> Column:
        template = "{" + ", ".join(f'"{name}": %s' for name in fields) + "}"
        topic = concat(lit(f"{prefix}/plan/"), col("plan_id"), lit(f"/{stage}"))
        message = format_string(template, *fields.values())
        return when(condition, struct(topic.alias("topic"), message.alias("message")))

    def quote(value: Column | str) -> Column:
        return concat(lit('"'), lit(value), lit('"'))

    transport_options = col("transport")
    has_advice = advice.has_advice_inputs()
    modes = format_string(
        "[%s]", concat_ws(", ", transform(transport_options["travel_mode"], quote))
    )
    events = array_of_non_null(
        build_event(
            "route",
            distance_km=format_plain_decimal(col("route.distance_km")),
            source=quote(col("route.source")),
        ),
        build_event(
            "weather",
            source=quote(col("weather.source")),
            is_forecast=col("weather.is_forecast"),
        ),
        build_event("access", count=size("access_notes")),
        build_event(
            "culture",
            pois=size("place_facts.pois"),
            species=size("place_facts.species"),
        ),
        build_event("transport", array_size(transport_options) > 0, modes=modes),
        build_event(
            "transport_error",
            transport_options.isNull(),
            error=quote("The way to the start has no coordinates."),
        ),
        build_event(
            "recommend_error", ~has_advice, error=quote(advice.NO_ADVICE_MESSAGE)
        ),
        build_event(
            "recommend", flags=when(has_advice, size("risk_flags")).otherwise(0)
        ),
        build_event(
            "compose_warning",
            ~has_advice,
            reason=quote("The dossier carries no advice."),
        ),
        build_event("compose", status=quote(DRAFT)),
    )
    return plans.select(inline(events))


def deliveries(
    events: DataFrame,
    subscriptions: Mapping[str, Sequence[str]] = SUBSCRIPTIONS,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Fan out each event to one row per matching subscriber. ``*`` matches exactly one non-empty topic level."""

    def matches_topic(patterns: Sequence[str]) -> Column:
        alternatives = (
            "/".join(
                "[^/]+" if level == "*" else re.escape(level)
                for level in pattern.split("/")
            )
            for pattern in patterns
        )
        return col("topic").rlike(rf"\A(?:{'|'.join(alternatives)})\z")

    subscribers = array_of_non_null(
        *(
            when(matches_topic(patterns), name)
            for name, patterns in subscriptions.items()
            if patterns
        )
    )
    return with_topic_parts(events, prefix).select(
        explode(subscribers).alias("subscriber"), "plan_id", "stage", "message", "ts"
    )


def compute_readiness(
    events: DataFrame, dependencies: Mapping[str, Sequence[str]] = REQUIRED_STAGES
) -> DataFrame:
    """Compute each plan's ``missing_stages``, plus ``<step>_ready`` and ``<step>_at`` for each downstream step.

    The only state is each required stage's earliest timestamp, so event order and duplicates have no effect.
    """
    stages = sorted({stage for upstream in dependencies.values() for stage in upstream})
    first_seen_at = {
        stage: F.min(when(col("stage") == stage, col("ts"))) for stage in stages
    }
    columns = []
    for step, upstream in dependencies.items():
        timestamps = array_of_non_null(*(first_seen_at[stage] for stage in upstream))
        is_ready = size(timestamps) == len(upstream)
        columns += [
            is_ready.alias(f"{step}_ready"),
            when(is_ready, array_max(timestamps)).alias(f"{step}_at"),
        ]
    missing_stages = array_of_non_null(
        *(when(first_seen_at[stage].isNull(), stage) for stage in stages)
    )
    return (
        plan_events(events)
        .groupBy("plan_id")
        .agg(*columns, missing_stages.alias("missing_stages"))
    )


def count_event_deliveries(events: DataFrame) -> DataFrame:
    """Count the deliveries (``copies``) of each distinct event by ``digest``, with its hour, stage and ``readable`` flag."""
    # Length-prefix the topic to keep the key unambiguous. An empty message adds a separator; a null one does not.
    dedup_key = concat_ws(
        " ", unix_micros("ts"), octet_length("topic"), "topic", "message"
    )
    hashed_events = with_topic_parts(events).select(
        unhex(sha2(dedup_key, 256)).alias("digest"),
        utc_hour_start(col("ts")).alias("hour_start"),
        coalesce("stage", lit(MALFORMED)).alias("stage"),
        is_json_object(col("message")).alias("readable"),
    )
    return hashed_events.groupBy(*hashed_events.columns).agg(count("*").alias("copies"))


def summarize_hourly_health(delivery_counts: DataFrame) -> DataFrame:
    """Count ``deliveries``, distinct ``events`` and distinct ``unreadable`` events per hour and stage.

    ``delivery_counts`` may contain ``count_event_deliveries`` output from any number of batches.
    """
    return (
        delivery_counts.groupBy("digest", "hour_start", "stage", "readable")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("hour_start", "stage")
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("events"),
            count_if(~col("readable")).alias("unreadable"),
        )
    )


def compute_stage_latency(events: DataFrame) -> DataFrame:
    """Compute each stage's plan count and its p50, p95, p99 and maximum latency in seconds since the request."""
    earliest_events = (
        plan_events(events)
        .filter(col("plan_id") != UNKNOWN_PLAN)
        .groupBy("plan_id", "stage")
        .agg(F.min(unix_micros("ts")).alias("micros"))
    )
    is_request = col("stage") == "request"
    request_micros = F.min(when(is_request, col("micros"))).over(
        Window.partitionBy("plan_id")
    )
    latencies = earliest_events.withColumn(
        "seconds", (col("micros") - request_micros) / 1e6
    )
    quantiles = percentile_approx("seconds", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        latencies.filter(~is_request & col("seconds").isNotNull())
        .groupBy("stage")
        .agg(
            count("*").alias("plans"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50_s", "p95_s", "p99_s"))
            ),
            F.max("seconds").alias("max_s"),
        )
    )
