"""Streaming jobs for stage events: publishing, routing to agents, readiness tracking and health monitoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, current_timestamp, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from waycairn.functions.times import utc_date, utc_hour_start
from waycairn.operators import advice, events
from waycairn.operators.dossiers import LookupTables, enrich
from waycairn.schemas import RAW_SCHEMAS
from waycairn.sources.scratch import staged, stage_with_metrics
from waycairn.sources.warehouse import TableSpec, Warehouse
from waycairn.streaming.sinks import LiveTable, for_each_batch, start

PUBLISHED_EVENTS = TableSpec(
    "stage_event", f"{RAW_SCHEMAS['stage_events']}, batch_id bigint", key=("topic",)
)
STAGE_HEALTH = TableSpec(
    "stage_health",
    "hour_start timestamp, stage string, deliveries bigint, events bigint, unreadable bigint",
    key=("hour_start", "stage"),
)
EVENT_COUNTS = TableSpec(
    "stage_event_tally",
    "digest binary, hour_start timestamp, stage string, readable boolean, copies bigint, batch_id bigint, week date",
    key=("digest", "batch_id"),
    partition_by="week",
)
_DELIVERY_SCHEMA = (
    "plan_id string, stage string, message string, ts timestamp, subscriber string"
)

Stages = Mapping[str, Sequence[str]]


def publish_progress(
    warehouse: Warehouse,
    requests: DataFrame,
    lookups: LookupTables,
    every: str | None = None,
) -> StreamingQuery:
    """Build plans from incoming requests and append one event per plan and stage to ``PUBLISHED_EVENTS``."""
    events_table, lookups = warehouse.table(PUBLISHED_EVENTS), lookups.prepared()

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        plans = advice.with_risk_flags(enrich(staged(batch), lookups))
        events_df = events.build_progress_events(plans).withColumns(
            {"ts": current_timestamp(), "batch_id": lit(batch_id)}
        )
        events_table.insert_new(events_df, among=col("batch_id") == batch_id)

    return for_each_batch(requests, publish_batch, events_table.home, every)


def route_to_agents(
    warehouse: Warehouse,
    stage_events: DataFrame,
    subscriptions: Mapping[str, Sequence[str]] = events.SUBSCRIPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Deliver each event exactly once to the partition of every agent that subscribes to it."""
    writer = events.deliveries(stage_events, subscriptions).writeStream.partitionBy(
        "subscriber"
    )
    inbox_path = _get_inbox_path(warehouse)
    return start(
        writer.format("parquet").option("path", f"{inbox_path}/rows"), inbox_path, every
    )


def read_deliveries(warehouse: Warehouse, subscriber: str | None = None) -> DataFrame:
    """Read the committed deliveries, optionally filtered to one ``subscriber``."""
    df = warehouse.spark.read.schema(_DELIVERY_SCHEMA).parquet(
        f"{_get_inbox_path(warehouse)}/rows"
    )
    return df if subscriber is None else df.filter(col("subscriber") == subscriber)


def _get_inbox_path(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/agent_inbox"


def readiness_table(
    warehouse: Warehouse, required: Stages = events.REQUIRED_STAGES
) -> LiveTable:
    """Return the live table that ``track_readiness`` maintains."""
    step_columns = "".join(
        f"{step}_ready boolean, {step}_at timestamp, " for step in required
    )
    columns = f"plan_id string, {step_columns}missing_stages array<string>"
    return LiveTable(warehouse, TableSpec("plan_readiness", columns, key=("plan_id",)))


def track_readiness(
    warehouse: Warehouse,
    stage_events: DataFrame,
    required: Stages = events.REQUIRED_STAGES,
    every: str | None = None,
) -> StreamingQuery:
    """Track which plans have the ``required`` stages for each downstream step."""
    return readiness_table(warehouse, required).follow(
        events.compute_readiness(stage_events, required), every
    )


def monitor_stages(
    warehouse: Warehouse, stage_events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts per stage in the ``STAGE_HEALTH`` live table.

    Events are counted no matter how late they arrive, so a state store would grow without bound.
    Counts are stored in a table partitioned by week instead, and each batch recomputes only the affected hours.
    """
    counts_table = warehouse.table(EVENT_COUNTS)
    week = trunc(utc_date(col("hour_start")), "week")

    def recompute_health(batch: DataFrame, batch_id: int) -> DataFrame:
        hours = batch.select(utc_hour_start(col("ts")).alias("hour_start")).distinct()
        hours, metrics = stage_with_metrics(hours, weeks=collect_set(week))
        week_filter = col("week").isin(list(metrics["weeks"]))
        batch_counts = events.count_event_deliveries(batch).withColumns(
            {"batch_id": lit(batch_id), "week": week}
        )
        counts_table.insert_new(
            batch_counts, among=week_filter & (col("batch_id") == batch_id)
        )
        return events.summarize_hourly_health(
            counts_table.read()
            .filter(week_filter)
            .join(hours, "hour_start", "left_semi")
        )

    return LiveTable(warehouse, STAGE_HEALTH).follow(
        stage_events, every, recompute_health
    )
