"""Streaming queries. Each job runs until it has processed all available data in its raw table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from waycairn.functions.arrays import joined
from waycairn.operators.curation import PLACE_KEY
from waycairn.operators.events import compute_stage_latency
from waycairn.plans.audit import AuditTrail
from waycairn.plans.intake import ACCEPTED_FORMS, QUARANTINE
from waycairn.plans.planning import DOSSIERS
from waycairn.queries.places import gold_columns
from waycairn.queries.planning import dossier_overview, read_lookups
from waycairn.sources.raw import RawTables
from waycairn.sources.warehouse import Warehouse
from waycairn.streaming import audit, events, places, submissions
from waycairn.streaming.composer import DossierComposer
from waycairn.streaming.governance import GovernanceAgent
from waycairn.streaming.sinks import LiveTable
from waycairn.streaming.stalls import StallMonitor


def stream_publish_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan requests as they arrive, and return the published progress events."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events.publish_progress(
        warehouse, raw.stream("plan_requests"), read_lookups(raw)
    ).awaitTermination()
    return warehouse.table(events.PUBLISHED_EVENTS).read().drop("batch_id")


def stream_submissions_to_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, geocode, plan and audit forms as they arrive, and return each form's outcome."""
    return _run_submission_stream(RawTables(spark, data_dir))


def stream_submissions_with_fuzzy_matching(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Like ``stream_submissions_to_dossiers``, but resolve misspelt place names to their closest fuzzy match."""
    return _run_submission_stream(RawTables(spark, data_dir), forgive_typos=True)


def _run_submission_stream(raw: RawTables, forgive_typos: bool = False) -> DataFrame:
    warehouse = Warehouse.scratch(raw.spark)
    forms = raw.stream("intake_forms")
    phrases = raw.read("phrases")
    # These plans are new, so they have no service replies yet.
    lookups = replace(
        read_lookups(raw), service_replies=raw.read("service_replies").limit(0)
    )
    submissions.plan_submissions(
        warehouse, forms, lookups, phrases, forgive_typos=forgive_typos
    ).awaitTermination()

    accepted = (
        warehouse.table(ACCEPTED_FORMS)
        .read()
        .join(warehouse.table(DOSSIERS).read(), "plan_id")
    )
    drafts = accepted.select(
        *("form_id", lit(None).cast("string").alias("error"), "status", "plan_id"),
        *(
            "inputs.activity_type",
            "inputs.activity_date",
            col("inputs.activity_start.label").alias("start_label"),
        ),
        "resolved",
        *dossier_overview(
            "route_source",
            "distance_km",
            "weather_source",
            "litres",
            "car_km",
            "access_codes",
        ),
        *dossier_overview("pois", "species", "checklist", "risk_codes"),
    )
    quarantined = (
        warehouse.table(QUARANTINE)
        .read()
        .select("form_id", "error", lit("quarantined").alias("status"))
    )
    return drafts.unionByName(quarantined, allowMissingColumns=True)


def stream_route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each stage event to its subscribers, and return all deliveries."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events.route_to_agents(warehouse, raw.stream("stage_events")).awaitTermination()
    return events.read_deliveries(warehouse).select(
        "subscriber", "plan_id", "stage", "message", "ts"
    )


def stream_plan_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which plans have completed the stages required for advice and composition."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events.track_readiness(warehouse, raw.stream("stage_events")).awaitTermination()
    return (
        events.readiness_table(warehouse)
        .read()
        .withColumn("missing_stages", joined(col("missing_stages")))
    )


def stream_stalled_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans not composed within a minute of their first event, with the stages they were waiting for."""
    monitor = StallMonitor(Warehouse.scratch(spark), limit_seconds=60)
    monitor.watch(RawTables(spark, data_dir).stream("stage_events")).awaitTermination()
    monitor.finish()
    return monitor.stalled().withColumn("waiting_for", joined(col("waiting_for")))


def stream_dossiers_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compose each plan's draft from parts published within 40 seconds of its request, with fallbacks for missing parts."""
    composer = DossierComposer(Warehouse.scratch(spark), wait_seconds=40)
    composer.compose(
        RawTables(spark, data_dir).stream("stage_events")
    ).awaitTermination()
    composer.finish()
    return composer.drafts().withColumn("missing_parts", joined(col("missing_parts")))


def stream_stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly deliveries, distinct events and unreadable messages per stage."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events.monitor_stages(warehouse, raw.stream("stage_events")).awaitTermination()
    return LiveTable(warehouse, events.STAGE_HEALTH).read()


def approximate_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail latency from a request to each later stage, over all events to date."""
    return compute_stage_latency(RawTables(spark, data_dir).read("stage_events"))


def stream_plan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each plan's current review status from the audit event stream."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    audit.track_status(warehouse, raw.stream("audit_log")).awaitTermination()
    return LiveTable(warehouse, audit.PLAN_STATUS).read()


def stream_audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending events to the global hash chain as they arrive, and return the new entries."""
    raw = RawTables(spark, data_dir)
    trail = AuditTrail(Warehouse.scratch(spark))
    trail.adopt(raw.read("audit_log"))
    audit.start_audit_chain_stream(
        trail.warehouse, raw.stream("audit_log")
    ).awaitTermination()
    return trail.sealed_here().select(
        "event_id", "plan_id", "action", "ts", "seq", "prev_hash", "hash"
    )


def stream_decisions_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid review decision to its plan's hash chain as it arrives, and return the ledger."""
    raw = RawTables(spark, data_dir)
    agent = GovernanceAgent(Warehouse.scratch(spark), raw.read("plan_requests"))
    agent.follow(raw.stream("stage_events")).awaitTermination()
    note = from_json("payload", "note string")["note"].alias("note")
    return agent.chains.read().select(
        "plan_id", "ts", "action", note, "actor", "event_id", "seq", "prev_hash", "hash"
    )


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw responses into gold as they arrive, and return the resulting places."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    places.merge_into_gold(warehouse, raw.stream("place_responses")).awaitTermination()
    return (
        LiveTable(warehouse, places.LIVE_GOLD)
        .read()
        .select(*PLACE_KEY, *gold_columns(), "first_run", "last_run")
    )
