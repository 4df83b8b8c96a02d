"""Queries over ``audit_log``: event bodies, hash chains, verification and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from waycairn.functions.geo import flatten_point
from waycairn.operators.audit import bodies, chain, lineage, verify
from waycairn.plans.audit import AuditTrail, PlanLedger, recover_plans
from waycairn.plans.checkpoints import CheckpointStore
from waycairn.sources.audit_jsonl import read_audit_jsonl, write_audit_jsonl
from waycairn.sources.raw import RawTables
from waycairn.sources.scratch import new_scratch_path
from waycairn.sources.warehouse import Warehouse


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("audit_log")


def audit_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's canonical JSON body, exactly as it is hashed."""
    return bodies.deduplicate_events(_read_audit_log(spark, data_dir)).select(
        "event_id", bodies.event_body().alias("body")
    )


def audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending events to the global hash chain and return the new links."""
    audit_log = _read_audit_log(spark, data_dir)
    trail = AuditTrail(Warehouse.scratch(spark))
    trail.adopt(audit_log)
    trail.seal(audit_log.filter(col("hash").isNull()))
    return trail.sealed_here().select("event_id", "seq", "prev_hash", "hash")


def audit_append_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and verify a ledger of per-plan hash chains in two runs: hashed events, then all events."""
    audit_log = _read_audit_log(spark, data_dir)
    ledger = PlanLedger(Warehouse.scratch(spark))
    ledger.append(audit_log.filter(col("hash").isNotNull()), run_no=1)
    ledger.append(audit_log, run_no=2)
    ledger.verify()
    return ledger.read().select(
        "event_id", "plan_id", "run_no", "seq", "prev_hash", "hash", "is_head"
    )


def recover_plans_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each plan's request, status and report path from the audit log, flagging incomplete or edited plans."""
    point_columns = {
        "origin": "departure_origin",
        "start": "activity_start",
        "end": "activity_end",
    }
    return recover_plans(
        Warehouse.scratch(spark), _read_audit_log(spark, data_dir)
    ).select(
        *(
            "plan_id",
            "activity_type",
            "activity_date",
            "start_time",
            "end_time",
            "other_characteristics",
            "gpx_path",
        ),
        *(
            column
            for prefix, name in point_columns.items()
            for column in flatten_point(name, prefix)
        ),
        *("pdf_path", "complete", "status", "edited"),
    )


def audit_chain_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the audit log as one hash chain per plan and flag each chain's head."""
    links = chain.link_events(_read_audit_log(spark, data_dir), chain_by="plan_id")
    return links.select("event_id", "plan_id", "seq", "prev_hash", "hash", "is_head")


def audit_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hashed event for tampering, a missing predecessor and forks."""
    return verify.verify(_read_audit_log(spark, data_dir))


def audit_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the audit log as a root hash with per-plan proofs, then verify only the hashed events against it."""
    audit_log = _read_audit_log(spark, data_dir)
    checkpoints = CheckpointStore(Warehouse.scratch(spark))
    results = checkpoints.check(
        checkpoints.take(audit_log), audit_log.filter(col("hash").isNotNull())
    )
    return results.withColumn("proof", array_join("proof", ";")).drop("continued")


def audit_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashed event's chain position and whether its full lineage is intact."""
    return lineage.trace_lineage(_read_audit_log(spark, data_dir))


def audit_jsonl_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit log to JSON Lines and read it back."""
    export_dir = new_scratch_path(spark, "audit-export")
    write_audit_jsonl(_read_audit_log(spark, data_dir), export_dir)
    return read_audit_jsonl(spark, export_dir).withColumnRenamed(
        "payload", "payload_json"
    )


def audit_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans with mismatches between the requests, audit log and stage events."""
    raw = RawTables(spark, data_dir)
    return verify.reconcile(
        raw.read("plan_requests"), raw.read("audit_log"), raw.read("stage_events")
    )
