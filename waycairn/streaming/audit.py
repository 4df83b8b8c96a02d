"""Streaming jobs that append audit events to the hash chain and track plan status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from waycairn.operators.reviews import derive_status_from_audit
from waycairn.plans.audit import AUDIT_OUTBOX, AuditTrail
from waycairn.sources.warehouse import TableSpec, Warehouse
from waycairn.streaming.sinks import LiveTable, for_each_batch

PLAN_STATUS = TableSpec(
    "plan_status",
    "plan_id string, status string, event_id string, decided_ts string",
    key=("plan_id",),
)


def start_audit_chain_stream(
    warehouse: Warehouse, audit: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's unhashed events to the global hash chain. Late events are added at the end.

    Each batch starts from the stored chain head and skips existing events, so replays and restarts do not
    duplicate events or fork the chain.
    """
    trail = AuditTrail(warehouse)
    pending_events = audit.filter(col("hash").isNull())
    return for_each_batch(
        pending_events,
        lambda batch, _batch_id: trail.seal(batch),
        trail.table.home,
        every,
    )


def drain_outbox(trail: AuditTrail) -> int:
    """Append the outbox events recorded since the last call to the hash chain, and return their count.

    A streaming checkpoint tracks the processed outbox files, so the cost scales with the new events rather
    than the full history. Files from a failed call are retried on the next call. Nothing is deleted.
    """
    outbox = trail.warehouse.table(AUDIT_OUTBOX)
    counts = []
    events = trail.warehouse.spark.readStream.table(outbox.name)
    query = for_each_batch(
        events,
        lambda batch, _batch_id: counts.append(trail.seal(batch)),
        outbox.home,
        None,
    )
    query.awaitTermination()
    return sum(counts)


def track_status(
    warehouse: Warehouse, audit: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``PLAN_STATUS`` live table. Late decisions are ordered by event time."""
    return LiveTable(warehouse, PLAN_STATUS).follow(
        derive_status_from_audit(audit), every
    )
