"""Record audit events, seal them onto hash chains, and recover plans from them.

Jobs write their events to an outbox, in parallel and in any order. A single writer then seals them
by appending them to the hash chain, so concurrent jobs can never fork it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json

from waycairn.functions.text import content_uuid
from waycairn.functions.times import format_iso_timestamp
from waycairn.operators.audit.chain import (
    EVENTS_PER_SEGMENT,
    get_global_chain_head,
    get_chain_heads,
    link_events,
)
from waycairn.operators.audit.recovery import recovered_plans
from waycairn.operators.audit.verify import find_ledger_violations
from waycairn.operators.relational import join_lookup, union_all
from waycairn.schemas import POINT_SCHEMA
from waycairn.sources.warehouse import TableSpec, Warehouse

_EVENT_COLUMNS = """event_id string NOT NULL, ts string NOT NULL, actor string NOT NULL,
    action string NOT NULL, plan_id string NOT NULL, payload string"""

AUDIT_OUTBOX = TableSpec("audit_outbox", _EVENT_COLUMNS, key=("event_id",))
AUDIT_EVENT = TableSpec(
    "audit_event", f"{_EVENT_COLUMNS}, prev_hash string, hash string", key=("event_id",)
)
# The same table with the ``seq`` column, which is added during sealing to record the chain order.
_SEQUENCED_AUDIT_EVENT = replace(
    AUDIT_EVENT, columns=f"{AUDIT_EVENT.columns}, seq bigint"
)
PLAN_LEDGER = TableSpec(
    "audit_ledger", f"{_SEQUENCED_AUDIT_EVENT.columns}, run_no int", key=("event_id",)
)
RECOVERED_PLANS = TableSpec(
    "recovered_plan",
    f"""plan_id string NOT NULL, activity_type string, activity_date date, start_time int, end_time int,
    other_characteristics string, gpx_path string, departure_origin {POINT_SCHEMA}, activity_start {POINT_SCHEMA},
    activity_end {POINT_SCHEMA}, pdf_path string, complete boolean, status string, edited boolean""",
)


def record(
    warehouse: Warehouse,
    df: DataFrame,
    actor: str,
    action: Column,
    event_time: Column,
    payload: Column,
    idempotency_key: Column | None = None,
) -> int:
    """Write one outbox event per row of ``df``, which needs a ``plan_id``; return the number inserted.

    Event ids are derived from the plan, action and ``idempotency_key``, so reruns add no duplicates.
    Only stored events in the input's ``plan_id`` range can share an id, so the others are not read.
    """
    events = df.select(
        content_uuid(col("plan_id"), action, lit(idempotency_key)).alias("event_id"),
        format_iso_timestamp(event_time).alias("ts"),
        lit(actor).alias("actor"),
        action.alias("action"),
        "plan_id",
        to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
    )
    outbox = warehouse.table(AUDIT_OUTBOX)
    if not outbox.has_files():
        return outbox.append(events)
    min_plan_id, max_plan_id = df.agg(F.min("plan_id"), F.max("plan_id")).first()
    return outbox.insert_new(
        events, among=col("plan_id").between(min_plan_id, max_plan_id)
    )


class AuditTrail:
    """The append-only table of sealed events. Only one writer per warehouse may seal at a time."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(_SEQUENCED_AUDIT_EVENT)
        self._sealed_up_to = 0

    def adopt(self, audit_log: DataFrame) -> int:
        """Import already sealed events from another log unchanged; return the number inserted."""
        events = audit_log.filter(col("hash").isNotNull()).distinct()
        return self.table.insert_new(
            events.withColumn("seq", lit(None)), among=col("hash").isNotNull()
        )

    def seal(
        self, pending: DataFrame | None = None, leg_events: int = EVENTS_PER_SEGMENT
    ) -> int:
        """Append unsealed events to the hash chain; return the number appended.

        ``pending`` defaults to the outbox plus this table's rows with a null hash. Stored rows are immutable,
        so such a row remains alongside its sealed copy. Scans of sealed rows are pruned: duplicates of an
        event share its ``ts``, and the head's ``seq`` is at least the last one this instance saw.
        """
        if pending is None:
            pending = union_all(
                [self.warehouse.table(AUDIT_OUTBOX).read(), self.unsealed()]
            )
        min_ts, max_ts = pending.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return 0
        sealed_events = self.table.read().filter(col("hash").isNotNull())
        new_events = pending.join(
            sealed_events.filter(col("ts").between(min_ts, max_ts)),
            "event_id",
            "left_anti",
        )
        head = get_global_chain_head(
            sealed_events.filter(col("seq") >= self._sealed_up_to)
            if self._sealed_up_to
            else sealed_events
        )
        count = self.table.append(
            link_events(new_events, head=head, leg_events=leg_events)
        )
        self._sealed_up_to = head.seq + count
        return count

    def unsealed(self) -> DataFrame:
        """Return the rows that were loaded into the table without a hash."""
        return self.table.read().filter(col("hash").isNull())

    def sealed_here(self) -> DataFrame:
        """Return the events appended by ``seal``, excluding those imported by ``adopt``."""
        return self.table.read().filter(col("seq").isNotNull())


class PlanLedger:
    """An append-only table with one hash chain per plan, so that all plans are sealed in parallel."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec = PLAN_LEDGER):
        self.table = warehouse.table(spec)

    def append(
        self,
        events: DataFrame,
        run_no: int | None = None,
        leg_events: int = EVENTS_PER_SEGMENT,
    ) -> int:
        """Append events not yet in the ledger to their plans' hash chains; return the number appended.

        Existing hashes on the input are ignored. ``run_no`` defaults to the next run number.
        """
        ledger = self.table.read()
        run_no = run_no or (ledger.agg(F.max("run_no")).first()[0] or 0) + 1
        new_events = events.join(ledger, "event_id", "left_anti")
        linked_events = link_events(
            new_events, "plan_id", get_chain_heads(ledger, "plan_id"), leg_events
        )
        return self.table.append(linked_events.withColumn("run_no", lit(run_no)))

    def verify(self) -> None:
        """Raise ``RuntimeError`` if any stored hash is invalid or does not link to the previous event in its chain."""
        if violation := find_ledger_violations(self.table.read()).first():
            raise RuntimeError(
                f"the chain of plan {violation.plan_id} is broken at position {violation.seq}"
            )

    def read(self) -> DataFrame:
        """Return the stored events, with ``is_head`` flagging the last event of each chain."""
        ledger = self.table.read()
        chain_lengths = ledger.groupBy("plan_id").agg(F.max("seq").alias("length"))
        ledger_with_lengths = join_lookup(
            ledger, chain_lengths, {"plan_id": col("plan_id")}
        )
        return ledger_with_lengths.withColumn(
            "is_head", col("seq") == col("length")
        ).drop("length")


def recover_plans(warehouse: Warehouse, audit_log: DataFrame) -> DataFrame:
    """Rebuild each plan from ``audit_log`` alone, then overwrite and return the recovered plans table."""
    table = warehouse.table(RECOVERED_PLANS)
    table.replace(recovered_plans(audit_log))
    return table.read()
