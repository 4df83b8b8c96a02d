"""Append incoming review decisions to per-plan hash chains. All plans are processed in parallel."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    format_string,
    lit,
    struct,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from waycairn.functions.text import content_uuid
from waycairn.functions.times import format_iso_timestamp
from waycairn.operators import reviews
from waycairn.operators.audit.chain import get_chain_heads, link_events
from waycairn.operators.events import TOPIC_PREFIX
from waycairn.plans.audit import PLAN_LEDGER, PlanLedger
from waycairn.plans.review import DECISION_ACTOR, INVALID_DECISIONS
from waycairn.schemas import RAW_SCHEMAS
from waycairn.sources.key_filters import BloomFilteredTable
from waycairn.sources.scratch import staged, stage_with_metrics
from waycairn.sources.warehouse import TableSpec, Warehouse
from waycairn.streaming.sinks import for_each_batch

DECISION_LEDGER = replace(PLAN_LEDGER, name="decision_ledger")
ANNOUNCEMENTS = TableSpec(
    "audit_announcement",
    f"{RAW_SCHEMAS['stage_events']}, event_id string, run_no int",
    key=("event_id",),
)


class GovernanceAgent:
    """Maintains one hash chain of decisions per plan in ``ledger``, and publishes an announcement per new entry.

    The ledger has Bloom filters on ``plan_id``, so a batch reads only the files for its own plans to find
    their chain heads and skip existing events. Skipping them also makes batch replays idempotent.
    """

    def __init__(self, warehouse: Warehouse, plans: DataFrame):
        self.chains = BloomFilteredTable(warehouse, DECISION_LEDGER, by=["plan_id"])
        self.ledger = PlanLedger(warehouse, self.chains.table.spec)
        self.invalid = warehouse.table(INVALID_DECISIONS)
        self.announcements = warehouse.table(ANNOUNCEMENTS)
        self._plans = plans

    def follow(
        self, stage_events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return for_each_batch(stage_events, self._take, self.chains.table.home, every)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        decisions = staged(reviews.extract_decisions(batch))
        is_valid = col("problem").isNull()
        run_no = batch_id + 1
        validated_df, counts = stage_with_metrics(
            reviews.flag_unknown_plans(
                decisions, self._plans.join(decisions, "plan_id", "left_semi")
            ),
            valid=count_if(is_valid),
            invalid=count_if(~is_valid),
        )
        if counts["invalid"]:
            self.invalid.insert_new(validated_df.filter(~is_valid))
        if counts["valid"]:
            self._seal(_to_audit_events(validated_df.filter(is_valid)), run_no)
            # Read back from the ledger so that a replay also announces events written by the failed attempt.
            self.announcements.insert_new(
                _build_announcements(self.chains.loaded_by(run_no)),
                among=col("run_no") == run_no,
            )

    def _seal(self, events: DataFrame, run_no: int) -> None:
        existing_df = self.chains.rows_with(events)
        new_df = events.join(existing_df, "event_id", "left_anti")
        linked_df = link_events(
            new_df,
            "plan_id",
            get_chain_heads(existing_df, "plan_id"),
            order=("ts", "action", "note"),
        )
        self.chains.append(linked_df.withColumn("run_no", lit(run_no)), run_no)


def _to_audit_events(decisions: DataFrame) -> DataFrame:
    """Convert decisions to audit events. IDs depend on content and timestamp, not on message formatting."""
    return decisions.select(
        content_uuid(
            col("plan_id"), unix_micros("ts"), col("decision"), col("note")
        ).alias("event_id"),
        format_iso_timestamp(col("ts")).alias("ts"),
        lit(DECISION_ACTOR).alias("actor"),
        col("decision").alias("action"),
        "plan_id",
        to_json(struct("note")).alias("payload"),
        "note",
    )


def _build_announcements(ledger_entries: DataFrame) -> DataFrame:
    return ledger_entries.select(
        format_string(f"{TOPIC_PREFIX}/plan/%s/audit", "plan_id").alias("topic"),
        to_json(struct("event_id", "action", "seq", "hash")).alias("message"),
        current_timestamp().alias("ts"),
        "event_id",
        "run_no",
    )
