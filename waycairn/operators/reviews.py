"""Extract review decisions on draft plans and derive each plan's status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from waycairn.functions.payloads import read_json
from waycairn.functions.text import (
    content_uuid,
    map_lookup,
    null_if_empty,
    empty_if_null,
)
from waycairn.operators.dossiers import DRAFT
from waycairn.operators.events import plan_events
from waycairn.operators.relational import with_computed
from waycairn.schemas import DECISIONS

DECISION_STAGE = "hitl_decision"
APPROVE, MODIFY = "approve", "modify"
APPROVED = "approved"
# Decisions that change a plan's status. Neither status is terminal, so the latest decision applies.
STATUS_BY_DECISION = {APPROVE: APPROVED, "reject": "rejected"}


def _decision_to_status(decision: Column) -> Column:
    return coalesce(map_lookup(decision, STATUS_BY_DECISION), lit(DRAFT))


def extract_decisions(events: DataFrame) -> DataFrame:
    """Deduplicate and parse decision events. ``problem`` holds the message's validation error, or null."""
    deduped = (
        plan_events(events)
        .filter(col("stage") == DECISION_STAGE)
        .select("plan_id", "message", "ts")
        .distinct()
    )
    parsed_message = read_json(col("message"), "struct<decision: string, note: string>")
    is_known = empty_if_null(col("said.decision")).isin(*DECISIONS)
    return with_computed(deduped, "said", parsed_message).select(
        content_uuid(col("plan_id"), col("message"), unix_micros("ts")).alias(
            "decision_id"
        ),
        "plan_id",
        "ts",
        "said.decision",
        empty_if_null(col("said.note")).alias("note"),
        "message",
        when(col("said").isNull(), "unreadable message")
        .when(~is_known, "unknown decision")
        .alias("problem"),
    )


def flag_unknown_plans(decisions: DataFrame, plans: DataFrame) -> DataFrame:
    """Set ``problem`` on otherwise valid decisions whose plan is missing from ``plans``."""
    known_plans = plans.select("plan_id", lit(True).alias("known"))
    problem = coalesce("problem", when(col("known").isNull(), "unknown plan"))
    return (
        decisions.join(known_plans, "plan_id", "left")
        .withColumn("problem", problem)
        .drop("known")
    )


def compute_review_status(plans: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute each plan's status and review history from the valid ``decisions``, regardless of row order."""
    order_key = struct("ts", "decision", "note")
    valid_decisions = decisions.filter(col("decision").isin(*DECISIONS))
    review_summaries = valid_decisions.groupBy("plan_id").agg(
        F.max(when(col("decision").isin(*STATUS_BY_DECISION), order_key)).alias(
            "deciding"
        ),
        F.max(order_key).alias("last"),
        count("*").alias("decisions"),
        count_if(col("decision") == APPROVE).alias("approvals"),
    )
    return (
        plans.select("plan_id")
        .join(review_summaries, "plan_id", "left")
        .select(
            "plan_id",
            _decision_to_status(col("deciding.decision")).alias("status"),
            col("deciding.ts").alias("decided_at"),
            zeroifnull("decisions").alias("decisions"),
            zeroifnull("approvals").alias("approvals"),
            col("last.decision").alias("last_decision"),
            col("last.note").alias("last_note"),
        )
    )


def build_request_revisions(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build one revised request per modify decision, with its ``decision_id`` and a 1-based ``revision``.

    ``submitted_at`` is set to the decision time, and the cumulative notes are appended to the free text.
    """
    revision_window = Window.partitionBy("plan_id").orderBy("ts", "note", "decision_id")
    revisions = decisions.filter(col("decision") == MODIFY).select(
        "plan_id",
        "decision_id",
        col("ts").alias("modified_at"),
        row_number().over(revision_window).alias("revision"),
        collect_list(null_if_empty(col("note"))).over(revision_window).alias("notes"),
    )
    free_text = concat_ws("; ", null_if_empty(col("other_characteristics")), "notes")
    revised = requests.join(revisions, "plan_id")
    return revised.withColumns(
        {"submitted_at": col("modified_at"), "other_characteristics": free_text}
    ).drop("notes")


def derive_status_from_audit(audit: DataFrame) -> DataFrame:
    """Return each audited plan's status and the event that set it. Supports streaming DataFrames."""
    status_event = when(
        col("action").isin(*STATUS_BY_DECISION), struct("ts", "event_id", "action")
    )
    return (
        audit.groupBy("plan_id")
        .agg(F.max(status_event).alias("deciding"))
        .select(
            "plan_id",
            _decision_to_status(col("deciding.action")).alias("status"),
            "deciding.event_id",
            col("deciding.ts").alias("decided_ts"),
        )
    )
