"""Audit trail verification. Each event stores its predecessor's hash, so events are verified in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    when,
)

from waycairn.functions.text import empty_if_null
from waycairn.operators.audit.bodies import event_body
from waycairn.operators.events import plan_events
from waycairn.operators.relational import join_lookup, union_all
from waycairn.operators.reviews import APPROVE, DECISION_STAGE
from waycairn.schemas import DECISIONS


def filter_sealed_events(audit: DataFrame) -> DataFrame:
    """Return the rows with a hash. A null ``prev_hash`` becomes an empty string, which marks a chain start."""
    return audit.filter(col("hash").isNotNull()).withColumn(
        "prev_hash", empty_if_null(col("prev_hash"))
    )


def _is_hash_valid() -> Column:
    return sha2(concat(col("prev_hash"), event_body()), 256) == col("hash")


def verify_event_hashes(audit: DataFrame) -> DataFrame:
    """Return deduplicated sealed events with ``hash_ok`` and the number of ``copies``.

    Hashes are recomputed before deduplication to keep payloads out of the shuffle.
    """
    return (
        filter_sealed_events(audit)
        .withColumn("hash_ok", _is_hash_valid())
        .groupBy("event_id", "plan_id", "ts", "prev_hash", "hash", "hash_ok")
        .agg(count("*").alias("copies"))
    )


def verify(audit: DataFrame) -> DataFrame:
    """Check each sealed event for a hash mismatch, a missing predecessor or a fork (shared predecessor)."""
    hash_entries = array(
        struct(col("hash").alias("digest"), lit(True).alias("own")),
        struct(col("prev_hash").alias("digest"), lit(False).alias("own")),
    )
    digest_counts = (
        filter_sealed_events(audit)
        .select("event_id", "prev_hash", "hash")
        .distinct()
        .select(inline(hash_entries))
        .groupBy("digest")
        .agg(count_if("own").alias("holders"), count_if(~col("own")).alias("followers"))
    )
    # Nearly every link has one parent and one child, so only the anomalies are joined back.
    parent_count, child_count = (
        coalesce(name, lit(1)) for name in ("holders", "followers")
    )
    anomalies = digest_counts.filter(
        (child_count > 1) | ((child_count == 1) & (parent_count != 1))
    )
    is_chain_start = col("prev_hash") == ""
    other_parent_count = parent_count - (col("hash") == col("prev_hash")).cast("int")
    return join_lookup(
        verify_event_hashes(audit), anomalies, {"digest": col("prev_hash")}
    ).select(
        "event_id",
        "plan_id",
        "hash_ok",
        (is_chain_start | (other_parent_count > 0)).alias("link_ok"),
        (~is_chain_start & (child_count > 1)).alias("forked"),
        "copies",
    )


def find_ledger_violations(ledger: DataFrame) -> DataFrame:
    """Return the ``plan_id, seq`` of each edit, gap or fork in a ledger with one chain per plan.

    Each event is counted at its own position and supplies the next one's expected ``prev_hash``, avoiding a sort.
    """
    actual_links = ledger.select(
        "plan_id",
        "seq",
        "prev_hash",
        coalesce(_is_hash_valid(), lit(False)).alias("hash_ok"),
    )
    expected_links = ledger.select(
        "plan_id", (col("seq") + 1).alias("seq"), col("hash").alias("expected")
    )
    expected_prev_hash = when(col("seq") == 1, "").otherwise(F.max("expected"))
    is_valid = (
        (count("hash_ok") == 1)
        & bool_and("hash_ok")
        & F.max("prev_hash").eqNullSafe(expected_prev_hash)
    )
    positions = union_all([actual_links, expected_links]).groupBy("plan_id", "seq")
    return (
        positions.agg(((count("hash_ok") > 0) & ~is_valid).alias("broken"))
        .filter("broken")
        .drop("broken")
    )


def reconcile(
    requests: DataFrame, audit: DataFrame, stage_events: DataFrame
) -> DataFrame:
    """Reconcile requests, the audit trail and the event stream, returning one row per plan and failed check.

    The three sources are unioned and counted in a single aggregation to avoid join skew.
    """
    action, stage = col("action"), col("stage")
    checks = {
        "submitted": (col("requested"), action == "submit_inputs"),
        "drafted": (action == "draft_ready", stage == "compose"),
        "decided": (action.isin(*DECISIONS), stage == DECISION_STAGE),
        "reported": (action == APPROVE, action == "pdf_generated"),
    }
    published_events = plan_events(stage_events).filter(
        stage.isin("compose", DECISION_STAGE)
    )
    combined = union_all(
        [
            requests.select("plan_id", lit(True).alias("requested")),
            audit.select("event_id", "plan_id", "action").distinct().drop("event_id"),
            published_events.select("plan_id", "stage", "message", "ts")
            .distinct()
            .select("plan_id", "stage"),
        ]
    )
    check_counts = (
        struct(
            lit(name).alias("check_name"),
            count_if(expected).alias("expected"),
            count_if(found).alias("found"),
        )
        for name, (expected, found) in checks.items()
    )
    return (
        combined.groupBy("plan_id")
        .agg(array(*check_counts).alias("checks"))
        .select("plan_id", inline("checks"))
        .filter(col("expected") != col("found"))
    )
