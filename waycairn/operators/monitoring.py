"""Monitoring reports for service reliability, translation coverage and the planning funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    max_by,
    transform,
    trunc,
)

from waycairn.functions.times import utc_date
from waycairn.operators import advice, phrases
from waycairn.operators.relational import with_computed
from waycairn.operators.replies import is_usable
from waycairn.operators.reviews import APPROVE
from waycairn.schemas import DECISIONS, HTTP_OK


def service_reliability(replies: DataFrame) -> DataFrame:
    """Aggregate call outcomes and their impact on plans, per service.

    A call is ``failed`` if its status is not 200, and ``unusable`` if its parser rejects the response.
    Only a plan's latest reply is used, so a plan is ``rescued`` by a retry if that reply is usable and an
    earlier one was not. ``left_without`` counts plans that fell back because their latest reply was not usable.
    """
    usable = col("usable")
    reply_id = col("reply_id")
    per_plan = (
        with_computed(replies, "usable", is_usable())
        .groupBy("plan_id", "service")
        .agg(
            count("*").alias("calls"),
            count_if(col("status") != HTTP_OK).alias("failed"),
            count_if((col("status") == HTTP_OK) & ~usable).alias("unusable"),
            max_by(usable, reply_id).alias("served"),
        )
    )
    has_errors = col("failed") + col("unusable") > 0
    return per_plan.groupBy("service").agg(
        *(F.sum(name).alias(name) for name in ("calls", "failed", "unusable")),
        count("*").alias("plans"),
        count_if(col("served") & has_errors).alias("rescued"),
        count_if(~col("served")).alias("left_without"),
    )


def translation_gaps(plans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the ``plans`` that show fallback text, per language and untranslated text key.

    The input ``plans`` must include weather and risk flags. A plan's keys cover its activity, checklist and
    risk messages. ``lang_used`` is the fallback language, or null if the raw key is displayed.
    """
    risk_keys = transform("risk_flags.code", advice.risk_message_key)
    text_keys = concat(
        array("activity_type"), *advice.checklist_keys().values(), risk_keys
    )
    key_usage = (
        phrases.with_base_kit(plans, catalogue)
        .select("lang", explode(array_distinct(text_keys)).alias("text_key"))
        .groupBy("lang", "text_key")
        .agg(count("*").alias("plans"))
    )
    return (
        phrases.with_phrasebook(key_usage, catalogue)
        .select(
            "lang",
            "text_key",
            phrases.resolve_language(col("text_key")).alias("lang_used"),
            "plans",
        )
        .filter(~col("lang_used").eqNullSafe(col("lang")))
    )


def planning_funnel(requests: DataFrame, audit: DataFrame) -> DataFrame:
    """Count the requests that reached each funnel step, per submission week and activity.

    Weeks start on Monday, in UTC. A step is reached once the audit trail has an event for it, so a
    plan that was approved and then rejected still counts as ``approved``.
    """
    action = col("action")
    steps = {
        "drafted": action == "draft_ready",
        "decided": action.isin(*DECISIONS),
        "approved": action == APPROVE,
        "reported": action == "pdf_generated",
    }
    reached = audit.groupBy("plan_id").agg(
        *(bool_or(condition).alias(step) for step, condition in steps.items())
    )
    week = trunc(utc_date(col("submitted_at")), "week")
    return (
        requests.join(reached, "plan_id", "left")
        .groupBy(week.alias("week"), "activity_type")
        .agg(
            count("*").alias("requested"),
            *(count_if(step).alias(step) for step in steps),
        )
    )
