"""Draft review queries: apply decisions, write a report per approval, and rebuild modified drafts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc

from waycairn.operators import reviews
from waycairn.operators.relational import first_per_group
from waycairn.operators.reports import explode_report_lines
from waycairn.plans import planning, review
from waycairn.queries.planning import dossier_overview, read_lookups
from waycairn.sources.raw import RawTables
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import Warehouse


def _store_dossiers_for_reports(
    raw: RawTables, warehouse: Warehouse, approvals: DataFrame
) -> None:
    """Store dossiers for the plans in ``approvals``. Skips sightings, the largest table, as reports list no species."""
    requests = staged(raw.read("plan_requests").join(approvals, "plan_id", "left_semi"))
    planning.plan_requests(
        warehouse,
        requests,
        replace(read_lookups(raw), sightings=None),
        raw.read("phrases"),
    )


def review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all decisions, and return each plan's stored status and review history."""
    raw = RawTables(spark, data_dir)
    return review.apply_decisions(
        Warehouse.scratch(spark), raw.read("plan_requests"), raw.read("stage_events")
    )


def dossier_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the currently approved requests, write their current reports, and return the stored report lines."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    decisions = review.valid_decisions(
        raw.read("plan_requests"), raw.read("stage_events")
    )
    latest_first = [desc(name) for name in ("ts", "decision", "decision_id")]
    status_decisions = decisions.filter(
        col("decision").isin(*reviews.STATUS_BY_DECISION)
    )
    approvals = staged(
        first_per_group(status_decisions, ["plan_id"], latest_first).filter(
            col("decision") == reviews.APPROVE
        )
    )
    _store_dossiers_for_reports(raw, warehouse, approvals)
    return explode_report_lines(
        review.write_reports(warehouse, raw.read("phrases"), approvals)
    )


def approval_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one full, audited report per approval, including repeated and later overturned approvals."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    review.apply_decisions(
        warehouse, raw.read("plan_requests"), raw.read("stage_events")
    )
    _store_dossiers_for_reports(
        raw, warehouse, warehouse.table(review.REPORT_QUEUE).read()
    )
    review.write_reports(warehouse, raw.read("phrases"))
    return review.numbered_reports(warehouse).select(
        "plan_id",
        "approval_no",
        "approved_at",
        "is_current",
        array_join("lines.content", "\n").alias("report_text"),
        "title",
        "access_text",
        col("pdf_path").alias("report_path"),
    )


def reviewed_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored dossier with its current review status and the path of its latest report."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dossiers = planning.plan_requests(
        warehouse, raw.read("plan_requests"), read_lookups(raw), raw.read("phrases")
    )
    review.apply_decisions(warehouse, dossiers, raw.read("stage_events"))
    review.write_reports(warehouse, raw.read("phrases"))
    return review.reviewed_dossiers(warehouse).select(
        *("plan_id", "inputs.activity_type", "inputs.activity_date"),
        *dossier_overview("route_source", "distance_km", "weather_source"),
        *dossier_overview("pois", "species", "checklist", "risk_codes"),
        *("status", "decided_at", "last_decision", "reports", "approved_at"),
        col("pdf_path").alias("report_path"),
    )


def rebuild_modified_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new draft for each modify decision, applying the notes accumulated up to that decision."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    requests = raw.read("plan_requests")
    decisions = review.valid_decisions(requests, raw.read("stage_events"))
    return planning.rebuild_modified(
        warehouse, requests, decisions, read_lookups(raw), raw.read("phrases")
    ).select(
        *(
            "plan_id",
            "revision",
            "modified_at",
            "inputs.other_characteristics",
            "weather.tier",
            "status",
        ),
        *dossier_overview(
            "route_source",
            "distance_km",
            "weather_source",
            "temp_max_c",
            "litres",
            "access_codes",
        ),
        *dossier_overview("pois", "species", "checklist", "risk_codes"),
    )
