"""Build and store dossiers from plan requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct

from waycairn.operators import advice
from waycairn.operators.completions import Model
from waycairn.operators.dossiers import DRAFT, LookupTables, build_draft_dossiers
from waycairn.operators.narratives import generate_narratives
from waycairn.operators.reviews import build_request_revisions
from waycairn.plans import audit
from waycairn.schemas import POINT_SCHEMA
from waycairn.sources.scratch import staged, stage_with_count
from waycairn.sources.warehouse import TableSpec, Warehouse

DOSSIERS = TableSpec(
    "dossier",
    f"""plan_id string NOT NULL,
    lang string,
    inputs struct<
        activity_type: string, departure_origin: {POINT_SCHEMA}, activity_start: {POINT_SCHEMA},
        activity_end: {POINT_SCHEMA}, activity_date: date, start_time: int, end_time: int,
        other_characteristics: string, gpx_path: string>,
    route struct<
        source: string, distance_km: double, ascent_m: double, descent_m: double,
        point_count: bigint, is_loop: boolean, meeting_points: array<string>>,
    weather struct<
        source: string, temp_min_c: double, temp_max_c: double, wind_kmh: double, gust_kmh: double,
        rain_prob_pct: double, uv_index: double, snow: boolean, is_forecast: boolean, tier: string,
        summary: string, altitude_m: int, warnings: array<string>>,
    access_notes array<struct<code: string, certainty: string, note: string, source: string>>,
    place_facts struct<
        admin_text: string, history: string, landscape: string, citations: array<string>,
        pois: array<string>, species: array<string>>,
    recommendation struct<
        litres: double,
        checklist: array<struct<section: string, text_key: string, item: string>>,
        risk_flags: array<struct<
            rule_no: int, code: string, level: string, measure: double, lang_used: string,
            message: string>>,
        rationale: array<string>>,
    transport array<struct<
        travel_mode: string, distance_km: double, duration_min: double, notes: array<string>,
        cycle_km: double, cycle_min: double, map_link: string, summary: string, guidance: array<string>>>,
    narrative string,
    status string""",
    key=("plan_id",),
    bucketed=True,
)
REVISIONS = TableSpec(
    "dossier_revision",
    f"{DOSSIERS.columns}, decision_id string, revision int, modified_at timestamp",
    key=("decision_id",),
    bucketed=True,
)


def plan_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    lookups: LookupTables,
    catalogue: DataFrame,
    thresholds: advice.Thresholds = advice.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Upsert and audit a draft dossier for every request, and return all stored dossiers.

    Reprocessing a request replaces its dossier.
    """
    dossiers = warehouse.table(DOSSIERS)
    dossiers.upsert(
        build_draft_dossiers(requests, lookups, catalogue, thresholds), keys=requests
    )
    _record_drafts(warehouse, requests)
    return dossiers.read()


def rebuild_modified(
    warehouse: Warehouse,
    requests: DataFrame,
    decisions: DataFrame,
    lookups: LookupTables,
    catalogue: DataFrame,
) -> DataFrame:
    """Store and audit a new draft for each modify decision in the valid ``decisions``. Return all revisions.

    The original dossier and its status are unchanged. A stored revision is rebuilt only if an earlier
    decision arrives late and changes its revision number and notes.
    """
    revisions = warehouse.table(REVISIONS)
    revised = build_request_revisions(requests, decisions).join(
        revisions.read(), ["decision_id", "revision"], "left_anti"
    )
    pending, count = stage_with_count(revised)
    if count:
        passthrough_columns = ("decision_id", "revision", "modified_at")
        drafts = staged(
            build_draft_dossiers(
                pending, lookups, catalogue, carried=passthrough_columns
            )
        )
        # Write audit events first, because a retry skips revisions that are already stored.
        _record_drafts(warehouse, pending, col("decision_id"))
        revisions.upsert(drafts)
    return revisions.read()


def _record_drafts(
    warehouse: Warehouse, requests: DataFrame, idempotency_key: Column | None = None
) -> None:
    payload = struct(lit(DRAFT).alias("status"))
    audit.record(
        warehouse,
        requests,
        "system",
        lit("draft_ready"),
        current_timestamp(),
        payload,
        idempotency_key,
    )


def write_narratives(warehouse: Warehouse, models: Mapping[str, Model]) -> DataFrame:
    """Generate missing narratives for the stored dossiers, and return all dossiers.

    This runs as a separate job so that planning never blocks on a model. A rerun retries only
    the dossiers for which generation failed.
    """
    dossiers = warehouse.table(DOSSIERS)
    dossiers.upsert(generate_narratives(dossiers.read(), models))
    return dossiers.read()
