"""Ingest submitted forms and uploaded GPX tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct

from waycairn.functions.times import format_clock_time
from waycairn.operators import intake, tracks
from waycairn.operators.dossiers import INPUT_FIELDS
from waycairn.operators.gazetteers import SortedGazetteer
from waycairn.operators.spelling import NameSearch
from waycairn.plans import audit
from waycairn.schemas import RAW_SCHEMAS
from waycairn.sources.scratch import staged, stage_with_metrics
from waycairn.sources.warehouse import TableSpec, Warehouse

REQUESTS = TableSpec("plan_request", RAW_SCHEMAS["plan_requests"], key=("plan_id",))
ACCEPTED_FORMS = TableSpec(
    "intake_accepted",
    "form_id bigint, plan_id string, resolved boolean",
    key=("form_id",),
)
QUARANTINE = TableSpec(
    "intake_quarantine",
    f"{RAW_SCHEMAS['intake_forms']}, error string, reason string",
    key=("form_id",),
)
TRACK_POINTS = TableSpec(
    "track_point",
    "gpx_path string, position bigint, trk int, seg int, pt int, lat double, lon double, ele double",
    key=("gpx_path",),
    bucketed=True,
)
TRACK_SUMMARIES = TableSpec(
    "track_summary",
    """gpx_path string, readable boolean, point_count bigint, distance_km double, ascent_m double,
    descent_m double, start_lat double, start_lon double, end_lat double, end_lon double,
    is_loop boolean""",
    key=("gpx_path",),
    bucketed=True,
)


def import_tracks(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert the points and summaries of GPX ``files``, and return all stored summaries.

    Reimporting a file replaces its rows. Unreadable files are flagged in their summaries.
    """
    points = staged(tracks.points_with_step_metrics(files))
    warehouse.table(TRACK_POINTS).upsert(
        points.filter(col("position").isNotNull()), keys=files
    )
    summaries = warehouse.table(TRACK_SUMMARIES)
    summaries.upsert(tracks.summarize_points(points), keys=files)
    return summaries.read()


def accept_forms(
    warehouse: Warehouse,
    forms: DataFrame,
    features: DataFrame | SortedGazetteer,
    uploads: DataFrame,
    name_index: NameSearch | None = None,
) -> DataFrame:
    """Store valid forms as geocoded requests, and quarantine malformed forms with a reason.

    ``uploads`` are GPX files or their stored summaries. Accepted requests are audited and returned with
    their ``form_id`` and ``resolved`` columns. Pass ``name_index`` to fuzzy-match misspelt place names.
    """
    validated, form_id_filter = _stage_with_key_range(
        intake.normalize(intake.with_fields(forms)), "form_id"
    )
    is_malformed = col("error").isNotNull()
    reason = concat(lit("malformed "), col("error"))
    warehouse.table(QUARANTINE).insert_new(
        validated.filter(is_malformed).withColumn("reason", reason), form_id_filter
    )

    requests = warehouse.table(REQUESTS)
    accepted, plan_id_filter = _stage_with_key_range(
        _resolve_locations(
            validated.filter(~is_malformed), features, uploads, name_index
        )
        .withColumn("plan_id", intake.derive_plan_id(col("form_id")))
        .select("form_id", *requests.schema.names, "resolved"),
        "plan_id",
    )
    requests.insert_new(accepted, plan_id_filter)
    warehouse.table(ACCEPTED_FORMS).insert_new(accepted, form_id_filter)
    submitted = accepted.withColumns(
        {name: format_clock_time(col(name)) for name in intake.DEFAULT_TIMES}
    )
    audit.record(
        warehouse,
        submitted,
        "user",
        lit("submit_inputs"),
        col("submitted_at"),
        struct(*INPUT_FIELDS),
    )
    return accepted


def _resolve_locations(
    fields: DataFrame,
    features: DataFrame | SortedGazetteer,
    uploads: DataFrame,
    name_index: NameSearch | None,
) -> DataFrame:
    summaries = tracks.get_referenced_summaries(fields, uploads)
    named_features = features
    nearby_features = features
    if isinstance(features, SortedGazetteer):
        summaries = staged(summaries)
        named_features = features.named_in(fields)
        nearby_features = features.around(summaries)
    return intake.locate(
        fields,
        named_features,
        intake.label_track_endpoints(summaries, nearby_features),
        name_index,
    )


def _stage_with_key_range(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Stage ``df`` and return it with a key range predicate. IDs increase over time, so this prunes most history."""
    staged_df, bounds = stage_with_metrics(df, least=F.min(key), greatest=F.max(key))
    return staged_df, col(key).between(bounds["least"], bounds["greatest"])
