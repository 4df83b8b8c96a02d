"""Reconstruct plans from the audit trail alone, for recovery if the other tables are lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit, struct, when

from waycairn.functions.geo import point
from waycairn.functions.payloads import read_json, variant_as_string
from waycairn.functions.times import parse_clock_time, parse_date
from waycairn.operators.audit.verify import verify_event_hashes
from waycairn.operators.intake import PLACE_FIELDS
from waycairn.operators.relational import with_computed
from waycairn.operators.reviews import derive_status_from_audit

_TEXT_FIELDS = ("activity_type", "other_characteristics", "gpx_path")
_TIME_FIELDS = ("start_time", "end_time")
# Fields required to replan a request.
_REQUIRED_FIELDS = (
    "activity_type",
    "activity_date",
    *_TIME_FIELDS,
    *(f"{place}.{axis}" for place in PLACE_FIELDS for axis in ("lat", "lon")),
)


def recovered_plans(audit: DataFrame) -> DataFrame:
    """Recover each plan's latest request, ``pdf_path`` and ``status`` from both sealed and pending events.

    Values that are missing or malformed in the latest event are null, with no fallback to earlier events.
    ``complete`` marks requests that can be replanned; ``edited`` marks plans with an event hash mismatch.
    """

    def get_latest_payload(action: str) -> Column:
        return F.max(
            when(col("action") == action, struct("ts", "event_id", "payload"))
        )["payload"].alias(action)

    latest = audit.groupBy("plan_id").agg(
        get_latest_payload("submit_inputs"), get_latest_payload("pdf_generated")
    )
    pdf_path = read_json(
        col("pdf_generated"),
        "struct<pdf_path: variant>",
        lambda report: variant_as_string(report["pdf_path"]),
    )
    is_complete = least(
        *(col(f"request.{name}").isNotNull() for name in _REQUIRED_FIELDS)
    )
    edited_plans = (
        verify_event_hashes(audit)
        .filter(~col("hash_ok"))
        .select("plan_id", lit(True).alias("edited"))
        .distinct()
    )
    return (
        with_computed(latest, "request", _parse_request(col("submit_inputs")))
        .select(
            "plan_id",
            "request.*",
            pdf_path.alias("pdf_path"),
            is_complete.alias("complete"),
        )
        .join(derive_status_from_audit(audit).select("plan_id", "status"), "plan_id")
        .join(edited_plans, "plan_id", "left")
        .fillna(False, ["edited"])
    )


def _parse_request(payload: Column) -> Column:
    schema_fields = [
        f"{name}: variant" for name in (*_TEXT_FIELDS, "activity_date", *_TIME_FIELDS)
    ]
    schema_fields += [
        f"{name}: struct<lat: double, lon: double, label: variant>"
        for name in PLACE_FIELDS
    ]

    def parse_time(text: Column) -> Column:
        return when(length(text) == len("HH:MM:SS"), parse_clock_time(text))

    def to_point(place: Column) -> Column:
        return point(place["lat"], place["lon"], variant_as_string(place["label"]))

    def cast_fields(request: Column) -> Column:
        return struct(
            *(variant_as_string(request[name]).alias(name) for name in _TEXT_FIELDS),
            parse_date(variant_as_string(request["activity_date"])).alias(
                "activity_date"
            ),
            *(
                parse_time(variant_as_string(request[name])).alias(name)
                for name in _TIME_FIELDS
            ),
            *(to_point(request[name]).alias(name) for name in PLACE_FIELDS),
        )

    return read_json(payload, f"struct<{', '.join(schema_fields)}>", cast_fields)
