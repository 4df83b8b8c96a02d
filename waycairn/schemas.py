"""Raw table schemas and their shared sets of allowed values."""

from __future__ import annotations

# Supported activity types.
ACTIVITIES = (
    "cycling_road",
    "cycling_gravel",
    "cycling_mtb",
    "hiking",
    "trail_running",
    "tennis",
    "padel",
    "climbing",
    "kayaking",
    "cultural",
)

# Valid review decisions for a draft plan.
DECISIONS = (
    "approve",
    "modify",
    "regenerate_section",
    "save_draft",
    "reject",
    "acknowledge",
    "share",
    "schedule_reminder",
)

# Submission fields, entered in a form or extracted by a language model.
INTAKE_FIELDS = (
    "activity_type",
    "departure_origin",
    "activity_start",
    "activity_end",
    "activity_date",
    "start_time",
    "end_time",
    "other_characteristics",
)

HTTP_OK = 200
CALL_FAILED = -1

POINT_SCHEMA = "struct<lat: double, lon: double, label: string>"
_FORM_SCHEMA = f"struct<{', '.join(f'{field}: string' for field in INTAKE_FIELDS)}>"

# Free-text outing descriptions from users, before a language model extracts their fields.
DESCRIPTIONS_SCHEMA = "form_id bigint, submitted_at timestamp, lang string, gpx_path string, description string"

RAW_SCHEMAS = {
    "place_responses": """
        place string, lat double, lon double, source string, status int, payload string,
        ingested_at string""",
    "audit_log": """
        event_id string, ts string, actor string, action string, plan_id string, payload string,
        prev_hash string, hash string""",
    "plan_requests": f"""
        plan_id string, lang string, activity_type string, departure_origin {POINT_SCHEMA},
        activity_start {POINT_SCHEMA}, activity_end {POINT_SCHEMA}, activity_date date, start_time int,
        end_time int, other_characteristics string, gpx_path string, submitted_at timestamp""",
    "intake_forms": f"""
        form_id bigint, submitted_at timestamp, lang string, intake_mode string, form {_FORM_SCHEMA},
        reply string, gpx_path string""",
    "gpx_files": "gpx_path string, gpx_xml string",
    "service_replies": """
        reply_id bigint, plan_id string, service string, status int, payload string,
        fetched_at timestamp""",
    "stage_events": "topic string, message string, ts timestamp",
    "sightings": """
        sighting_id bigint, source string, taxon_id bigint, lat double, lon double, species string,
        scientific_name string, common_name string, basis_of_record string, quality_grade string,
        votes int, observed_on date""",
    "geo_features": """
        feature_id bigint, kind string, name string, lat double, lon double,
        outline array<struct<lat: double, lon: double>>, tags map<string, string>,
        importance double, elevation_m double, listed boolean""",
    "weather_days": """
        reading_id bigint, provider string, lat double, lon double, valid_on date,
        issued_at timestamp, temp_min_c double, temp_max_c double, wind_kmh double,
        gust_kmh double, rain_prob_pct double, uv_index double, snow boolean""",
    "vector_calls": """
        call_id bigint, kind string, point_id string, vector array<float>, place string,
        lat double, lon double, query_text string, refreshed_at timestamp""",
    "phrases": """
        text_key string, texts map<string, string>,
        kit_slots array<struct<activity_type: string, section: string, ord: int>>""",
}
