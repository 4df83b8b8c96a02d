"""Convert submitted forms, model replies and uploaded tracks into validated, geocoded requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    format_string,
    inline,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from waycairn.functions.geo import is_unresolved, point
from waycairn.functions.payloads import read_json, variant_as_string
from waycairn.functions.text import empty_if_null, strip
from waycairn.functions.times import parse_clock_time, parse_date, utc_date
from waycairn.operators import surroundings
from waycairn.operators.activities import DEFAULT_ACTIVITY
from waycairn.operators.completions import Model, with_completion
from waycairn.operators.relational import (
    first_per_group,
    join_lookup,
    join_nullable_lookup,
    with_computed,
)
from waycairn.operators.spatial import rank_nearby
from waycairn.operators.spelling import NameSearch
from waycairn.operators.tracks import endpoint
from waycairn.schemas import ACTIVITIES, INTAKE_FIELDS, RAW_SCHEMAS
from waycairn.sources.scratch import staged

DEFAULT_TIMES = {"start_time": "09:00", "end_time": "14:00"}
PLACE_FIELDS = ("departure_origin", "activity_start", "activity_end")
ENDS = ("start", "end")

EXTRACTION_INSTRUCTION = (
    f"Read this description of an outing. Return one JSON object with the string members {', '.join(INTAKE_FIELDS)}, "
    f"and nothing else. The activity is one of {', '.join(ACTIVITIES)}. Dates look like 2024-01-31 and times "
    "like 14:30. Leave a member empty rather than guess."
)

_OPENING_FENCE = r"\A(```json)?(```)?"
_CLOSING_FENCE = r"```\z"


def _is_template_form() -> Column:
    return col("intake_mode") == "template"


def extract_forms_from_descriptions(
    descriptions: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Extract a conversational form from each free-text ``description`` using a language model.

    The input follows ``DESCRIPTIONS_SCHEMA``. If every model fails, the reply is null and the form
    is filled with defaults downstream.
    """
    replies = with_completion(
        descriptions,
        lit(EXTRACTION_INSTRUCTION),
        empty_if_null(col("description")),
        models,
    )
    forms = replies.withColumns(
        {"intake_mode": lit("conversational"), "form": lit(None)}
    )
    return forms.to(StructType.fromDDL(RAW_SCHEMAS["intake_forms"]))


def parse_reply_fields(reply: Column) -> Column:
    """Parse the fields of a model reply. Return null unless it is a single JSON object, optionally in a code fence."""
    json_text = regexp_replace(
        regexp_replace(strip(reply), _OPENING_FENCE, ""), _CLOSING_FENCE, ""
    )

    def extract_string_fields(doc: Column) -> Column:
        return struct(
            *(variant_as_string(doc[name]).alias(name) for name in INTAKE_FIELDS)
        )

    schema = f"struct<{', '.join(f'{name}: variant' for name in INTAKE_FIELDS)}>"
    return read_json(strip(json_text), schema, extract_string_fields)


def with_fields(forms: DataFrame) -> DataFrame:
    """Add ``parsed`` and the eight form or reply fields as strings, using ``''`` for missing values."""
    submitted_fields = when(_is_template_form(), col("form")).otherwise(
        parse_reply_fields(col("reply"))
    )
    fields = {name: empty_if_null(col("given")[name]) for name in INTAKE_FIELDS}
    return (
        with_computed(forms, "given", submitted_fields)
        .withColumns({"parsed": col("given").isNotNull(), **fields})
        .drop("given")
    )


def normalize(forms: DataFrame) -> DataFrame:
    """Parse the activity, date and times and apply defaults. ``error`` names the first malformed field."""
    activity = col("activity_type")
    raw_date = col("activity_date")
    parsed_cols = {
        "activity_date": when(raw_date == "", utc_date(col("submitted_at"))).otherwise(
            parse_date(raw_date)
        ),
        **{
            name: parse_clock_time(when(col(name) == "", default).otherwise(col(name)))
            for name, default in DEFAULT_TIMES.items()
        },
    }
    valid_activity = when(activity.isin(*ACTIVITIES), activity).otherwise(
        DEFAULT_ACTIVITY
    )
    error = coalesce(*(when(col(name).isNull(), name) for name in parsed_cols))
    return forms.withColumns(
        {"activity_type": valid_activity, **parsed_cols}
    ).withColumn("error", error)


def name_key(name: Column) -> Column:
    """Normalize a place name into the join key for exact gazetteer matches."""
    return lower(strip(name))


def count_place_names(forms: DataFrame) -> DataFrame:
    """Return each distinct submitted place name as ``label``, with its occurrence count in ``uses``."""
    labels = forms.select(explode(array(*PLACE_FIELDS)).alias("label"))
    return labels.groupBy("label").agg(count("*").alias("uses"))


def get_gazetteer_entries(features: DataFrame) -> DataFrame:
    """Return the localities and municipalities that have coordinates."""
    return features.filter(col("kind").isin("locality", "municipality")).dropna(
        subset=["lat", "lon"]
    )


def gazetteer(features: DataFrame) -> DataFrame:
    """Return the most important entry with coordinates (``match``) for each trimmed, lowercased name."""
    entries = get_gazetteer_entries(features).withColumn(
        "name_key", name_key(col("name"))
    )
    entries = entries.filter(col("name_key") != "")
    top_entries = first_per_group(
        entries, ["name_key"], [desc_nulls_last("importance"), "feature_id"]
    )
    return top_entries.select(
        "name_key", struct("feature_id", "lat", "lon").alias("match")
    )


def geocode(
    rows: DataFrame, place_name: Column, entries: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` as a ``feature_id, lat, lon`` struct. Unmatched names get a null id and (0, 0)."""
    no_match = struct(
        lit(None).alias("feature_id"), lit(0.0).alias("lat"), lit(0.0).alias("lon")
    )
    joined = join_lookup(rows, entries, {"name_key": name_key(place_name)})
    return joined.withColumn(output_col, coalesce("match", no_match)).drop("match")


def _search_unmatched_names(matches: DataFrame, name_search: NameSearch) -> DataFrame:
    """Fuzzy-match each ``name`` that has no exact match in ``found`` against the name index."""
    matches = staged(matches)
    is_matched = col("found.feature_id").isNotNull()
    fuzzy_hits = name_search.locate(
        matches.filter(~is_matched).drop("found"), col("name"), "found"
    )
    return matches.filter(is_matched).unionByName(
        fuzzy_hits.withColumn("found", col("found").dropFields("edits"))
    )


def label_track_endpoints(track_summaries: DataFrame, features: DataFrame) -> DataFrame:
    """Return ``track_start`` and ``track_end`` for each readable file, labelled with the nearest locality.

    For a loop, the end reuses the start's label and needs no separate search.
    """
    tracks = staged(
        track_summaries.filter("readable").select(
            "gpx_path",
            *(endpoint(end).alias(end) for end in ENDS),
            endpoint("start").alias("start_named_at"),
            when(col("is_loop"), endpoint("start"))
            .otherwise(endpoint("end"))
            .alias("end_named_at"),
        )
    )
    points = tracks.select(
        inline(array("start_named_at", "end_named_at")).alias("at_lat", "at_lon")
    )
    labels = rank_nearby(points.distinct(), features, [surroundings.locality()]).select(
        "at_lat", "at_lon", "label"
    )
    for end in ENDS:
        labelled_point = point(
            col(end)["lat"], col(end)["lon"], empty_if_null(col("label"))
        )
        tracks = join_lookup(tracks, labels, surroundings.at(col(f"{end}_named_at")))
        tracks = tracks.withColumn(f"track_{end}", labelled_point).drop("label")
    return tracks.select("gpx_path", "track_start", "track_end")


def locate(
    forms: DataFrame,
    features: DataFrame,
    endpoints: DataFrame,
    search: NameSearch | None = None,
) -> DataFrame:
    """Geocode the three place names, recording each endpoint's source in ``start_from`` and ``end_from``.

    For conversational forms, an uploaded track always determines the start and end. For template forms,
    an entered place takes precedence over the track, even if it cannot be geocoded. If ``search`` is
    provided, names without an exact gazetteer match fall back to the closest spelling.
    """
    # Unpivot the three names and geocode them as narrow rows, so the wide forms need only one join for all three.
    place_names = forms.unpivot("form_id", list(PLACE_FIELDS), "field", "name")
    matches = geocode(place_names, col("name"), gazetteer(features), "found")
    matches = (
        matches if search is None else _search_unmatched_names(matches, search)
    ).groupBy("form_id")
    agg_exprs = (
        F.max(when(col("field") == name, col("found"))).alias(f"{name}_match")
        for name in PLACE_FIELDS
    )
    rows = join_nullable_lookup(
        forms, endpoints, "gpx_path", col("gpx_path"), spread_by=col("form_id")
    )
    rows = rows.join(matches.agg(*agg_exprs), "form_id", "left")

    def is_blank_template_field(name: str) -> Column:
        return _is_template_form() & (strip(col(name)) == "")

    def build_geocoded_point(name: str) -> Column:
        match = col(f"{name}_match")
        return point(
            match["lat"],
            match["lon"],
            when(is_blank_template_field(name), "").otherwise(col(name)),
        )

    location_cols = {"departure_origin": build_geocoded_point("departure_origin")}
    for end in ENDS:
        name, track_point = f"activity_{end}", col(f"track_{end}")
        use_track = track_point.isNotNull() & (
            is_blank_template_field(name) | ~_is_template_form()
        )
        is_matched = col(f"{name}_match.feature_id").isNotNull()
        location_cols[name] = when(use_track, track_point).otherwise(
            build_geocoded_point(name)
        )
        location_cols[f"{end}_from"] = (
            when(use_track, "track")
            .when(is_matched, "gazetteer")
            .otherwise("unresolved")
        )
    is_resolved = ~is_unresolved(col("activity_start")) & ~is_unresolved(
        col("activity_end")
    )
    return (
        rows.withColumns(location_cols)
        .withColumn("resolved", is_resolved)
        .drop("track_start", "track_end", *(f"{name}_match" for name in PLACE_FIELDS))
    )


def derive_plan_id(form_id: Column) -> Column:
    """Format the form id as a hex plan id, so ids are unique and stable across reruns."""
    return format_string("%012x", form_id)
