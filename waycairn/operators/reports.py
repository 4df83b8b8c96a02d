"""Build the lines of a plan's final report. Page layout is left to a renderer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    struct,
    transform,
    when,
)

from waycairn.functions.arrays import joined, array_of_non_null
from waycairn.functions.geo import format_location
from waycairn.functions.numbers import format_fixed_decimals
from waycairn.functions.text import map_lookup, null_if_empty
from waycairn.functions.times import format_clock_time
from waycairn.operators.phrases import FALLBACK_LANGUAGE
from waycairn.operators.relational import join_lookup, explode_with_position

ADVISORY = (
    "Treat this report as a guide, not a promise of safety. Check the weather and access again "
    "shortly before you go, and decide for yourself on the day."
)

_CHECKLIST_HEADINGS = {
    "personal": "For you",
    "activity_specific": "For the activity",
    "nutrition_hydration": "To eat and drink",
}
_MEASURE_FORMATS = {
    "temp_min_c": "Low %s °C.",
    "temp_max_c": "High %s °C.",
    "wind_kmh": "Wind %s km/h.",
    "gust_kmh": "Gusts %s km/h.",
    "rain_prob_pct": "Chance of rain %s%%.",
    "uv_index": "UV index %s.",
}


def _build_line(
    section: str, content: Column, template: str = "%s", *details: Column
) -> Column:
    """Build a line struct with raw ``content`` and ``printed`` text formatted from the content and details."""
    return struct(
        lit(section).alias("section"),
        content.alias("content"),
        format_string(template, content, *details).alias("printed"),
    )


def _build_opening_lines() -> Column:
    inputs = col("inputs")
    route = col("route")
    weather = col("weather")
    times = concat_ws(
        " to ",
        format_clock_time(inputs["start_time"]),
        format_clock_time(inputs["end_time"]),
    )
    km = format_string("%.2f", route["distance_km"])
    ascent = format_fixed_decimals(route["ascent_m"], 0)
    conditions = concat_ws(
        " ",
        weather["summary"],
        *(
            when(weather[name].isNotNull(), format_string(template, weather[name]))
            for name, template in _MEASURE_FORMATS.items()
        ),
        transform(weather["warnings"], lambda warning: concat(lit("Note: "), warning)),
    )
    return array(
        _build_line(
            "header",
            inputs["activity_type"],
            "Outing report: %2$s (%1$s)",
            col("title"),
        ),
        _build_line("summary", inputs["activity_date"].cast("string"), "Day: %s"),
        _build_line("summary", times, "Hours: %s"),
        _build_line("summary", format_location(inputs["activity_start"]), "From: %s"),
        _build_line("summary", format_location(inputs["activity_end"]), "To: %s"),
        _build_line("summary", km, "Length: %s km with %s m of ascent", ascent),
        _build_line(
            "summary",
            when(route["is_loop"], "Loop").otherwise("Point to point"),
            "Shape: %s",
        ),
        _build_line("summary", route["source"], "Route taken from: %s"),
        _build_line("weather", weather["source"], "Weather (%s): %s", conditions),
    )


def with_report(dossiers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the report's ``title``, ``access_text`` and ``lines`` (structs of ``section, content, printed``).

    The title is the activity's English label in the phrase ``catalogue``. Empty sections
    are omitted.
    """

    def build_checklist_line(entry: Column) -> Column:
        return _build_line(
            "checklist",
            entry["item"],
            "%2$s: %1$s",
            map_lookup(entry["section"], _CHECKLIST_HEADINGS),
        )

    def build_safety_line(flag: Column) -> Column:
        return _build_line(
            "safety", format_string("[%S] %s", flag["level"], flag["message"])
        )

    def format_citation(note: Column) -> Column:
        return format_string(
            "(%s) %s [%s]", note["certainty"], note["code"], note["source"]
        )

    def build_access_line(note: Column) -> Column:
        return _build_line(
            "access", note["code"], "%2$s %3$s", format_citation(note), note["note"]
        )

    def make_line_builder(section: str) -> Callable[[Column], Column]:
        return lambda text: _build_line(section, text)

    lines = concat(
        _build_opening_lines(),
        transform("recommendation.checklist", build_checklist_line),
        transform("recommendation.risk_flags", build_safety_line),
        transform("access_notes", build_access_line),
        transform(
            array_of_non_null(null_if_empty(col("narrative"))),
            make_line_builder("narrative"),
        ),
        transform("place_facts.citations", make_line_builder("sources")),
        array(_build_line("advisory", lit(""), "%s%s", lit(ADVISORY))),
    )
    activity = col("inputs.activity_type")
    labels = catalogue.select(
        "text_key", null_if_empty(col("texts")[FALLBACK_LANGUAGE]).alias("title")
    )
    return (
        join_lookup(dossiers, labels, {"text_key": activity})
        .withColumn("title", coalesce("title", activity))
        .withColumns(
            {
                "access_text": joined(transform("access_notes", format_citation)),
                "lines": lines,
            }
        )
    )


def explode_report_lines(reports: DataFrame) -> DataFrame:
    """Explode reports into one ``plan_id, line_no, section, content, printed`` row per line."""
    return explode_with_position(reports, ["plan_id"], "lines").withColumnRenamed(
        "ord", "line_no"
    )
