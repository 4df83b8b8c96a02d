"""Render transport options as localized text. The phrase catalogue can override any built-in template."""

from __future__ import annotations

import json
import tomllib
from importlib.resources import files

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    size,
    struct,
    transform,
    when,
)

from waycairn.functions.arrays import bind_once
from waycairn.functions.numbers import format_fixed_decimals
from waycairn.operators.phrases import FALLBACK_LANGUAGE, LANGUAGES, fill_template

MESSAGE_TEMPLATES = tomllib.loads(
    (files(__package__) / "transport_texts.toml").read_text(encoding="utf-8")
)


def guidance_lines(option: Column) -> Column:
    """Render an option's summary followed by its notes. Requires the columns added by ``with_phrasebook``.

    Each line is a struct of ``text_key, lang_used, km_text, minutes_text, template, message``.
    Unsupported languages fall back to English.
    """
    is_supported = col("lang").isin(*LANGUAGES)
    lang = when(is_supported, col("lang")).otherwise(FALLBACK_LANGUAGE)
    default_templates = from_json(
        lit(json.dumps(MESSAGE_TEMPLATES)), "map<string, map<string, string>>"
    )

    def render_line(name: Column) -> Column:
        def select_metric(car_field: str, cycle_field: str) -> Column:
            return when(name == "car_summary", option[car_field]).when(
                name == "cycle", option[cycle_field]
            )

        key = concat(lit("transport_"), name)
        override = when(is_supported, col("own_phrases")[key]).otherwise(
            col("fallback_phrases")[key]
        )
        line_fields = struct(
            key.alias("text_key"),
            lang.alias("lang_used"),
            bind_once(
                select_metric("distance_km", "cycle_km"),
                lambda km: format_fixed_decimals(km, 1),
            ).alias("km_text"),
            format_fixed_decimals(select_metric("duration_min", "cycle_min"), 0).alias(
                "minutes_text"
            ),
            coalesce(override, default_templates[name][lang]).alias("template"),
        )
        return bind_once(line_fields, _with_message)

    return transform(
        array_prepend(option["notes"], concat(option["travel_mode"], lit("_summary"))),
        render_line,
    )


def with_guidance_text(option: Column) -> Column:
    """Add the rendered ``summary`` and ``guidance`` (one message per note) to the option struct."""

    def add_text_fields(messages: Column) -> Column:
        return option.withField("summary", messages[0]).withField(
            "guidance", F.slice(messages, 2, size(messages))
        )

    return bind_once(guidance_lines(option)["message"], add_text_fields)


def _with_message(line: Column) -> Column:
    return line.withField(
        "message",
        fill_template(line["template"], d=line["km_text"], t=line["minutes_text"]),
    )
