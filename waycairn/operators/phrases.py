"""Lookups against the catalogue of translations and kit lists.

The catalogue is aggregated into one row per language and one per activity, then joined to the plans.
Arrays can then be translated in place, without exploding and regrouping them. No join hints are used:
Spark broadcasts the catalogue if it is small enough, and splits the hot keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    replace,
    sort_array,
    struct,
    when,
)

from waycairn.operators.relational import join_lookup

FALLBACK_LANGUAGE = "en"

# The supported language codes and their English names.
LANGUAGES = {
    "en": "English",
    "de": "German",
    "fr": "French",
    "es": "Spanish",
    "it": "Italian",
    "pl": "Polish",
    "ro": "Romanian",
    "nl": "Dutch",
    "pt": "Portuguese",
    "el": "Greek",
}

KIT_SECTIONS = ("personal", "activity_specific")


def with_phrasebook(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the translation maps required by ``translate`` and ``resolve_language``, based on each row's ``lang``."""
    translations = (
        catalogue.select("text_key", explode("texts").alias("book_lang", "text"))
        .filter(col("text") != "")
        .groupBy("book_lang")
        .agg(map_from_entries(collect_list(struct("text_key", "text"))))
    )
    fallback_lang = when(~col("lang").eqNullSafe(FALLBACK_LANGUAGE), FALLBACK_LANGUAGE)
    rows = join_lookup(
        rows, translations.toDF("lang", "own_phrases"), {"lang": col("lang")}
    )
    return join_lookup(
        rows, translations.toDF("lang", "fallback_phrases"), {"lang": fallback_lang}
    )


def translate(key: Column) -> Column:
    """Return the text for ``key`` in the row's language, falling back to English and then to the key itself."""
    return coalesce(col("own_phrases")[key], col("fallback_phrases")[key], key)


def resolve_language(key: Column) -> Column:
    """Return the language that ``translate`` uses for ``key``, or null if it falls back to the raw key."""
    return when(col("own_phrases")[key].isNotNull(), col("lang")).when(
        col("fallback_phrases")[key].isNotNull(), FALLBACK_LANGUAGE
    )


def fill_template(template: Column, **values: Column) -> Column:
    """Replace each ``{name}`` with its value. A null value leaves its placeholder unchanged."""
    for name, value in values.items():
        placeholder = lit(f"{{{name}}}")
        template = replace(template, placeholder, coalesce(value, placeholder))
    return template


def with_base_kit(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``<section>_kit`` columns with the ordered text keys of the activity's base checklist, or null if none."""

    def collect_keys(section: str) -> Column:
        slot = when(col("section") == section, struct("ord", "text_key"))
        return sort_array(collect_list(slot))["text_key"].alias(f"{section}_kit")

    kits = (
        catalogue.select("text_key", inline("kit_slots"))
        .groupBy("activity_type")
        .agg(*map(collect_keys, KIT_SECTIONS))
    )
    return join_lookup(requests, kits, {"activity_type": col("activity_type")})
