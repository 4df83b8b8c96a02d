"""Generate place narratives for plans with a language model, grounded only in the collected facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    when,
)

from waycairn.functions.text import map_lookup, null_if_empty, empty_if_null
from waycairn.operators.completions import Model, with_completion
from waycairn.operators.phrases import FALLBACK_LANGUAGE, LANGUAGES

MAX_LISTED_NAMES = 6

INSTRUCTION = (
    "Describe this place to someone who is about to visit it, in two short paragraphs that cover its "
    "past, its scenery and its wildlife. State nothing that the given facts do not state."
)


def grounding_text(facts: Column, start_label: Column) -> Column:
    """Format the facts as labelled lines of prompt context. If no lookup was made, name only the start point."""

    def format_names(field: str) -> Column:
        return concat_ws(", ", F.slice(facts[field], 1, MAX_LISTED_NAMES))

    # The keys appear in the prompt as line labels.
    lines = {
        "History and context: ": facts["history"],
        "Landscape: ": facts["landscape"],
        "Points of interest: ": format_names("pois"),
        "Likely species nearby: ": format_names("species"),
    }
    facts_text = concat_ws(
        "\n",
        *(concat(lit(label), null_if_empty(text)) for label, text in lines.items()),
    )
    start_name = coalesce(null_if_empty(start_label), lit("an unnamed spot"))
    return when(
        facts.isNull(), format_string("The outing starts at %s.", start_name)
    ).otherwise(facts_text)


def hint_language(lang: Column) -> Column:
    """Return the name of the output language to request in the prompt, or null if no hint is needed."""
    language_name = coalesce(
        map_lookup(lang, LANGUAGES), lit(LANGUAGES[FALLBACK_LANGUAGE])
    )
    return when(lang != FALLBACK_LANGUAGE, language_name)


def with_grounding(plans: DataFrame) -> DataFrame:
    """Add ``grounding`` and ``hint_language`` to requests that include a ``place_facts`` column."""
    grounding = grounding_text(col("place_facts"), col("activity_start.label"))
    return plans.withColumns(
        {"grounding": grounding, "hint_language": hint_language(col("lang"))}
    )


def generate_narratives(dossiers: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Generate missing narratives for dossiers that have facts, and return only those dossiers.

    The narrative is ``''`` if every model fails. Plans with the same start and language share a prompt,
    so a popular place needs only one completion per language.
    """
    grounding = grounding_text(col("place_facts"), col("inputs.activity_start.label"))
    language_hint = concat(
        lit("Use no language but "), hint_language(col("lang")), lit(".")
    )
    pending = dossiers.filter((col("narrative") == "") & (grounding != ""))
    completed = with_completion(
        pending, concat_ws(" ", lit(INSTRUCTION), language_hint), grounding, models
    )
    return completed.withColumn("narrative", empty_if_null(col("reply"))).select(
        *dossiers.columns
    )
