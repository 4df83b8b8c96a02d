"""Strict JSON parsing for payloads that may be truncated, wrapped in prose or not JSON at all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def read_json(
    text: Column, schema: str, pick: Callable[[Column], Column] = lambda doc: doc
) -> Column:
    """Parse ``text`` once and return ``pick(document)``.

    The result is null unless the text is exactly one valid JSON value of the schema's top-level type
    (object or array). ``from_json`` alone ignores trailing content, so the text is parsed inside an
    envelope whose last field is only reached if there is none. The input could close that envelope
    itself, so it is also checked as the first element of a two-element array. A field of the wrong
    type is read as null without invalidating the rest of the document.
    """
    envelope = concat(lit('{"values":['), text, lit('],"envelope_closed":true}'))
    parsed = from_json(
        envelope,
        f"values array<{schema}>, envelope_closed boolean, rejected string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        document = get(result["values"], 0)
        is_within_envelope = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
        is_single_value = (
            result["envelope_closed"]
            & (size(result["values"]) == 1)
            & is_within_envelope
        )
        is_well_formed = (
            result["rejected"].isNull() | try_parse_json(result["rejected"]).isNotNull()
        )
        return when(
            is_single_value & document.isNotNull() & is_well_formed, pick(document)
        )

    return transform(array(parsed), extract_if_valid)[0]


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. Never returns null."""
    return read_json(text, "struct<any_member: string>").isNotNull()


def variant_as_string(variant: Column) -> Column:
    """Return a ``variant`` field's value if it is a string, else null. A string schema would accept any value."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
