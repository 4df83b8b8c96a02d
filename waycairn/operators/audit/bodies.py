"""Canonical JSON serialization of event bodies for hashing.

``to_json`` is unsuitable because it omits spaces and reformats numbers such as 1.0, so serialization
runs in Python on Arrow batches.
"""

import copy
import json
import re
import sys
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf, struct
from pyspark.sql.types import StringType

# Event body fields, in sorted serialization order.
BODY_FIELDS = ("action", "actor", "event_id", "payload", "plan_id", "ts")
EVENT_FIELDS = ("event_id", "ts", "actor", "action", "plan_id", "payload")

_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _serialize_json(value: object) -> str:
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                [
                    f"{_serialize_json(key)}: {_serialize_json(value[key])}"
                    for key in sorted(value)
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join([_serialize_json(item) for item in value]) + "]"
    return json.dumps(value)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def canonicalize_json(payloads: pd.Series, member: str | None = None) -> list[str]:
    """Canonicalize each JSON payload, or one ``member`` of it. Invalid JSON becomes ``null``."""
    # Parse numbers as bytes to preserve their formatting and distinguish them from strings.
    decoder = json.JSONDecoder(
        parse_float=str.encode,
        parse_int=str.encode,
        parse_constant=_reject_json_constant,
    )
    python_decoder = copy.copy(decoder)
    python_decoder.scan_once = json.scanner.py_make_scanner(python_decoder)

    def reserialize(payload: str, json_decoder: json.JSONDecoder) -> str:
        value = json_decoder.decode(payload)
        return _serialize_json(value.get(member) if member else value)

    def reserialize_with_fallback(payload: str) -> str:
        try:
            return reserialize(payload, decoder)
        except RecursionError:
            # The pure Python decoder needs no native stack, so only Python's recursion limit applies.
            original_limit = sys.getrecursionlimit()
            sys.setrecursionlimit(original_limit + 2 * len(payload))
            try:
                return reserialize(payload, python_decoder)
            finally:
                sys.setrecursionlimit(original_limit)

    @cache
    def canonicalize(payload: str | None) -> str:
        try:
            text = reserialize_with_fallback(payload or "")
        except ValueError:
            return "null"
        # Lone surrogates cannot be encoded as UTF-8, so keep them escaped.
        return (
            text
            if text.isascii()
            else _LONE_SURROGATE.sub(lambda match: ascii(match[0])[1:-1], text)
        )

    return [canonicalize(payload) for payload in payloads]


def json_object(*fields: str) -> Column:
    """Serialize the given columns, in order, as a JSON object. ``payload`` is nested JSON; the rest are strings."""
    template = "{" + ", ".join(f'"{field}": %s' for field in fields) + "}"

    @pandas_udf(StringType())
    def serialize_rows(rows: pd.DataFrame) -> pd.Series:
        members = [
            (
                canonicalize_json(rows[name])
                if name == "payload"
                else map(_serialize_json, rows[name])
            )
            for name in fields
        ]
        return pd.Series([template % values for values in zip(*members)], dtype=object)

    return serialize_rows(struct(*fields))


def canonical_member(document: Column, member: str) -> Column:
    """Extract one member of a JSON object in canonical form."""

    @pandas_udf(StringType())
    def serialize_member(documents: pd.Series) -> pd.Series:
        return pd.Series(canonicalize_json(documents, member), dtype=object)

    return serialize_member(document)


def event_body() -> Column:
    """Return the canonical JSON body of the row's audit event."""
    return json_object(*BODY_FIELDS)


def deduplicate_events(audit: DataFrame, *extra_columns: str) -> DataFrame:
    """Select distinct rows of the event fields and ``extra_columns``. Retried inserts produce exact duplicates."""
    return audit.select(*dict.fromkeys([*EVENT_FIELDS, *extra_columns])).distinct()
