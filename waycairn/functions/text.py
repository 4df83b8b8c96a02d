"""String helpers for data in which the empty string represents a missing value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    to_json,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def empty_if_null(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def first_non_empty(*cols: Column) -> Column:
    """Return the first string that is neither null nor empty, or null if there is none."""
    return coalesce(*map(null_if_empty, cols))


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def content_uuid(*cols: Column) -> Column:
    """Hash ``cols`` into a deterministic UUID-formatted ID, so reruns produce the same IDs."""
    content = to_json(array(*(col.cast("string") for col in cols)))
    return regexp_replace(
        sha2(content, 256), "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
