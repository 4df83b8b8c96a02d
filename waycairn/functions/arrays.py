"""Helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    concat_ws,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def array_of_non_null(*cols: Column) -> Column:
    """Build an array of the non-null arguments, preserving their order."""
    return array_compact(array(*cols))


def coalesce_array(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def distinct_non_empty(values: Column, count: int | None = None) -> Column:
    """Return distinct non-empty strings in first-seen order, optionally limited to the first ``count``."""
    distinct = array_distinct(F.filter(values, lambda value: value != ""))
    return distinct if count is None else F.slice(distinct, 1, count)


def without(values: Column, excluded: Column) -> Column:
    """Remove the elements of ``excluded`` from ``values``. Unlike ``array_except``, this preserves duplicates."""
    return F.filter(values, lambda value: ~array_contains(excluded, value))


def joined(values: Column) -> Column:
    """Join an array into a semicolon-separated string for flat reports."""
    return concat_ws("; ", values)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` or its lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column, step: Column | int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array. Unlike ``sequence``, the result may be empty."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine(left, right)``.

    Appending each running total would copy the array every time. Instead, this makes log(n) passes,
    doubling the offset on each pass (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    return bind_once(
        values,
        lambda arr: aggregate(
            index_range(ceil(log2(size(arr))).cast("int")), arr, scan_step
        ),
    )
