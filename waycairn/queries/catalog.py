"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waycairn.queries import (
    audit,
    intake,
    monitoring,
    nearby,
    places,
    planning,
    replies,
    retrieval,
    review,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take exactly ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (
            places,
            replies,
            intake,
            nearby,
            planning,
            review,
            audit,
            retrieval,
            streams,
            monitoring,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
