"""Validation, upsert and deduplication rules for a vector collection."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    greatest,
    size,
    when,
)
from pyspark.sql.types import DoubleType

from waycairn.operators.curation import PLACE_KEY
from waycairn.operators.relational import first_per_group, join_lookup
from waycairn.operators.vectors.embeddings import DIMENSIONS
from waycairn.operators.vectors.matrices import unit_matrix


def cosine_similarity(a: Column, b: Column) -> Column:
    """Compute the cosine similarity of two non-null vectors of equal dimension, in double precision.

    Uses an Arrow UDF because Spark interprets ``aggregate`` and ``zip_with`` element by element, which is far slower.
    """

    @arrow_udf(DoubleType())
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((unit_matrix(left) * unit_matrix(right)).sum(axis=1))

    return similarity(a, b)


def vector_validation_error(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Return the reason a vector is invalid for storage or search, or null if it is valid."""
    max_abs_value = greatest(array_max(vector), -array_min(vector))
    return (
        when(vector.isNull(), "no vector")
        .when(size(vector) != dimensions, "wrong length")
        .when(max_abs_value == 0, "zero vector")
        .when(~(max_abs_value < float("inf")), "not finite")
    )


def validate_upserts(calls: DataFrame) -> DataFrame:
    """Return the upsert calls with a ``problem`` column holding the rejection reason, or null if valid."""
    validation_error = when(col("point_id").isNull(), "no id").otherwise(
        vector_validation_error(col("vector"))
    )
    return calls.filter(col("kind") == "upsert").withColumn("problem", validation_error)


def filter_valid_searches(calls: DataFrame) -> DataFrame:
    """Return the search calls that have a valid vector."""
    return calls.filter(
        (col("kind") == "search") & vector_validation_error(col("vector")).isNull()
    )


def newest(points: DataFrame, *group_keys: str) -> DataFrame:
    """Return the latest point in each group by ``refreshed_at``, breaking ties by ``call_id``."""
    return first_per_group(points, group_keys, [desc("refreshed_at"), desc("call_id")])


def current_points(calls: DataFrame) -> DataFrame:
    """Return the state of the collection after applying all valid upserts in order."""
    valid_upserts = validate_upserts(calls).filter(col("problem").isNull())
    return newest(
        valid_upserts.select(
            "point_id", "call_id", "vector", *PLACE_KEY, "refreshed_at"
        ),
        "point_id",
    )


def mark_stale(points: DataFrame) -> DataFrame:
    """Flag stale duplicates by adding ``kept``, ``kept_id`` and the ``similarity`` to the place's latest point.

    A point with a null place or position cannot be matched to another, and is always kept.
    """
    latest_per_place = newest(points.dropna(subset=list(PLACE_KEY)), *PLACE_KEY).select(
        *PLACE_KEY, col("point_id").alias("kept_id"), col("vector").alias("kept_vector")
    )
    kept_id = coalesce("kept_id", "point_id")
    is_kept = col("point_id") == kept_id
    similarity = when(is_kept, 1.0).otherwise(
        cosine_similarity(col("vector"), coalesce("kept_vector", "vector"))
    )
    return (
        join_lookup(points, latest_per_place, {name: col(name) for name in PLACE_KEY})
        .withColumns({"kept_id": kept_id, "kept": is_kept, "similarity": similarity})
        .drop("kept_vector")
    )
