"""Maintain the stored collection of embeddings produced by an external model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from waycairn.operators.vectors import collection
from waycairn.operators.vectors.embeddings import DIMENSIONS
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import TableSpec, Warehouse

COLLECTION = TableSpec(
    "vector_point",
    """point_id string NOT NULL, call_id bigint, vector array<float>, place string, lat double,
    lon double, refreshed_at timestamp""",
    key=("point_id",),
    checks=(f"size(vector) = {DIMENSIONS}",),
    bucketed=True,
)
REJECTED_UPSERTS = TableSpec(
    "vector_quarantine",
    "call_id bigint, point_id string, refreshed_at timestamp, problem string",
    key=("call_id",),
)


def apply_upserts(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Merge the valid upserts in ``calls`` and return the updated collection.

    Only the latest write per ``point_id`` is kept, so multiple refreshes can be merged in one pass and
    replaying an old one never overwrites newer data. Invalid upserts are quarantined with the rejection reason.
    """
    rejected = collection.validate_upserts(calls).filter(col("problem").isNotNull())
    warehouse.table(REJECTED_UPSERTS).insert_new(rejected)
    points = warehouse.table(COLLECTION)
    updates = collection.current_points(calls)
    if points.has_files():
        version = struct("refreshed_at", "call_id")
        stored_versions = points.read().select("point_id", version.alias("stored"))
        is_newer = col("stored").isNull() | (version > col("stored"))
        updates = staged(
            updates.join(stored_versions, "point_id", "left").filter(is_newer)
        )
    points.upsert(updates)
    return points.read()


def compact(warehouse: Warehouse) -> DataFrame:
    """Keep only the latest point per place and return the ``mark_stale`` result, including removed points."""
    points = warehouse.table(COLLECTION)
    marked = staged(collection.mark_stale(points.read()).drop("vector"))
    points.replace(
        points.read().join(marked.filter(~col("kept")), "point_id", "left_anti")
    )
    return marked
