"""Trace each event's hash links back to the root of its chain using pointer jumping.

An event's *path* runs from the event to ``ancestor``, the first event not yet traversed, and counts
the links (``depth``) and edited events (``edits``) along it. A path with a null ancestor is resolved.
Appending the ancestor's path doubles the path length, so the number of joins is logarithmic in the
chain length.

Most links connect events that are close in time, so paths are first compressed within time-ordered
batches, and the iterative joins run only on the few events still referenced as ancestors. Timestamps
only affect batching, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    get,
    sort_array,
    struct,
    when,
)

from waycairn.operators.audit.verify import verify_event_hashes, filter_sealed_events
from waycairn.operators.relational import join_nullable_lookup, top_per_group
from waycairn.sources.scratch import staged, stage_with_metrics

_PATH_SCHEMA = "event_id string, ancestor string, root string, anchored boolean, depth bigint, edits bigint"


def trace_lineage(audit: DataFrame) -> DataFrame:
    """Return each sealed event's root and depth, and whether its history is complete and unedited."""
    sorted_paths = staged(_build_parent_paths(audit)).orderBy("ts", "event_id")
    paths, metrics = stage_with_metrics(
        sorted_paths.mapInArrow(_compress_paths_in_batches, _PATH_SCHEMA),
        open=count("ancestor"),
    )
    if metrics["open"]:
        ancestor_ids = paths.select(col("ancestor").alias("event_id")).distinct()
        paths = _extend_paths(
            paths, _resolve_paths(paths.join(ancestor_ids, "event_id", "left_semi"))
        )

    has_root = col("root").isNotNull()
    return paths.select(
        "event_id",
        col("root").alias("root_event_id"),
        when(has_root, col("depth")).alias("depth"),
        "anchored",
        when(has_root, col("edits")).alias("edited_on_path"),
        (col("anchored") & (col("edits") == 0)).alias("trusted"),
    )


def _build_parent_paths(audit: DataFrame) -> DataFrame:
    """Build each event's path to its parent: the lowest-ID other event whose hash matches its ``prev_hash``."""
    event_ids_by_hash = (
        top_per_group(
            filter_sealed_events(audit).select("hash", "event_id").distinct(),
            ["hash"],
            ["event_id"],
            2,
        )
        .groupBy("hash")
        .agg(sort_array(collect_list("event_id")).alias("holders"))
    )
    parent_hash = when(col("prev_hash") != "", col("prev_hash"))
    parent_id = get(array_remove("holders", col("event_id")), 0)
    return join_nullable_lookup(
        verify_event_hashes(audit),
        event_ids_by_hash,
        "hash",
        parent_hash,
        spread_by=col("event_id"),
    ).select(
        "event_id",
        parent_id.alias("ancestor"),
        when(parent_id.isNull(), col("event_id")).alias("root"),
        parent_hash.isNull().alias("anchored"),
        parent_id.isNotNull().cast("bigint").alias("depth"),
        (~col("hash_ok")).cast("bigint").alias("edits"),
        "ts",
    )


def _compress_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compress each path by following its ancestors within the same batch."""
    for batch in batches:
        ancestor_idx = (
            pc.index_in(batch["ancestor"], batch["event_id"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        depth, edits = (batch[name].to_numpy().copy() for name in ("depth", "edits"))
        end_idx = np.arange(len(batch))
        for _ in range(len(batch).bit_length()):
            active_idx = np.flatnonzero(ancestor_idx >= 0)
            next_idx = ancestor_idx[active_idx]
            depth[active_idx] += depth[next_idx]
            edits[active_idx] += edits[next_idx]
            end_idx[active_idx], ancestor_idx[active_idx] = (
                end_idx[next_idx],
                ancestor_idx[next_idx],
            )
        end_columns = {
            name: batch[name].take(end_idx) for name in ("ancestor", "root", "anchored")
        }
        yield pa.record_batch(
            {
                "event_id": batch["event_id"],
                **end_columns,
                "depth": depth,
                "edits": edits,
            }
        )


def _resolve_paths(paths: DataFrame) -> DataFrame:
    """Apply pointer jumping until no more paths resolve. Any unresolved paths lead into a cycle."""
    prev_unresolved_count = None
    while True:
        paths, metrics = stage_with_metrics(paths, open=count("ancestor"))
        if metrics["open"] in (0, prev_unresolved_count):
            return paths
        prev_unresolved_count = metrics["open"]
        paths = _extend_paths(paths, paths)


def _extend_paths(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with its ancestor's path from ``ancestor_paths``."""
    is_unresolved = col("ancestor").isNotNull()
    continuations = ancestor_paths.select(
        col("event_id").alias("ancestor"), struct("*").alias("rest")
    )
    extended = (
        paths.filter(is_unresolved)
        .join(continuations, "ancestor")
        .select(
            "event_id",
            "rest.ancestor",
            "rest.root",
            "rest.anchored",
            (col("depth") + col("rest.depth")).alias("depth"),
            (col("edits") + col("rest.edits")).alias("edits"),
        )
    )
    return paths.filter(~is_unresolved).unionByName(extended)
