"""Spherical k-means over a ``vector`` column.

Each iteration scans all points once and shuffles only per-task partial sums. The sums are fixed-point
integers, so addition order does not matter and the clusters do not depend on the input partitioning.
Only the centroids are broadcast, and their number is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from waycairn.operators.vectors.matrices import (
    slice_batches,
    limit_arrow_batch_size,
    unit_matrix,
    normalize_rows,
)

# 25 MB of centroids at 768 dimensions.
MAX_CLUSTERS = 4096
MAX_ITERATIONS = 100
# Training converges once at most this fraction of points would gain over MARGIN in similarity by reassignment.
MAX_UNCONVERGED_FRACTION = 0.02
MARGIN = 0.005

_SEEDS_PER_CLUSTER = 16
# Lets one task sum two billion unit vectors without overflowing 64 bits.
_FIXED_POINT_SCALE = 2.0**32
_SAME_DIRECTION_THRESHOLD = 1 - 1e-11


@dataclass(frozen=True)
class ClusterModel:
    """Fitted clusters. Points are assigned to the most similar of ``anchors``; ``centres`` are the cluster means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


_EMPTY_MODEL = ClusterModel(np.empty((0, 0)), np.empty((0, 0)), np.empty(0, np.int64))


def fit_clusters(points: DataFrame, num_clusters: int) -> ClusterModel:
    """Fit ``num_clusters`` non-empty clusters to convergence, or one per distinct direction if there are fewer."""
    sample = sample_vectors(
        points,
        min(_validate_cluster_count(num_clusters) * _SEEDS_PER_CLUSTER, MAX_CLUSTERS),
    )
    if not len(sample):
        return _EMPTY_MODEL
    anchors = _select_seeds(sample, num_clusters)
    previous_model = None
    for _ in range(MAX_ITERATIONS):
        while len(anchors) < num_clusters:
            farthest_point = _find_farthest_point(points, anchors)
            if farthest_point is None:
                num_clusters = len(anchors)
            else:
                anchors = np.vstack([anchors, farthest_point])
                previous_model = None
        model, num_unconverged = _update_clusters(points, anchors, previous_model)
        if (
            previous_model is not None
            and num_unconverged <= MAX_UNCONVERGED_FRACTION * previous_model.sizes.sum()
        ):
            return previous_model
        anchors, previous_model = model.centres, model
    raise RuntimeError(f"the groups did not settle within {MAX_ITERATIONS} passes")


def fit_coarse_clusters(
    points: DataFrame, num_clusters: int, passes: int = 2
) -> ClusterModel:
    """Fit up to ``num_clusters`` clusters in a few iterations, which is enough to prune a search."""
    anchors = sample_vectors(points, _validate_cluster_count(num_clusters))
    model = _EMPTY_MODEL
    for _ in range(passes if len(anchors) else 0):
        model, _ = _update_clusters(points, anchors)
        anchors = model.centres
    return model


def assign_clusters(points: DataFrame, model: ClusterModel) -> DataFrame:
    """Add each point's ``cluster_id`` and its ``similarity`` to that cluster's centroid."""
    broadcast_model = points.sparkSession.sparkContext.broadcast(
        (model.anchors, model.centres)
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, centroids = broadcast_model.value
        for batch in slice_batches(batches):
            vectors = unit_matrix(batch["vector"])
            cluster_ids = _argmax_similarity(vectors @ anchors.T)
            batch = batch.append_column("cluster_id", pa.array(cluster_ids, pa.int32()))
            yield batch.append_column(
                "similarity", pa.array((vectors * centroids[cluster_ids]).sum(axis=1))
            )

    return points.mapInArrow(
        assign, f"{points.schema.toDDL()}, cluster_id int, similarity double"
    )


def _validate_cluster_count(num_clusters: int) -> int:
    if not 0 < num_clusters <= MAX_CLUSTERS:
        raise ValueError(f"the number of groups must be between 1 and {MAX_CLUSTERS}")
    return num_clusters


def _argmax_similarity(similarities: np.ndarray) -> np.ndarray:
    # Round off floating-point noise, which can vary with a row's position in its batch.
    return similarities.round(12).argmax(axis=1)


def sample_vectors(points: DataFrame, size: int) -> np.ndarray:
    """Return a deterministic sample as a matrix: the ``size`` distinct vectors with the smallest hashes."""
    hashed = points.select("vector", xxhash64("vector").alias("hash"))
    sampled_hashes = hashed.select("hash").distinct().orderBy("hash").limit(size)
    sample = (
        hashed.join(sampled_hashes, "hash", "left_semi")
        .dropDuplicates(["hash"])
        .toArrow()
    )
    return unit_matrix(sample.sort_by("hash")["vector"])


def _select_seeds(sample: np.ndarray, count: int) -> np.ndarray:
    """Greedily select seeds that maximize the total similarity of sample vectors to their nearest seed."""
    similarities = sample @ sample.T
    best_similarity = np.full(len(sample), -1.0)
    seed_indices = []
    while (
        len(seed_indices) < count and best_similarity.min() < _SAME_DIRECTION_THRESHOLD
    ):
        coverage = np.maximum(similarities, best_similarity).sum(axis=1)
        seed_indices.append(
            np.where(
                best_similarity < _SAME_DIRECTION_THRESHOLD, coverage, -np.inf
            ).argmax()
        )
        best_similarity = np.maximum(best_similarity, similarities[seed_indices[-1]])
    return sample[seed_indices]


def _find_farthest_point(points: DataFrame, anchors: np.ndarray) -> np.ndarray | None:
    """Return the point farthest from its nearest anchor, or None if every point coincides with an anchor."""
    assigned = assign_clusters(
        points.select("vector"), ClusterModel(anchors, anchors, np.zeros(len(anchors)))
    )
    farthest = assigned.orderBy(F.round("similarity", 12), xxhash64("vector")).first()
    return (
        normalize_rows(np.array([farthest.vector]))
        if farthest.similarity < _SAME_DIRECTION_THRESHOLD
        else None
    )


def _update_clusters(
    points: DataFrame, anchors: np.ndarray, previous_model: ClusterModel | None = None
) -> tuple[ClusterModel, int]:
    """Run one k-means iteration from ``anchors``, dropping empty clusters.

    If the anchors are the centroids of ``previous_model``, also count that model's unconverged points.
    """
    broadcast_anchors = points.sparkSession.sparkContext.broadcast(
        (anchors, previous_model and previous_model.anchors)
    )
    # One row per cluster: its vector sum, then its size, then its number of unconverged points.
    shape = (len(anchors), anchors.shape[1] + 2)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_anchors, previous_anchors = broadcast_anchors.value
        totals = np.zeros(shape, np.int64)
        for batch in slice_batches(batches):
            vectors = unit_matrix(batch["vector"])
            similarities = vectors @ current_anchors.T
            cluster_ids = _argmax_similarity(similarities)
            previous_ids = (
                cluster_ids
                if previous_anchors is None
                else _argmax_similarity(vectors @ previous_anchors.T)
            )
            is_unconverged = (
                similarities.max(axis=1)
                - similarities[np.arange(len(batch)), previous_ids]
                > MARGIN
            )
            terms = np.column_stack(
                [
                    np.rint(vectors * _FIXED_POINT_SCALE),
                    np.ones(len(batch)),
                    is_unconverged,
                ]
            )
            sort_order = cluster_ids.argsort()
            unique_ids, offsets = np.unique(cluster_ids[sort_order], return_index=True)
            totals[unique_ids] += np.add.reduceat(
                terms[sort_order].astype(np.int64), offsets
            )
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots, "total": totals.ravel()[slots]})

    exact_total = F.sum(col("total").cast("decimal(28)")).cast("double").alias("total")
    partial_sums = points.select("vector").mapInArrow(
        compute_partial_sums, "slot bigint, total bigint"
    )
    with limit_arrow_batch_size(points.sparkSession):
        sums = partial_sums.groupBy("slot").agg(exact_total).toArrow()
    totals = np.zeros(shape)
    totals.flat[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    non_empty = totals[:, -2] > 0
    model = ClusterModel(
        anchors[non_empty],
        normalize_rows(totals[non_empty, :-2]),
        totals[non_empty, -2].astype(np.int64),
    )
    return model, int(totals[:, -1].sum())
