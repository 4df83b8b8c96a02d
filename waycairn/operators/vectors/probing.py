"""Selection of the clusters to probe for each query."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from waycairn.operators.vectors.clustering import ClusterModel

# Exceeds the rounding error of a score, so that clusters containing a tied point are also probed.
_MARGIN = 1e-6


@dataclass(frozen=True)
class ClusterStats:
    """Each cluster's centroid and size, and the minimum and mean similarity of its points to that centroid."""

    centres: np.ndarray
    sizes: np.ndarray
    least: np.ndarray
    mean: np.ndarray

    @staticmethod
    def measure(assignments: DataFrame, model: ClusterModel) -> ClusterStats:
        """Compute per-cluster statistics from the output of ``assign_clusters``."""
        stats = (
            assignments.groupBy("cluster_id")
            .agg(F.min("similarity"), F.round(avg("similarity"), 6))
            .toArrow()
        )
        cluster_ids, *aggregates = (column.to_numpy() for column in stats.columns)
        min_and_mean = np.ones((2, len(model.sizes)))
        min_and_mean[:, cluster_ids] = aggregates
        return ClusterStats(model.centres, model.sizes, *min_and_mean)

    def nearest(self, queries: np.ndarray, min_points: int) -> np.ndarray:
        """Return a mask of each query's nearest clusters, taking enough to cover ``min_points`` points."""
        order = np.argsort(-(queries @ self.centres.T).round(9), axis=1, kind="stable")
        sizes = self.sizes[order]
        return _restore_order(sizes.cumsum(axis=1) - sizes < min_points, order)

    def promising(
        self,
        queries: np.ndarray,
        probed: np.ndarray,
        thresholds: np.ndarray,
        observed_std: np.ndarray,
        allowed_misses: float,
    ) -> np.ndarray:
        """Return a mask of the clusters each query must still probe, given its score threshold.

        The angle from a query to a point is at least the angle to its centroid minus the cluster's radius.
        This bound prunes clusters without losing recall. The least likely remaining clusters are also skipped,
        as long as they are expected to contain fewer than ``allowed_misses`` better points in total. Scores in
        a cluster are assumed to be normally distributed, with the larger of the cluster's estimated standard
        deviation and the query's ``observed_std`` so far.
        """
        centroid_similarity = queries @ self.centres.T
        thresholds = thresholds[:, None]
        min_angle = np.maximum(
            np.arccos(centroid_similarity.clip(-1, 1))
            - np.arccos(self.least.clip(-1, 1)),
            0,
        )
        is_candidate = ~probed & (np.cos(min_angle) >= thresholds - _MARGIN)

        cluster_std = np.sqrt(
            np.maximum(1 - self.mean**2, _MARGIN) / self.centres.shape[1]
        )
        z_scores = np.maximum(
            thresholds - centroid_similarity * self.mean, 0
        ) / np.maximum(cluster_std, observed_std[:, None])
        expected_misses = is_candidate * self.sizes * np.exp(-(z_scores**2) / 2) / 2
        order = np.argsort(expected_misses, axis=1, kind="stable")
        return is_candidate & _restore_order(
            np.take_along_axis(expected_misses, order, axis=1).cumsum(axis=1)
            >= allowed_misses,
            order,
        )


def _restore_order(mask: np.ndarray, order: np.ndarray) -> np.ndarray:
    restored = np.empty_like(mask)
    np.put_along_axis(restored, order, mask, axis=1)
    return restored
