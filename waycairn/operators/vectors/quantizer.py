"""The trained parameters of a stored IVF-PQ index: list centroids, codebooks and probe margin.

A vector is assigned to the inverted list of its most similar centroid. Its residual is split into
eight-dimensional subvectors, each encoded as one byte, the index of its nearest codeword (Jegou et al., 2011).
A code is therefore 1/32 of the vector's size.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from waycairn.operators.vectors import clustering

# The codebooks and probe margin are trained on at most this many vectors. The centroids use all vectors.
SAMPLE_SIZE = 4096

_SUBVECTOR_DIMENSIONS = 8
_CODEBOOK_SIZE = 256
_TRAINING_ITERATIONS = 5
_MIN_POINTS_PER_LIST = 128
_NEIGHBOURS = 5
# Covers neighbours that differ in random directions, as may happen for topics missing from the sample.
_MIN_PROBE_MARGIN = 0.15


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantizer. Takes at most 14 MB, since the number of lists is bounded.

    Attributes:
        centres: One unit-length centroid per inverted list.
        code_words: One codebook per subvector, indexed by that subvector's code byte.
        reach: The probe margin: the fraction of the distance to a near neighbour that may point
            directly towards another list.
    """

    centres: np.ndarray
    code_words: np.ndarray
    reach: float

    @staticmethod
    def learn(points: DataFrame, num_points: int) -> Quantizer:
        """Train a quantizer on the ``vector`` column, using about ``sqrt(num_points)`` inverted lists."""
        num_lists = max(
            1,
            min(
                math.isqrt(num_points),
                num_points // _MIN_POINTS_PER_LIST,
                clustering.MAX_CLUSTERS,
            ),
        )
        centroids = clustering.fit_coarse_clusters(
            points, num_lists, passes=min(num_lists, 3)
        ).centres.astype(np.float32)
        sample = clustering.sample_vectors(points, SAMPLE_SIZE)
        assigned_centroids = centroids[_nearest_centroids(sample, centroids)]
        codebooks = np.stack(
            [
                _train_codebook(subvectors)
                for subvectors in _parts(sample - assigned_centroids)
            ]
        )
        return Quantizer(
            centroids, codebooks, _estimate_probe_margin(sample, assigned_centroids)
        )

    @staticmethod
    def from_bytes(data: bytes) -> Quantizer:
        """Deserialize a quantizer from the output of ``to_bytes``."""
        return Quantizer(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize all fields as a NumPy archive."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest inverted list for each unit vector."""
        return _nearest_centroids(vectors, self.centres)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list IDs, codes and quantization errors of unit vectors."""
        list_ids = self.nearest_lists(vectors)
        codes = np.column_stack(
            list(
                map(
                    _nearest_codewords,
                    _parts(vectors - self.centres[list_ids]),
                    self.code_words,
                )
            )
        )
        return (
            list_ids,
            codes.astype(np.uint8),
            np.linalg.norm(vectors - self.decode(list_ids, codes), axis=1),
        )

    def decode(self, list_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their list IDs and codes."""
        return self.centres[list_ids] + self.code_words[
            np.arange(codes.shape[1]), codes
        ].reshape(len(codes), -1)

    def lists_in_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a per-query mask of lists whose boundary is close enough for a point to meet the score threshold."""
        similarities = queries @ self.centres.T
        nearest_ids = self.nearest_lists(queries)
        similarity_gap = (
            similarities[np.arange(len(nearest_ids)), nearest_ids, None] - similarities
        )
        centroid_distance = np.sqrt(
            np.maximum(2 - 2 * self.centres[nearest_ids] @ self.centres.T, 0)
        )
        cosine = thresholds.clip(0, 1)[:, None]
        return similarity_gap * cosine <= self.reach * centroid_distance * np.sqrt(
            1 - cosine**2
        )


class BroadcastQuantizer:
    """A broadcast quantizer. Only its arrays are serialized, so executors do not need this package installed."""

    def __init__(self, spark: SparkSession, quantizer: Quantizer):
        self._fields = spark.sparkContext.broadcast(vars(quantizer))

    @property
    def value(self) -> Quantizer:
        """The quantizer, rebuilt from its broadcast fields."""
        return Quantizer(**self._fields.value)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Round off floating-point noise, which can vary with a row's position in its batch.
    return (vectors @ centroids.T).round(12).argmax(axis=1)


def _parts(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, _SUBVECTOR_DIMENSIONS).swapaxes(0, 1),
        np.float32,
    )


def _nearest_codewords(pieces: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (pieces @ words.T - (words**2).sum(axis=1) / 2).argmax(axis=1)


def _train_codebook(pieces: np.ndarray) -> np.ndarray:
    codebook = pieces[:_CODEBOOK_SIZE]
    for _ in range(_TRAINING_ITERATIONS):
        assignments = _nearest_codewords(pieces, codebook)
        sums = np.column_stack(
            [
                np.bincount(assignments, component, len(codebook))
                for component in pieces.T
            ]
        )
        counts = np.bincount(assignments, minlength=len(codebook))[:, None]
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook).astype(
            np.float32
        )
    return codebook


def _estimate_probe_margin(sample: np.ndarray, assigned_centroids: np.ndarray) -> float:
    """Estimate the probe margin needed to find nearly all of the sample's near neighbours in other lists."""
    similarities = sample.astype(np.float32) @ sample.astype(np.float32).T
    k = min(_NEIGHBOURS + 1, len(sample))
    point_idx = np.repeat(np.arange(len(sample)), k)
    neighbour_idx = similarities.argpartition(-k)[:, -k:].ravel()
    centroid_diff = assigned_centroids[point_idx] - assigned_centroids[neighbour_idx]
    cosine = similarities[point_idx, neighbour_idx].clip(0, 1)
    scale = np.linalg.norm(centroid_diff, axis=1) * np.sqrt(1 - cosine**2)
    required_margins = ((sample[point_idx] * centroid_diff).sum(axis=1) * cosine)[
        scale > 0
    ] / scale[scale > 0]
    return max(
        _MIN_PROBE_MARGIN,
        np.quantile(required_margins, 0.98) if len(required_margins) else 0,
    )
