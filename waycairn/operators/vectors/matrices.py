"""Helpers for converting batches of vectors from Arrow to NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Number of vectors a task processes at a time: 6 MB at 768 dimensions in double precision.
VECTORS_PER_SLICE = 1024
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at ``VECTORS_PER_SLICE`` rows for jobs run in this context. Spark's default suits narrow rows."""
    original_size = spark.conf.get(_ARROW_BATCH_SIZE_KEY)
    if 0 < int(original_size) <= VECTORS_PER_SLICE:
        yield
        return
    spark.conf.set(_ARROW_BATCH_SIZE_KEY, VECTORS_PER_SLICE)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_SIZE_KEY, original_size)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = VECTORS_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of at most ``max_rows`` rows."""
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of vectors of equal dimension to a double-precision matrix with L2-normalized rows."""
    if not len(vectors):
        return np.empty((0, 0))
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return normalize_rows(values.astype(np.float64).reshape(len(vectors), -1))
