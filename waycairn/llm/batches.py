"""Arrow batch utilities for passing data between Spark and Python functions that run in its tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of rows converted to Python objects at a time, regardless of Spark's batch size.
_ROWS_PER_BATCH = 256


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Call this while building the plan, since it needs the Spark session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    return (
        pa.table([list(values) for values in zip(*rows)], schema=schema)
        if rows
        else schema.empty_table()
    )


def utf8_values(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each string as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def slice_by_size(
    batch: pa.RecordBatch, col_name: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with under ``max_bytes`` of text in ``col_name``, excluding each slice's first row."""
    end_offsets = np.cumsum(
        pc.binary_length(batch[col_name]).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1)).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, batch.num_rows])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split strings on ASCII whitespace, returning all words in order and the source row index of each."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the start offset of each list."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(values)), pa.int32()), values
    )


def unpack_matrix(packed: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    """Decode equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)


def map_rows(
    df: DataFrame, mapper_factory: Callable[[], Callable[..., tuple]], ddl: str
) -> DataFrame:
    """Map each input row to one output row with the schema ``ddl``.

    ``mapper_factory`` is called once per task, so it can load a model or open a cache. It returns
    a function that takes a row's values, with strings as UTF-8 bytes, and returns the output row.
    """
    schema = arrow_schema(ddl)
    string_mask = [dtype == "string" for _, dtype in df.dtypes]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
                columns = batch.slice(offset, _ROWS_PER_BATCH).columns
                values = [
                    utf8_values(col) if is_str else col.to_pylist()
                    for col, is_str in zip(columns, string_mask)
                ]
                yield from to_arrow_table(
                    list(map(mapper, *values)), schema
                ).to_batches()

    return df.mapInArrow(map_batches, ddl)
