"""A distributed count-min sketch, merged from per-block sketches and too large for a single machine.

Each block counts its items into a sketch of the same shape. Most counters are zero, so only the nonzero
ones are stored. Sketches are merged by adding counters, which saturate at two.

Merging uses a butterfly all-reduce. In each step a node splits its counters into k ranges and sums one range
from the sketches of k nodes. After the last step every node holds one range of the global sum, and one bit
per counter is sent back along the same path. Each node therefore holds about one block's worth of counters
and sends a bounded number of rows, regardless of the number of blocks. Even an item that occurs in every
block takes only one counter per row sent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waycairn.llm.batches import run_starts, to_arrow_table
from waycairn.llm.words import generate_odd_multipliers
from waycairn.operators.relational import repartition_by

# Messages between nodes. ``content`` holds ``size`` counters in the reduce phase, and ``size`` bits in a reply.
MESSAGE_SCHEMA = "node long, sender long, size long, content binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "sender": pa.int64(),
        "size": pa.int64(),
        "content": pa.binary(),
    }
)


class SparseCounters(NamedTuple):
    """Nonzero counters: their sorted indices (``cells``) and whether each has saturated at two (``full``)."""

    cells: np.ndarray
    full: np.ndarray

    @staticmethod
    def of(cells: np.ndarray) -> SparseCounters:
        """Build counters by incrementing once for each index in ``cells``."""
        sorted_cells = np.sort(cells)
        starts = run_starts(sorted_cells)
        return SparseCounters(
            sorted_cells[starts], np.diff(starts, append=len(sorted_cells)) > 1
        )

    @staticmethod
    def merged(parts: Iterable[SparseCounters]) -> SparseCounters:
        """Sum partial sketches. The result equals the sketch of all their items."""
        return SparseCounters.of(
            np.concatenate(
                [
                    cells
                    for part in parts
                    for cells in (part.cells, part.cells[part.full])
                ]
            )
        )

    def are_full(self, cells: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the cells whose counter is saturated."""
        return pc.is_in(cells, pa.array(self.cells[self.full])).to_numpy(
            zero_copy_only=False
        )

    def packed(self) -> bytes:
        """Serialize as delta-encoded cell indices with saturation bits, byte-shuffled and zstd-compressed."""
        encoded = (np.diff(self.cells, prepend=0) << 1 | self.full).astype(
            "<i8", copy=False
        )
        return pa.compress(
            encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
        )

    @staticmethod
    def unpacked(content: bytes, size: int) -> SparseCounters:
        """Deserialize ``size`` counters written by ``packed``."""
        byte_planes = np.frombuffer(
            pa.decompress(content, 8 * size, "zstd"), np.uint8
        ).reshape(8, -1)
        encoded = byte_planes.T.ravel().view("<i8")
        return SparseCounters(np.cumsum(encoded >> 1), (encoded & 1).astype(bool))

    def raised_by(self, replies: pa.Table) -> SparseCounters:
        """Return these cells with global counts, read from the replies to their ``ButterflyAllReduce.send`` messages."""
        rows = replies.sort_by("sender").to_pylist()
        bits = [
            np.unpackbits(np.frombuffer(row["content"], np.uint8), count=row["size"])
            for row in rows
        ]
        return (
            SparseCounters(self.cells, np.concatenate(bits).view(bool))
            if rows
            else self
        )


@dataclass(frozen=True)
class Shape:
    """Sketch dimensions: ``depth`` rows of ``width`` counters, with cells indexed in row-major order."""

    depth: int
    width: int

    def sketch(self, hashes: np.ndarray) -> SparseCounters:
        """Build a sketch from 64-bit item hashes."""
        return SparseCounters.of(
            np.concatenate([self._cells(hashes, row) for row in range(self.depth)])
        )

    def estimated_repeated(
        self, counters: SparseCounters, hashes: np.ndarray
    ) -> np.ndarray:
        """Flag likely duplicates, the items whose minimum counter is saturated. There are no false negatives."""
        is_repeated = np.ones(len(hashes), bool)
        for row in range(self.depth):
            candidates = np.flatnonzero(is_repeated)
            is_repeated[candidates] = counters.are_full(
                self._cells(hashes[candidates], row)
            )
        return is_repeated

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        row_hashes = hashes * generate_odd_multipliers(self.depth, "count-min row")[
            row
        ] >> np.uint64(1)
        return (row_hashes // np.uint64(2**63 // self.width + 1)).view(
            np.int64
        ) + row * self.width


class ButterflyAllReduce:
    """Merges the sketches of blocks 0 to ``n_blocks - 1``, at most ``fan_out`` at a time.

    A node id has one digit per step. Each step replaces one digit with the index of a cell range.
    """

    def __init__(self, shape: Shape, n_blocks: int, fan_out: int):
        if fan_out < 2:
            raise ValueError("merging needs a fan-out of two or more")
        self.steps = next(steps for steps in count(1) if fan_out**steps >= n_blocks)
        self._base = next(base for base in count(1) if base**self.steps >= n_blocks)
        self._last_range = math.ceil(shape.depth * shape.width / self._base**self.steps)

    def send(self, counters: SparseCounters, sender: int, step: int = 0) -> pa.Table:
        """Split a node's counters into messages for the nodes of ``step``. In step 0 the senders are the blocks."""
        range_ids = counters.cells // (
            self._last_range * self._base ** (self.steps - 1 - step)
        )
        place_value, rows = self._base**step, []
        for start, end in pairwise([*run_starts(range_ids), len(range_ids)]):
            receiver = (
                sender
                + (range_ids[start] % self._base - sender // place_value % self._base)
                * place_value
            )
            part = SparseCounters(counters.cells[start:end], counters.full[start:end])
            rows.append((receiver, sender, end - start, part.packed()))
        return to_arrow_table(rows, _MESSAGE_ARROW_SCHEMA)

    def replies(self, messages: DataFrame, step: int = 0) -> DataFrame:
        """Return one reply per message, telling the sender which of its counters are saturated in the global sum."""

        def merge_and_forward(key: tuple, received: pa.Table) -> pa.Table:
            return self.send(
                SparseCounters.merged(_unpack_messages(received)),
                key[0].as_py(),
                step + 1,
            )

        by_node = repartition_by(messages, "node").groupBy("node")
        if step + 1 == self.steps:
            return by_node.applyInArrow(
                lambda received: _reply(received, _MESSAGE_ARROW_SCHEMA.empty_table()),
                MESSAGE_SCHEMA,
            )
        next_step_replies = self.replies(
            by_node.applyInArrow(merge_and_forward, MESSAGE_SCHEMA), step + 1
        )
        return by_node.cogroup(next_step_replies.groupBy("node")).applyInArrow(
            _reply, MESSAGE_SCHEMA
        )


def _unpack_messages(messages: pa.Table) -> list[SparseCounters]:
    return list(
        map(
            SparseCounters.unpacked,
            messages["content"].to_pylist(),
            messages["size"].to_pylist(),
        )
    )


def _reply(received: pa.Table, from_above: pa.Table) -> pa.Table:
    parts = _unpack_messages(received)
    is_saturated = (
        SparseCounters.merged(parts)
        .raised_by(from_above)
        .are_full(np.concatenate([part.cells for part in parts]))
    )
    bitmaps = [
        np.packbits(mask).tobytes()
        for mask in np.split(is_saturated, np.cumsum(received["size"].to_numpy())[:-1])
    ]
    return pa.table(
        [received["sender"], received["node"], received["size"], bitmaps],
        schema=_MESSAGE_ARROW_SCHEMA,
    )
