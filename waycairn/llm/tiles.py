"""Partition the pairwise comparisons within an arbitrarily large group into tiles of bounded size.

Each row in a group has a role. ``LINKED`` rows are already known to be connected, and ``GUEST`` rows
are compared with each other in another group, so neither is compared with rows of the same role.
``OPEN`` rows are compared with every row. In a group of similar rows nearly all are ``LINKED``, so the
cost is linear in the group size rather than quadratic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from waycairn.functions.arrays import index_range

LINKED, OPEN, GUEST = 0, 1, 2
TILE_COLUMNS = ("left_block", "right_block")


def replicate_to_tiles(df: DataFrame, id_column: str, block_rows: int) -> DataFrame:
    """Replicate each row to every tile that needs it, adding ``TILE_COLUMNS`` and the row's ``block``.

    ``df`` must have a ``role`` column and the group's row count per role in ``n_linked``, ``n_open`` and
    ``n_guests``. The rows of each role are hashed into blocks of about ``block_rows``; a tile is a pair
    of blocks.
    """
    linked_blocks, open_blocks, guest_blocks = (
        ceil(col(name) / block_rows) for name in ("n_linked", "n_open", "n_guests")
    )
    role = col("role")
    row_hash = xxhash64(lit("block"), id_column)
    block = (
        when(role == LINKED, pmod(row_hash, linked_blocks))
        .when(role == OPEN, linked_blocks + pmod(row_hash, open_blocks))
        .otherwise(linked_blocks + open_blocks + pmod(row_hash, guest_blocks))
    )
    other_start = when(role == LINKED, linked_blocks).otherwise(0)
    other_end = (
        linked_blocks + open_blocks + when(role == GUEST, 0).otherwise(guest_blocks)
    )
    replicated = df.select(
        "*",
        block.alias("block"),
        explode(index_range(other_end - other_start)).alias("nth"),
    )
    other_block = other_start + col("nth")
    tiles = replicated.withColumns(
        {
            "left_block": least("block", other_block),
            "right_block": greatest("block", other_block),
        }
    )
    return tiles.drop("nth", "role", "n_linked", "n_open", "n_guests")


def get_tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right blocks, and a mask that selects each pair once."""
    block = tile["block"].to_numpy()
    left_block, right_block = (tile[name][0].as_py() for name in TILE_COLUMNS)
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    return left, right, (left[:, None] < right) | (left_block != right_block)


def merge_labels(labels: np.ndarray, row_indices: np.ndarray | list[int]) -> None:
    """Merge the components that contain ``row_indices`` in place, assigning them their minimum label."""
    row_labels = labels[row_indices]
    min_label = row_labels.min()
    if row_labels.max() != min_label:
        labels[np.isin(labels, row_labels[row_labels != min_label])] = min_label
