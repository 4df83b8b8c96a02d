"""Two-sided salting that splits the work for a skewed join key into tiles of bounded size.

A key's left rows are hashed into ``left_blocks`` blocks and its right rows into ``right_blocks``.
A tile pairs one block from each side, so every left/right row pair occurs in exactly one tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE = ("left_block", "right_block")


def block_count(row_count: Column, rows_per_block: int) -> Column:
    """Return the number of blocks needed for ``row_count`` rows: at least one, even for a null count."""
    return greatest(ceil(row_count / rows_per_block), lit(1))


def assign_left_tiles(df: DataFrame, hash_key: Column) -> DataFrame:
    """Hash each row into one of ``left_blocks`` blocks and replicate it for each of ``right_blocks``."""
    return _assign_tiles(df, hash_key, "left", "right")


def assign_right_tiles(df: DataFrame, hash_key: Column) -> DataFrame:
    """Hash each row into one of ``right_blocks`` blocks and replicate it for each of ``left_blocks``."""
    return _assign_tiles(df, hash_key, "right", "left")


def _assign_tiles(
    df: DataFrame, hash_key: Column, this_side: str, other_side: str
) -> DataFrame:
    num_blocks, num_other_blocks = (
        coalesce(f"{side}_blocks", lit(1)) for side in (this_side, other_side)
    )
    return (
        df.withColumn(f"{this_side}_block", pmod(xxhash64(hash_key), num_blocks))
        .withColumn(
            f"{other_side}_block", explode(sequence(lit(0), num_other_blocks - 1))
        )
        .drop("left_blocks", "right_blocks")
    )
