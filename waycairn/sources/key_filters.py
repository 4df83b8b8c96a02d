"""Append-only tables that use Bloom filters to look up small key sets without a full scan.

Each load adds partitions, called *segments*, each with a blocked Bloom filter of its keys. A filter is
stored as one row per 256-bit block, and a key sets 16 bits in one block. Equal-sized filters merge with a
bitwise OR, so they are built with a regular aggregation and probed with an equi-join on the block index.
A filter takes four to eight bytes per key, and has a false positive rate of at most about 1 in 50,000.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from waycairn.sources.scratch import stage_with_count
from waycairn.sources.warehouse import TableSpec, Warehouse

SEGMENT_COLUMN = "segment"
# Above this many keys, most filters would return a false positive, so skip probing and scan all segments.
MAX_ASKED_KEYS = 100_000

_SEGMENTS_PER_LOAD = 1 << 20
_KEYS_PER_BLOCK = 8
_WORD_COLUMNS = [f"word_{index}" for index in range(4)]
_BITS_PER_WORD = 4
# Maximum rows in a broadcast filter (about 15 MB). Beyond two million keys, the false positive rate grows instead.
_BROADCAST_BLOCKS = 1 << 18


def get_segment_count(row_count: int) -> int:
    """Return the number of segments for a load. Segment count and size both grow with the square root of ``row_count``."""
    return min(math.isqrt(row_count) // 16 + 1, _SEGMENTS_PER_LOAD)


def get_segment_id(load_no: int, segment_index: Column) -> Column:
    """Return the table-wide ID of the segment at ``segment_index`` within a load."""
    return segment_index.cast("bigint") + load_no * _SEGMENTS_PER_LOAD


def build_bloom_filters(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter over each segment's ``key_hash`` values, sized by its ``blocks`` column."""
    return merge_bloom_filters(
        hashes.select(SEGMENT_COLUMN, "blocks", *_block_and_bitmask_columns())
    )


def merge_bloom_filters(filters: DataFrame) -> DataFrame:
    """Merge Bloom filters with a bitwise OR into one filter per segment and size."""
    return filters.groupBy(SEGMENT_COLUMN, "blocks", "block").agg(
        *(bit_or(word).alias(word) for word in _WORD_COLUMNS)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on its columns, plus possible false positives, without shuffling ``df``.

    Only a bounded-size Bloom filter is broadcast, regardless of the number of keys. Matching is null-safe.
    """
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    hash_columns = key_hash.alias("key_hash"), lit(_BROADCAST_BLOCKS).alias("blocks")
    blocks = (
        build_bloom_filters(keys.select(lit(0).alias(SEGMENT_COLUMN), *hash_columns))
        .select("block", *_WORD_COLUMNS)
        .alias("held")
    )
    probes = (
        df.select(struct("*").alias("row"), *hash_columns)
        .select("row", *_block_and_bitmask_columns())
        .alias("asked")
    )
    join_conditions = [
        "held.block = asked.block",
        *(f"(held.{word} & asked.{word}) = asked.{word}" for word in _WORD_COLUMNS),
    ]
    return probes.join(
        broadcast(blocks), [*map(expr, join_conditions)], "left_semi"
    ).select("row.*")


def _block_and_bitmask_columns() -> list[Column]:
    def build_bitmask(word: str) -> Column:
        bit_positions = (
            f"int(shiftright(xxhash64(key_hash, '{word}'), {6 * index}) & 63)"
            for index in range(_BITS_PER_WORD)
        )
        return expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        ).alias(word)

    return [
        pmod("key_hash", "blocks").alias("block"),
        *map(build_bitmask, _WORD_COLUMNS),
    ]


class BloomFilteredTable:
    """A table with Bloom filters on the ``by`` columns, which default to its key and must be functionally dependent on it."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, by: Sequence[str] = ()):
        self.table = warehouse.table(
            replace(
                spec,
                columns=f"{spec.columns}, {SEGMENT_COLUMN} bigint",
                partition_by=SEGMENT_COLUMN,
            )
        )
        filter_schema = ", ".join(
            f"{name} bigint"
            for name in (SEGMENT_COLUMN, "blocks", "block", *_WORD_COLUMNS)
        )
        self.filters = warehouse.table(TableSpec(f"{spec.name}_filter", filter_schema))
        self._by = list(by or spec.key)

    def read(self, segments: Sequence[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given segments."""
        df = self.table.read()
        return (
            df
            if segments is None
            else df.filter(col(SEGMENT_COLUMN).isin(list(segments)))
        ).drop(SEGMENT_COLUMN)

    def loaded_by(self, load_no: int) -> DataFrame:
        """Return the rows written by the given load."""
        first_segment, last_segment = (
            get_segment_id(load_no, lit(index)) for index in (0, _SEGMENTS_PER_LOAD - 1)
        )
        return (
            self.table.read()
            .filter(col(SEGMENT_COLUMN).between(first_segment, last_segment))
            .drop(SEGMENT_COLUMN)
        )

    def segments_with(
        self, keys: DataFrame, few_copies: bool = False
    ) -> list[int] | None:
        """Return the segments that may contain any of ``keys``, or None if there are too many keys for pruning.

        With ``few_copies``, the row count is a proxy for the distinct key count, so exceeding the limit needs no full scan.
        """
        if not self.filters.has_files():
            return []
        if few_copies and keys.select().offset(MAX_ASKED_KEYS).take(1):
            return None
        hashes, key_count = stage_with_count(keys.select(self._key_hash()).distinct())
        if key_count > MAX_ASKED_KEYS:
            return None
        filters = self.filters.read()
        filter_sizes = lit(
            [size for (size,) in filters.select("blocks").distinct().collect()]
        ).cast("array<bigint>")
        probes = hashes.withColumn("blocks", explode(filter_sizes)).select(
            "blocks", *_block_and_bitmask_columns()
        )
        matches = filters.join(probes, ["blocks", "block"])
        for word in _WORD_COLUMNS:
            matches = matches.filter(
                filters[word].bitwiseAND(probes[word]) == probes[word]
            )
        return sorted(
            segment
            for (segment,) in matches.select(SEGMENT_COLUMN).distinct().collect()
        )

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys`` on the Bloom filter columns."""
        return self.read(self.segments_with(keys)).join(
            keys.select(*self._by).distinct(), self._by, "left_semi"
        )

    def unseen(self, df: DataFrame, few_copies: bool = False) -> DataFrame:
        """Return one row per key not yet stored. Bloom filters only prune files; the anti-join keeps the result exact."""
        key_columns = list(self.table.spec.key)
        return df.join(
            self.read(self.segments_with(df, few_copies)), key_columns, "left_anti"
        ).dropDuplicates(key_columns)

    def insert_new(self, df: DataFrame, load_no: int) -> int:
        """Append only the ``unseen`` rows, making the load idempotent, and return the inserted row count."""
        return self.append(self.unseen(df), load_no)

    def append(self, df: DataFrame, load_no: int) -> int:
        """Append rows, hash-partitioned by key into the given load's segments, and return the row count."""
        df, row_count = stage_with_count(df)
        segment = get_segment_id(
            load_no, pmod(F.hash(*self._by), lit(get_segment_count(row_count)))
        )
        return row_count and self.append_segments(
            df.withColumn(SEGMENT_COLUMN, segment)
        )

    def append_segments(self, df: DataFrame, *order: str) -> int:
        """Append staged rows that already have a segment column, sorted by ``order`` within each file.

        Filters are written first, so a failed data write can cause false positives but never false negatives.
        """
        hashes = df.select(SEGMENT_COLUMN, self._key_hash()).distinct()
        block_count = F.pow(2.0, ceil(log2(ceil(count("*") / _KEYS_PER_BLOCK)))).cast(
            "bigint"
        )
        self.filters.append(
            build_bloom_filters(
                hashes.join(
                    hashes.groupBy(SEGMENT_COLUMN).agg(block_count.alias("blocks")),
                    SEGMENT_COLUMN,
                )
            )
        )
        return self.table.append(
            df.hint("rebalance", SEGMENT_COLUMN).sortWithinPartitions(
                SEGMENT_COLUMN, *order
            )
        )

    def _key_hash(self) -> Column:
        return xxhash64(
            *(col(name).cast(self.table.schema[name].dataType) for name in self._by)
        ).alias("key_hash")
