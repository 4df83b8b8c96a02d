"""Pack tokenized documents into training sequences with little padding.

Documents are split into chunks only when they exceed the context window. Spark counts the chunks of each
length, ``packing_plan`` turns that histogram into packing patterns, and each chunk is then assigned a slot
by its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from waycairn.functions.arrays import bind_once, index_range
from waycairn.llm.batches import arrow_schema, map_rows, to_arrow_table
from waycairn.llm.packing_plan import PackingPattern, plan_patterns
from waycairn.llm.tokens import TOKEN_DTYPE, Vocabulary, tokenize_documents
from waycairn.operators.relational import shuffle_partitions
from waycairn.sources.scratch import staged

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def chunk_documents(documents: DataFrame, window: int) -> DataFrame:
    """Split ``tokenize_documents`` output into full windows and a remainder: ``doc_id, start, length, doc_tokens, ids``."""
    token_bytes = TOKEN_DTYPE.itemsize

    def split_into_chunks(ids: Column) -> Column:
        doc_tokens = (octet_length(ids) / token_bytes).cast("long")
        return transform(
            index_range(doc_tokens, window),
            lambda start: struct(
                start.alias("start"),
                least(doc_tokens - start, lit(window)).alias("length"),
                doc_tokens.alias("doc_tokens"),
                substring(
                    ids, (start * token_bytes + 1).cast("int"), window * token_bytes
                ).alias("ids"),
            ),
        )

    return documents.select("doc_id", inline(bind_once(col("ids"), split_into_chunks)))


def assign_to_sequences(chunks: DataFrame, window: int) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within that sequence, preserving other columns.

    Chunks are keyed by ``doc_id`` and ``start``, with a ``length`` between 1 and ``window``. Sequences
    are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are ordered by hash,
    so assignment is deterministic for a given shuffle partition count. Empty input returns no rows.
    """
    chunks = staged(chunks.drop("sequence_id", "offset"))
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    # The slot table has only a few rows per possible length, regardless of the number of chunks.
    slots = chunks.sparkSession.createDataFrame(
        to_arrow_table(
            list(_generate_slots(plan_patterns(histogram))), arrow_schema(_SLOTS_SCHEMA)
        )
    )

    rank = col("rank")
    rank_in_slot = col("rank") - col("first_rank")
    return (
        _rank_within_length(chunks)
        .join(broadcast(slots), "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select(
            "piece.*",
            (
                col("first_sequence")
                + call_function("div", rank_in_slot, col("copies"))
            ).alias("sequence_id"),
            (col("first_offset") + rank_in_slot % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(
    assigned_chunks: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids`` and ``n_tokens`` (excluding padding).

    ``doc_ids``, ``starts`` and ``lengths`` describe its chunks in order, for attention masks. A sequence
    is padded to ``window`` unless its length is a power of two, which fits a smaller batch shape.
    """

    def make_row_mapper() -> Callable[[int, list], tuple]:
        def assemble(sequence_id: int, chunks: list[dict]) -> tuple:
            ids = np.frombuffer(
                b"".join(chunk["ids"] for chunk in chunks), TOKEN_DTYPE
            ).astype(np.int32)
            padding = np.full(
                0 if len(ids).bit_count() == 1 else window - len(ids), pad_id, np.int32
            )
            metadata = (
                [chunk[name] for chunk in chunks]
                for name in ("doc_id", "start", "length")
            )
            return sequence_id, np.concatenate([ids, padding]), len(ids), *metadata

        return assemble

    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    # Repartition first: a sequence's chunks are rarely co-located, so map-side aggregation is wasted work.
    sequences = (
        assigned_chunks.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    metadata_ddl = "doc_ids array<long>, starts array<long>, lengths array<long>"
    return map_rows(
        sequences,
        make_row_mapper,
        f"sequence_id long, token_ids array<int>, n_tokens long, {metadata_ddl}",
    )


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Tokenize, chunk and pack ``doc_id, text`` rows. Every token appears in exactly one sequence."""
    return assemble_sequences(
        assign_to_sequences(
            chunk_documents(tokenize_documents(docs, vocabulary), window), window
        ),
        window,
        pad_id,
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield the chunk rank range and target position for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeats
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += length * copies
        first_sequence += pattern.repeats


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Return ``length, rank, piece``, with a zero-based rank among chunks of the same length.

    Full windows or duplicates can heavily skew the lengths, so avoid sorting a length in a single partition.
    Chunks are numbered within shards, then offset by the cumulative count of the preceding shards.
    """
    shard = pmod(xxhash64("doc_id", "start"), lit(shuffle_partitions(chunks)))
    sharded = chunks.select("length", shard.alias("shard"), struct("*").alias("piece"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("earlier"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("piece.doc_id", "piece.start")
    )
    numbered = sharded.withColumn("in_shard", rank_in_shard).join(
        shard_offsets, ["length", "shard"]
    )
    return numbered.select(
        "length", (col("earlier") + col("in_shard") - 1).alias("rank"), "piece"
    )
