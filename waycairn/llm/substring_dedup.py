"""Exact substring deduplication across a corpus, with a count-min sketch prefilter.

Most word windows are unique, and grouping them all would shuffle several times the size of the corpus.

1. Each partition's documents are staged in partition-local blocks. Text is never shuffled.
2. Each block counts its windows in a sketch, and the sketches are merged (``count_min``). Sketch width
   scales with the corpus to avoid saturation. A block receives only the merged counters that it updated.
3. A count-min sketch never underestimates, so the candidates include every duplicate window. Only the
   candidates are counted exactly, which eliminates the false positives.
4. Each block removes the words covered by its confirmed duplicates.

Hot passages do not cause skew: one that occurs in a third of all documents maps to the same counters in
every block, and adds one row per task to the aggregation. Windows are never used as join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from waycairn.llm.batches import (
    arrow_schema,
    concat_ranges,
    to_arrow_table,
    utf8_values,
    split_words,
)
from waycairn.llm.corpus import prepare_texts
from waycairn.llm.count_min import (
    MESSAGE_SCHEMA,
    ButterflyAllReduce,
    SparseCounters,
    Shape,
)
from waycairn.llm.words import generate_odd_multipliers, hash_ngrams, hash_words
from waycairn.operators.relational import shuffle_partitions
from waycairn.sources.scratch import stage_bucketed

_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start long, end long>>"
_BLOCKS_PER_BUCKET = 8
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class CountMinConfig:
    """Count-min sketch settings. They affect shuffle volume, never the result.

    The sketch has ``depth`` rows, each with ``cells_per_byte`` counters per byte of the corpus. The
    defaults give a false positive rate below 1% on prose. A task either processes a block of about
    ``block_bytes`` of text, or merges one counter range from the sketches of at most ``fan_out`` others.
    """

    depth: int = 2
    cells_per_byte: float = 2.0
    block_bytes: int = 4 << 20
    fan_out: int = 1024


def remove_duplicate_passages(
    docs: DataFrame, window_words: int = 50, config: CountMinConfig = CountMinConfig()
) -> DataFrame:
    """Remove every word covered by a duplicate window from the ``doc_id, text`` rows.

    All occurrences are removed, including the first, and duplicates within one document count too.
    Duplicates are detected on the original input. Words are split on ASCII whitespace, and windows are
    compared by a 128-bit BLAKE2 digest of their words, without normalization.

    Returns one row per document: ``doc_id``, the remaining ``text`` with its original whitespace,
    ``n_words``, ``n_removed``, and the ``removed`` ranges of word positions (end-exclusive).

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with a null id are
    dropped, duplicate ids keep the minimum text, and other columns are ignored. Empty input returns
    no rows.
    """
    block_docs, n_blocks, corpus_bytes = _assign_blocks(
        prepare_texts(docs), config.block_bytes
    )
    shape = Shape(config.depth, int(corpus_bytes * config.cells_per_byte) + 1)
    all_reduce = ButterflyAllReduce(shape, n_blocks, config.fan_out)
    result_schema = arrow_schema(_RESULT_SCHEMA)

    def sketch_block(key: tuple, documents: pa.Table) -> pa.Table:
        return all_reduce.send(
            shape.sketch(_Block(documents, window_words).hashes), key[0].as_py()
        )

    def find_candidates(
        key: tuple, documents: pa.Table, merged_counters: pa.Table
    ) -> pa.Table:
        block = _Block(documents, window_words)
        is_candidate = shape.estimated_repeated(
            shape.sketch(block.hashes).raised_by(merged_counters), block.hashes
        )
        is_edge = np.diff(is_candidate, prepend=False, append=False)
        positions, edges = (
            key[0].as_py() + n_blocks * np.flatnonzero(mask)
            for mask in (is_candidate, is_edge)
        )
        high, low = (
            np.frombuffer(b"".join(block.digests(is_candidate)), np.int64)
            .reshape(-1, 2)
            .T
        )
        # Give the edges of candidate runs unique keys, so they pass through the aggregation like unique windows.
        edge_rows = pa.table(
            {"high": edges, "low": pa.nulls(len(edges), pa.int64()), "place": edges}
        )
        return pa.concat_tables(
            [pa.table({"high": high, "low": low, "place": positions}), edge_rows]
        )

    def deduplicate_block(documents: pa.Table, singletons: pa.Table) -> pa.Table:
        block = _Block(documents, window_words)
        windows = singletons["place"].to_numpy() // n_blocks
        is_edge = singletons["is_edge"].to_numpy()
        is_duplicate = (
            np.cumsum(np.bincount(windows[is_edge], minlength=block.n_windows + 1))[:-1]
            % 2
            == 1
        )
        is_duplicate[windows[~is_edge]] = False
        return to_arrow_table(list(block.without(is_duplicate)), result_schema)

    # All three passes read the same staged table. ``place`` encodes a window's block and its index in that block.
    n_buckets = min(
        max(n_blocks // _BLOCKS_PER_BUCKET, shuffle_partitions(docs)), _MAX_BUCKETS
    )
    blocks = stage_bucketed(block_docs, "block", n_buckets).groupBy("block")
    merged_counters = all_reduce.replies(
        blocks.applyInArrow(sketch_block, MESSAGE_SCHEMA)
    )
    singletons = (
        blocks.cogroup(merged_counters.groupBy("node"))
        .applyInArrow(find_candidates, "high long, low long, place long")
        .groupBy("high", "low")
        .agg(count("*").alias("occurrences"), F.min("place").alias("place"))
        .filter(col("occurrences") == 1)
        .select(
            (col("place") % n_blocks).alias("block"),
            "place",
            col("low").isNull().alias("is_edge"),
        )
    )
    return blocks.cogroup(singletons.groupBy("block")).applyInArrow(
        deduplicate_block, _RESULT_SCHEMA
    )


def _assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int, int]:
    """Hash texts into partition-local blocks. Return the assigned rows, the block count and the total bytes."""
    partition = spark_partition_id().cast("long")
    sizes = texts.select(
        partition.alias("partition"), octet_length("text").alias("size")
    ).groupBy("partition")
    # Collects only one row per partition.
    sizes = dict(sizes.sum("size").collect())
    block_counts = [
        math.ceil(sizes.get(index, 0) / block_bytes) or 1
        for index in range(max(sizes, default=0) + 1)
    ]
    offsets = from_json(lit(str([0, *accumulate(block_counts)])), "array<long>")
    # If Spark partitions the rows differently on recomputation, only the balance of the blocks is affected.
    partition_id = col("partition").cast("int")
    block = offsets[partition_id] + pmod(
        xxhash64("doc_id"), offsets[partition_id + 1] - offsets[partition_id]
    )
    assigned = texts.withColumn("partition", partition % len(block_counts)).select(
        "doc_id", "text", block.alias("block")
    )
    return assigned, sum(block_counts), sum(sizes.values())


class _Block:
    """One block's documents and their windows, indexed deterministically across passes and task retries."""

    def __init__(self, documents: pa.Table, width: int):
        documents = documents.sort_by("doc_id")
        self._ids = documents["doc_id"].to_pylist()
        self._texts = utf8_values(documents["text"])
        self._width = width
        self._words, doc_indices = split_words(documents["text"].combine_chunks())
        self._word_counts = np.bincount(doc_indices, minlength=len(documents))
        self._window_counts = np.maximum(self._word_counts - width + 1, 0)
        self.n_windows = self._window_counts.sum()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each window. Each distinct word is hashed once."""
        encoded = self._words.dictionary_encode()
        word_hashes = hash_words(utf8_values(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
        window_starts = concat_ranges(
            np.cumsum(self._word_counts) - self._word_counts, self._window_counts
        )
        return hash_ngrams(
            word_hashes, generate_odd_multipliers(self._width, "window")
        )[window_starts]

    def digests(self, window_mask: np.ndarray) -> Iterator[bytes]:
        """Yield a digest of the words in each window selected by ``window_mask``."""
        for text, mask in zip(self._texts, self._by_document(window_mask)):
            if mask.any():
                normalized = b" ".join(text.split()) + b" "
                window_starts = np.flatnonzero(mask)
                offsets = _find_word_offsets(normalized)
                for start, end in zip(
                    offsets[window_starts].tolist(),
                    offsets[window_starts + self._width].tolist(),
                ):
                    yield blake2b(normalized[start:end], digest_size=16).digest()

    def without(self, is_duplicate: np.ndarray) -> Iterator[tuple]:
        """Yield each document's result row, with the words in duplicate windows removed."""
        for doc_id, text, n_words, mask in zip(
            self._ids, self._texts, self._word_counts, self._by_document(is_duplicate)
        ):
            removed = (
                _merge_window_ranges(np.flatnonzero(mask), self._width)
                if mask.any()
                else []
            )
            if removed:
                bounds = [0, *_find_word_offsets(text)[np.ravel(removed)], len(text)]
                text = b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            yield doc_id, text.decode(errors="replace"), n_words, sum(
                end - start for start, end in removed
            ), removed

    def _by_document(self, mask: np.ndarray) -> list[np.ndarray]:
        return np.split(mask, np.cumsum(self._window_counts)[:-1])


def _find_word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _merge_window_ranges(
    window_starts: np.ndarray, width: int
) -> list[tuple[int, int]]:
    """Return the word ranges covered by the windows, merging overlapping and adjacent ranges."""
    gaps = np.flatnonzero(np.diff(window_starts) > width)
    starts = window_starts[np.append(0, gaps + 1)]
    ends = window_starts[np.append(gaps, -1)] + width
    return list(zip(starts.tolist(), ends.tolist()))
