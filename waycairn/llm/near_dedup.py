"""Near-duplicate detection using LSH banding of SetSketch registers, verified on full shingle sets.

1. Sketch each document and deduplicate identical word sequences, keeping the lowest id as representative.
2. Assign documents to the same bucket when all registers of a band match.
3. Compare each bucket member with the bucket's leader (its lowest id). This connects a large cluster
   of near duplicates in linear time.
4. Resolve buckets that still span multiple components in bounded-size tiles. Pairs within a bucket's
   largest component are skipped, since they are already connected.

Each comparison first runs a likelihood test on the sketches and fetches texts only for pairs that pass.
Bucket sizes are not capped, so the connected components cover all similar pairs that share a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    log2,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from waycairn.llm.batches import (
    arrow_schema,
    map_rows,
    unpack_matrix,
    to_arrow_table,
    utf8_values,
)
from waycairn.llm.corpus import prepare_texts
from waycairn.llm.set_sketch import REGISTER_DTYPE, JointEstimate, SetSketch
from waycairn.llm.tiles import (
    LINKED,
    OPEN,
    TILE_COLUMNS,
    replicate_to_tiles,
    merge_labels,
    get_tile_pairs,
)
from waycairn.llm.words import (
    generate_odd_multipliers,
    hash_ngrams,
    sorted_distinct,
    hash_words,
)
from waycairn.operators.components import find_connected_components, with_component
from waycairn.operators.relational import broadcast_if_small, salted_join
from waycairn.sources.scratch import with_staging_cleanup, staged, stage_with_count

_TILE_KEYS = ("bucket", *TILE_COLUMNS)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s^band_registers)^bands. With the
    defaults, that is 3 in a million at 0.8 and 2 in a billion at 0.85; a lower threshold needs shorter bands.
    ``risk`` is the approximate upper bound on the likelihood test's false negative rate. Each task holds
    two blocks of about ``block_rows`` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_registers: int = 6
    risk: float = 1e-6
    block_rows: int = 256


@with_staging_cleanup
def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows into connected components by Jaccard similarity of their shingle sets.

    Returns one row per document: ``doc_id``, ``n_shingles`` (shingle set size), ``component_id`` (the
    lowest id in its component) and ``kept`` (whether the document has that id).

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle
    yields a single shingle of all its words; a null or blank text has no shingles and matches nothing.
    Sets contain the 64-bit hash of every shingle in the full text. Rows with a null id are dropped, duplicate
    ids resolve to the minimum text, and other columns are ignored. Empty input returns no rows.
    """
    texts = prepare_texts(docs)
    sketches = staged(_compute_sketches(texts, similarity))
    non_blank = sketches.filter(col("n_shingles") > 0)
    representatives = non_blank.groupBy("digest", "n_shingles", "registers")
    representatives = staged(
        representatives.agg(F.min("doc_id").alias("doc_id"), count("*").alias("size"))
    )

    members = staged(_bucket_members(representatives, similarity))
    # Most documents share no bucket, so filter them out to avoid shuffling their sketches and texts again.
    candidate_ids = broadcast_if_small(
        members.select(explode(array("doc_id", "leader")).alias("doc_id")).distinct()
    )
    candidate_sketches = representatives.select(
        "doc_id", "n_shingles", "registers"
    ).join(candidate_ids, "doc_id", "left_semi")
    candidate_texts = staged(texts.join(candidate_ids, "doc_id", "left_semi"))

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = _filter_candidates(
            _join_documents(tiles, candidate_sketches), similarity
        )
        return _verify_candidates(
            _join_documents(candidates, candidate_texts), similarity
        )

    components = find_connected_components(
        find_edges(_build_leader_tiles(members, similarity))
    )
    new_edges, n_new_edges = stage_with_count(
        find_edges(_build_unresolved_tiles(members, components, similarity))
    )
    if n_new_edges:
        components = find_connected_components(components.union(new_edges))

    digest_components = with_component(representatives, "doc_id", components).select(
        "digest", "component"
    )
    clustered = salted_join(
        non_blank,
        digest_components,
        ["digest"],
        spread_by="doc_id",
        sizes=representatives,
    )
    blank = sketches.filter(col("n_shingles") == 0).withColumn(
        "component", col("doc_id")
    )
    return clustered.unionByName(blank).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("doc_id") == col("component")).alias("kept"),
    )


def _shingle_set(words: list[bytes], multipliers: np.ndarray) -> np.ndarray:
    return sorted_distinct(hash_ngrams(hash_words(words), multipliers[: len(words)]))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    multipliers = generate_odd_multipliers(similarity.shingle_words, "shingle")
    sketch = SetSketch(similarity.bands * similarity.band_registers)

    def make_row_mapper() -> Callable[[int, bytes], tuple]:
        def sketch_document(doc_id: int, text: bytes) -> tuple:
            words = text.lower().split()
            shingles = _shingle_set(words, multipliers)
            digest = hashlib.sha256(b" ".join(words)).digest()
            return (
                doc_id,
                len(shingles),
                digest,
                sketch.registers_of(shingles).tobytes(),
            )

        return sketch_document

    return map_rows(
        texts,
        make_row_mapper,
        "doc_id long, n_shingles long, digest binary, registers binary",
    )


def _bucket_members(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``bucket, band, doc_id, leader, size`` for each bucket member except the leader (lowest id)."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    bands = (
        substring("registers", band * band_bytes + 1, band_bytes)
        for band in range(similarity.bands)
    )
    bucket_keys = [xxhash64(lit(band), values) for band, values in enumerate(bands)]
    banded = representatives.select(
        "doc_id", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = broadcast_if_small(buckets.filter(col("size") > 1))
    return salted_join(banded, shared_buckets, ["bucket"], spread_by="doc_id").filter(
        col("doc_id") != col("leader")
    )


def _build_leader_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that each pair a leader with one block of its bucket members, across all bands."""
    # Round up to a power of two so that a leader's similarly sized buckets assign a member to the same block.
    n_blocks = F.pow(2, ceil(log2(ceil(col("size") / similarity.block_rows)))).cast(
        "long"
    )
    block = n_blocks + pmod(xxhash64("doc_id"), n_blocks)
    endpoints = members.select(
        col("leader").alias("bucket"),
        block.alias("right_block"),
        explode(array("leader", "doc_id")).alias("doc_id"),
    )
    return endpoints.distinct().withColumns(
        {
            "band": lit(0),
            "left_block": lit(0).cast("long"),
            "block": when(col("doc_id") == col("bucket"), 0).otherwise(
                col("right_block")
            ),
            "component": col("doc_id"),
        }
    )


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles covering every pair of non-leaders in the same bucket but different components."""
    non_leaders = members.filter(col("size") > 2).select("bucket", "band", "doc_id")
    non_leaders = staged(with_component(non_leaders, "doc_id", components))
    unresolved_buckets = (
        non_leaders.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("main"),
            F.sum("count").alias("size"),
        )
        .filter(col("main.count") < col("size"))
    )
    member_roles = salted_join(
        non_leaders, staged(unresolved_buckets), ["bucket"], spread_by="doc_id"
    ).select(
        *non_leaders.columns,
        when(col("component") == col("main.component"), LINKED)
        .otherwise(OPEN)
        .alias("role"),
        col("main.count").alias("n_linked"),
        (col("size") - col("main.count")).alias("n_open"),
        lit(0).alias("n_guests"),
    )
    return replicate_to_tiles(member_roles, "doc_id", similarity.block_rows)


def _join_documents(tiles: DataFrame, documents: DataFrame) -> DataFrame:
    """Join document columns onto ``tiles``, salting because leaders of large clusters skew the join key."""
    tiles = staged(tiles)
    key_counts = tiles.groupBy("doc_id").agg(count("*").alias("size"))
    return salted_join(
        tiles, documents, ["doc_id"], spread_by="right_block", sizes=key_counts
    )


def _filter_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each tile's documents that pass the sketch likelihood test, with their candidate ``partners``."""
    ddl = "bucket long, left_block long, right_block long, doc_id long, component long, partners array<long>"
    schema = arrow_schema(ddl)

    def filter_tile(key: tuple, tile: pa.Table) -> pa.Table:
        left, right, pair_mask = get_tile_pairs(tile)
        ids, component, sizes = (
            tile[name].to_numpy() for name in ("doc_id", "component", "n_shingles")
        )
        registers = unpack_matrix(tile["registers"], REGISTER_DTYPE)
        band = tile["band"][0].as_py()
        earlier_bands = registers.reshape(len(ids), similarity.bands, -1)[:, :band]

        partners = {}
        is_candidate = np.zeros(len(ids), bool)
        for row, row_mask in zip(
            left, pair_mask & (component[left, None] != component[right])
        ):
            others = right[row_mask]
            # A pair may share many buckets, so compare it only in its first matching band.
            others = others[
                ~(earlier_bands[others] == earlier_bands[row]).all(axis=2).any(axis=1)
            ]
            if len(others):
                estimate = JointEstimate(
                    registers[row], sizes[row], registers[others], sizes[others]
                )
                others = others[
                    estimate.may_reach(similarity.threshold, similarity.risk)
                ]
            if len(others):
                partners[row] = ids[others]
                is_candidate[row] = is_candidate[others] = True
        key_values = [part.as_py() for part in key]
        rows = [
            (*key_values, ids[row], component[row], partners.get(row, ids[:0]))
            for row in np.flatnonzero(is_candidate)
        ]
        return to_arrow_table(rows, schema)

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(filter_tile, ddl)


def _verify_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough component edges to connect all candidate pairs whose exact Jaccard meets the threshold."""
    multipliers = generate_odd_multipliers(similarity.shingle_words, "shingle")
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()

    def are_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return n_shared * denominator >= (len(left) + len(right) - n_shared) * numerator

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            _shingle_set(text.lower().split(), multipliers)
            for text in utf8_values(tile["text"])
        ]
        row_by_id = {
            doc_id: row for row, doc_id in enumerate(tile["doc_id"].to_pylist())
        }
        component = tile["component"].to_numpy()
        merged = component.copy()
        for row, partners in enumerate(tile["partners"].to_pylist()):
            for other in map(row_by_id.__getitem__, partners):
                if merged[row] != merged[other] and are_similar(
                    shingle_sets[row], shingle_sets[other]
                ):
                    merge_labels(merged, [row, other])
        return pa.table({"node": component, "component": merged}).filter(
            merged != component
        )

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node long, component long"
    )
