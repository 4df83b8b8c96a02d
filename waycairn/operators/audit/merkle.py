"""A Merkle tree over the chain heads of all plans, with an inclusion proof for each.

A hash chain detects edits but not truncation; an externally stored root hash detects both. Nodes are
paired left to right at each level, and an unpaired last node is promoted unchanged. Each pass builds
several levels within groups of bounded size and outputs one node per group for the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    lit,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from waycairn.functions.arrays import index_range
from waycairn.operators.audit.chain import link_events
from waycairn.operators.ordering import with_row_index
from waycairn.sources.scratch import staged, stage_with_count

# Each group holds up to 2 ** LEVELS_PER_PASS nodes.
LEVELS_PER_PASS = 8


def compute_plan_heads(audit: DataFrame) -> DataFrame:
    """Recompute each plan's chain and return its number of ``events`` and its ``head_hash``."""
    heads = link_events(audit, chain_by="plan_id").filter("is_head")
    return heads.select(
        "plan_id", col("seq").alias("events"), col("hash").alias("head_hash")
    )


def with_proofs(heads: DataFrame, levels_per_pass: int = LEVELS_PER_PASS) -> DataFrame:
    """Add ``leaf_no`` (1-based, ordered by ``plan_id``), the Merkle ``root`` and the inclusion ``proof``.

    A proof lists sibling hashes from leaf to root, each prefixed with ``L`` or ``R`` for its side.
    """
    leaves = staged(with_row_index(staged(heads), ["plan_id"], "place"))
    paths = _build_proof_paths(
        leaves.select("place", _hash_leaf(col("head_hash")).alias("hash")),
        levels_per_pass,
    )
    return leaves.join(paths, "place").select(
        *heads.columns, (col("place") + 1).alias("leaf_no"), "proof", "root"
    )


def compute_root_from_proof(head_hash: Column, proof: Column) -> Column:
    """Compute the Merkle root from a chain head and its inclusion proof."""

    def apply_proof_step(acc: Column, step: Column) -> Column:
        sibling = substr(step, lit(2))
        return when(step.startswith("L"), _hash_parent(sibling, acc)).when(
            step.startswith("R"), _hash_parent(acc, sibling)
        )

    return aggregate(proof, _hash_leaf(head_hash), apply_proof_step)


def compare_with_replica(heads: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare each plan's chain with an audit trail replica, adding ``found_events`` and ``verdict``.

    The verdict is missing, intact or changed. ``continued`` marks changed chains that were only appended to.
    """
    links = link_events(replica, chain_by="plan_id").select("plan_id", "seq", "hash")
    head_hashes = heads.select(
        col("head_hash").alias("hash"), lit(True).alias("was_head")
    )
    aggregations = F.max("seq").alias("found_events"), bool_or(
        col("was_head").isNotNull()
    ).alias("has_head")
    replica_summary = (
        links.join(head_hashes, "hash", "left").groupBy("plan_id").agg(*aggregations)
    )
    count = col("found_events")
    has_head = col("has_head")
    verdict = (
        when(count == 0, "missing")
        .when(has_head & (count == col("events")), "intact")
        .otherwise("changed")
    )
    return (
        heads.join(replica_summary, "plan_id", "left")
        .fillna({"found_events": 0, "has_head": False})
        .withColumns(
            {"verdict": verdict, "continued": has_head & (count > col("events"))}
        )
        .drop("has_head")
    )


def _hash_leaf(head_hash: Column) -> Column:
    return sha2(concat(lit("leaf:"), head_hash), 256)


def _hash_parent(left: Column, right: Column) -> Column:
    return sha2(concat(lit("node:"), left, right), 256)


def _build_proof_paths(nodes: DataFrame, height: int) -> DataFrame:
    """Return ``place``, ``proof`` and ``root`` for one level's nodes, given their 0-based ``place`` and ``hash``."""

    def append_parent_level(levels: Column, _: Column) -> Column:
        children = element_at(levels, -1)

        def compute_parent(left_idx: Column) -> Column:
            return coalesce(
                _hash_parent(children[left_idx], get(children, left_idx + 1)),
                children[left_idx],
            )

        return array_append(
            levels, transform(index_range(size(children), 2), compute_parent)
        )

    def build_proof_step(level: Column, depth: Column) -> Column:
        node_idx = call_function("shiftright", col("nth"), depth)
        return concat(
            when(node_idx % 2 == 1, "L").otherwise("R"),
            get(level, node_idx.bitwiseXOR(1)),
        )

    initial_levels = array(sort_array(collect_list(struct("place", "hash")))["hash"])
    levels = aggregate(
        index_range(lit(height)), initial_levels, append_parent_level
    ).alias("levels")
    subtrees, subtree_count = stage_with_count(
        nodes.groupBy(shiftright("place", height).alias("group")).agg(levels)
    )
    subtree_root = element_at("levels", -1)[0]
    paths = subtrees.select(
        "*", explode(index_range(size(col("levels")[0]))).alias("nth")
    ).select(
        "group",
        (shiftleft("group", height) + col("nth")).alias("place"),
        array_compact(transform("levels", build_proof_step)).alias("proof"),
        subtree_root.alias("root"),
    )
    if subtree_count <= 1:
        return paths.drop("group")
    upper_paths = _build_proof_paths(
        subtrees.select(col("group").alias("place"), subtree_root.alias("hash")), height
    )
    joined = paths.drop("root").join(
        upper_paths.toDF("group", "onward", "root"), "group"
    )
    return joined.select("place", concat("proof", "onward").alias("proof"), "root")
