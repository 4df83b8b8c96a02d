"""Checkpoint the audit trail as Merkle roots and verify replicas against those checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from waycairn.operators.audit import merkle
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import TableSpec, Warehouse

ROOTS = TableSpec(
    "audit_checkpoint", "root string NOT NULL, plans bigint", key=("root",)
)
HEADS = TableSpec(
    "audit_checkpoint_head",
    "plan_id string, events bigint, head_hash string, leaf_no bigint, proof array<string>, root string",
    key=("root", "plan_id"),
    partition_by="root",
)


class CheckpointStore:
    """Audit checkpoints keyed by Merkle root. Keep each root where audit trail writers cannot modify it."""

    def __init__(self, warehouse: Warehouse):
        self.roots = warehouse.table(ROOTS)
        self.heads = warehouse.table(HEADS)

    def take(self, audit: DataFrame) -> str | None:
        """Store each plan's head hash and proof, then the Merkle root. Return the root, or None for an empty trail.

        The audit trail is not modified, and checkpointing the same trail again adds no rows.
        """
        heads_with_proofs = staged(merkle.with_proofs(merkle.compute_plan_heads(audit)))
        if (first_row := heads_with_proofs.first()) is None:
            return None
        self.heads.insert_new(heads_with_proofs, among=col("root") == first_row.root)
        self.roots.insert_new(
            heads_with_proofs.groupBy("root").agg(count("*").alias("plans"))
        )
        return first_row.root

    def verify(self, root: str | None) -> None:
        """Raise if any stored head fails its Merkle proof, or if heads have been added or removed."""
        has_valid_proof = merkle.compute_root_from_proof(
            col("head_hash"), col("proof")
        ) == col("root")
        valid_count_expr = count_distinct(when(has_valid_proof, col("head_hash")))
        stored_count, valid_count = (
            self._heads_of(root).agg(count("*"), valid_count_expr).first()
        )
        checkpoint = self.roots.read().filter(col("root") == root).first()
        if root is not None and not (
            checkpoint and checkpoint.plans == stored_count == valid_count
        ):
            raise RuntimeError(
                f"checkpoint {root} is damaged or unknown: {valid_count} of {stored_count} stored heads lead to it"
            )

    def check(self, root: str | None, replica: DataFrame) -> DataFrame:
        """Verify the checkpoint and return its rows with the results of ``merkle.compare_with_replica``."""
        self.verify(root)
        return merkle.compare_with_replica(self._heads_of(root), replica)

    def _heads_of(self, root: str | None) -> DataFrame:
        return self.heads.read().filter(col("root") == root)
