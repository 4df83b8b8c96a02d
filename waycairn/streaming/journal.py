"""Persistent event history for streams that keep only open plans in state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from waycairn.sources.key_filters import BloomFilteredTable
from waycairn.sources.scratch import stage_with_metrics
from waycairn.sources.warehouse import TableSpec, Warehouse
from waycairn.streaming.sinks import LiveTable


class PlanJournal:
    """Stores a stream's event history and a live table with one derived result per plan.

    An event can arrive days after its plan was evicted from state and still change the result. The plan's
    other events are then looked up with Bloom filters, so a batch reads a few files instead of the full history.
    A replayed batch appends its events again, so results must not be affected by duplicates.
    """

    def __init__(self, warehouse: Warehouse, results: TableSpec, event_columns: str):
        spec = TableSpec(
            f"{results.name}_journal",
            f"{event_columns}, batch_id bigint",
            key=("plan_id",),
        )
        self.events = BloomFilteredTable(warehouse, spec)
        self.results = LiveTable(warehouse, results)

    def record(self, events: DataFrame, batch_id: int) -> None:
        """Append a batch's distinct events to the journal."""
        self.events.append(
            events.withColumn("batch_id", lit(batch_id)).distinct(), batch_id
        )

    def unsettled(self) -> tuple[DataFrame, int | None]:
        """Return the plans whose result is missing or stale, and the latest batch ID among their events."""
        event_batches = (
            self.events.read()
            .groupBy("plan_id")
            .agg(F.max("batch_id").alias("heard_in"))
        )
        result_batches = (
            self.results.table.read()
            .groupBy("plan_id")
            .agg(F.max("batch_id").alias("settled_in"))
        )
        stale_plans = event_batches.join(result_batches, "plan_id", "left").filter(
            col("heard_in") > coalesce("settled_in", lit(-1))
        )
        plans, metrics = stage_with_metrics(stale_plans, last_batch=F.max("heard_in"))
        return plans, metrics["last_batch"]
