"""Streaming sinks for warehouse tables that are idempotent under batch replay."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waycairn.operators.relational import first_per_group
from waycairn.sources.scratch import staging_scope
from waycairn.sources.warehouse import TableSpec, Warehouse

COMPACTION_INTERVAL = 100


def start(
    writer: DataStreamWriter, base_path: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``base_path``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{base_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    base_path: str,
    every: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch's new or updated rows and batch ID."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with staging_scope(batch.sparkSession):
            handler(batch, batch_id)

    return start(
        stream.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup),
        base_path,
        every,
    )


class LiveTable:
    """A keyed, merge-on-read table that a stream keeps up to date.

    Rewriting a large table for every micro-batch would dominate the cost of the stream. Instead, each batch
    appends only its changed rows with its batch ID, readers take the latest row per key,
    and compaction drops superseded rows every ``compact_every`` batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.table = warehouse.table(
            replace(spec, columns=f"{spec.columns}, batch_id bigint")
        )
        self.key = list(spec.key)
        self.compact_every = compact_every

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally filtered to ``keys``."""
        versions = self.table.read()
        if keys is not None:
            versions = versions.join(keys, self.key, "left_semi")
        return self._latest(versions).drop("batch_id")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Append ``changes`` as the latest rows for their keys, compacting the table periodically."""
        self.table.append(changes.withColumn("batch_id", lit(batch_id)))
        if (batch_id + 1) % self.compact_every == 0:
            self.table.replace(self._latest(self.table.read()))

    def follow(
        self,
        stream: DataFrame,
        every: str | None,
        compute_changes: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch, _batch_id: batch,
    ) -> StreamingQuery:
        """Start a streaming query that upserts the changes from each micro-batch of ``stream``."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            self.upsert(compute_changes(batch, batch_id), batch_id)

        return for_each_batch(stream, upsert_batch, self.table.home, every)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, self.key, [desc("batch_id")])
