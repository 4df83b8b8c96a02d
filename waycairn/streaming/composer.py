"""Compose draft dossiers from the parts that agents publish separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, size, unix_micros
from pyspark.sql.streaming import StreamingQuery

from waycairn.operators import deadlines
from waycairn.operators.relational import union_all
from waycairn.sources.scratch import stage_with_metrics, staging_scope
from waycairn.sources.warehouse import TableSpec, Warehouse
from waycairn.streaming.journal import PlanJournal
from waycairn.streaming.sinks import for_each_batch

DRAFTS = TableSpec(
    "dossier_draft",
    """plan_id string, requested_at timestamp, composed_at timestamp, distance_km double, route_source string,
    weather_source string, is_forecast boolean, access_count bigint, pois bigint, species bigint,
    recommendation string, flags bigint, missing_parts array<string>""",
    key=("plan_id",),
)
_MIN_TIMESTAMP = -(2**62)


class DossierComposer:
    """Writes a plan's draft once all its parts have arrived, or ``wait_seconds`` after its request.

    Requests are matched to parts with a stream-stream outer join over that interval. A part that times out
    triggers its plan's draft, and the watermark then evicts the plan from state. The watermark is based on
    the requests' event time, with a grace period of ``patience_seconds``. Events that arrive after that
    miss the join and cause the plan's draft to be recomputed from the journal.
    """

    def __init__(
        self, warehouse: Warehouse, wait_seconds: int = 40, patience_seconds: int = 20
    ):
        self.journal = PlanJournal(
            warehouse,
            DRAFTS,
            "plan_id string, stage string, ts timestamp, message string",
        )
        self._spark = warehouse.spark
        self._wait_seconds = wait_seconds
        self._delay_seconds = wait_seconds + patience_seconds
        self._newest_micros = _MIN_TIMESTAMP

    def compose(
        self, stage_events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        self._newest_micros = (
            self.journal.events.read().agg(F.max(unix_micros("ts"))).first()[0]
            or _MIN_TIMESTAMP
        )
        events = deadlines.get_request_and_part_events(stage_events)
        base_path = self.journal.results.table.home
        return for_each_batch(
            union_all([events, self._given_up(events)]),
            self._take,
            base_path,
            every,
            mode="append",
        )

    def finish(self) -> None:
        """Compose drafts for the plans that are still pending after the stream has stopped."""
        with staging_scope(self._spark):
            plans, last_batch_id = self.journal.unsettled()
            if last_batch_id is not None:
                self.journal.results.upsert(self._drafts_of(plans), last_batch_id)

    def drafts(self) -> DataFrame:
        """Return the latest draft for each plan that has one."""
        return self.journal.results.read()

    def _given_up(self, events: DataFrame) -> DataFrame:
        """Return a ``plan_id`` row for each part that did not arrive before the timeout."""
        delay = f"{self._delay_seconds} seconds"
        expected_parts = (
            events.filter(col("stage") == deadlines.REQUEST)
            .select(col("plan_id").alias("requested"), col("ts").alias("requested_at"))
            .withWatermark("requested_at", delay)
            .dropDuplicatesWithinWatermark(["requested"])
            .withColumn("part", explode(lit(list(deadlines.PART_SCHEMAS))))
        )
        request_ts = col("requested_at")
        received_events = events.drop("message").withWatermark("ts", delay)
        is_on_time = (col("ts") >= request_ts) & (
            col("ts") <= request_ts + deadlines.seconds(self._wait_seconds)
        )
        join_condition = (
            (col("plan_id") == col("requested"))
            & (col("stage") == col("part"))
            & is_on_time
        )
        missing_parts = expected_parts.join(
            received_events, join_condition, "left"
        ).filter(col("ts").isNull())
        return missing_parts.select(col("requested").alias("plan_id"))

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        batch, metrics = stage_with_metrics(
            batch, count=count("*"), newest=F.max(unix_micros("ts"))
        )
        if not metrics["count"]:
            return
        is_overdue = (
            unix_micros("requested_at")
            <= self._newest_micros - self._delay_seconds * 1_000_000
        )
        if metrics["newest"] is not None:
            self.journal.record(batch.filter(col("stage").isNotNull()), batch_id)
            self._newest_micros = max(self._newest_micros, metrics["newest"])
        plans = batch.groupBy("plan_id").agg(
            bool_or(col("stage").isNull()).alias("given_up")
        )
        is_due = (size("missing_parts") == 0) | col("given_up") | is_overdue
        self.journal.results.upsert(
            self._drafts_of(plans).join(plans, "plan_id").filter(is_due), batch_id
        )

    def _drafts_of(self, plans: DataFrame) -> DataFrame:
        return deadlines.assemble_drafts(
            self.journal.events.rows_with(plans), self._wait_seconds
        )
