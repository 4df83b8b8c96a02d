"""Report plans that miss their composition deadline, keeping only open plans in streaming state."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waycairn.operators import deadlines
from waycairn.operators.relational import join_lookup, shuffle_partitions, union_all
from waycairn.sources import files
from waycairn.sources.scratch import stage_with_metrics, stage_with_count, staging_scope
from waycairn.sources.warehouse import TableSpec, Warehouse
from waycairn.streaming.journal import PlanJournal
from waycairn.streaming.sinks import for_each_batch

_STAGE_EVENT_SCHEMA = "plan_id string, stage string, ts timestamp"
_STALL_SCHEMA = "plan_id string, opened_at timestamp, last_progress_at timestamp, waiting_for array<string>"
PLAN_OUTCOMES = TableSpec(
    "plan_outcome",
    f"{_STALL_SCHEMA}, overdue_events bigint, composed_at timestamp, stalled boolean",
    key=("plan_id",),
)
STALL_REPORTS = TableSpec(
    "stall_report", f"{_STALL_SCHEMA}, batch_id bigint", key=("plan_id",)
)
LATE_STAGE_EVENTS = TableSpec(
    "late_stage_event",
    f"{_STAGE_EVENT_SCHEMA}, batch_id bigint",
    key=("plan_id", "stage", "ts"),
)

_MAX_TIMESTAMP = 2**62
# Enough shards to avoid partition skew and keep only a small share of a task's plans in memory at a time.
_SHARDS_PER_PARTITION = 16


class StallMonitor:
    """Monitor whether each plan is composed within ``limit_seconds`` of its first event.

    State holds two timestamps per plan. A plan is evicted when it is composed, or when event time
    passes its deadline by ``patience_seconds``. If it is stalled at that point, it is inserted into
    ``STALL_REPORTS`` once, and the report is never retracted. Events dropped by the watermark are
    written to ``LATE_STAGE_EVENTS`` and update the plan's outcome immediately.

    Spark adds milliseconds of overhead per state key passed to Python, far more than it takes to process
    a plan's few events. State is therefore keyed by shard, with the timeout set by its oldest open plan.
    """

    def __init__(
        self, warehouse: Warehouse, limit_seconds: int = 60, patience_seconds: int = 60
    ):
        self.journal = PlanJournal(warehouse, PLAN_OUTCOMES, _STAGE_EVENT_SCHEMA)
        self.reports = warehouse.table(STALL_REPORTS)
        self.late_steps = warehouse.table(LATE_STAGE_EVENTS)
        self._limit_seconds = limit_seconds
        self._patience_seconds = patience_seconds

    def watch(
        self, stage_events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        steps = deadlines.get_progress_steps(stage_events)
        table_path = self.journal.results.table.home
        shard = pmod(xxhash64("plan_id"), lit(_get_shard_count(steps, table_path)))
        # A step with a null timestamp makes its plan expire immediately.
        event_micros = coalesce(unix_micros("ts"), lit(-_MAX_TIMESTAMP))
        composed_micros = when(
            col("stage") == deadlines.COMPOSE, event_micros
        ).otherwise(_MAX_TIMESTAMP)
        # The watermark delay includes the limit, so a plan expires when the watermark passes its first event.
        state_updates = (
            steps.withWatermark(
                "ts", f"{self._limit_seconds + self._patience_seconds} seconds"
            )
            .select(
                shard.alias("shard"),
                "plan_id",
                "ts",
                event_micros.alias("micros"),
                composed_micros.alias("composed"),
            )
            .groupBy("shard")
            .applyInPandasWithState(
                partial(_update_plan_states, self._limit_seconds * 1_000_000),
                outputStructType="plan_id string, taken_from long, closed boolean",
                stateStructType="plan_ids array<string>, opened array<long>, composed array<long>",
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
        )
        return for_each_batch(
            union_all([steps, state_updates]),
            self._take,
            table_path,
            every,
            mode="append",
        )

    def finish(self) -> None:
        """Evaluate the plans still open after the stream has ended, as if their deadlines had passed."""
        with staging_scope(self.reports.spark):
            open_plans, last_batch_id = self.journal.unsettled()
            if last_batch_id is not None:
                self._judge(open_plans, last_batch_id)

    def stalled(self) -> DataFrame:
        """Return the currently stalled plans, taking late events into account."""
        return self.journal.results.read().where("stalled").drop("stalled")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = stage_with_metrics(
            batch_df,
            steps=count("stage"),
            closed=count_if("closed"),
            earliest=F.min(unix_micros("ts")),
            earliest_taken=F.min("taken_from"),
        )
        steps = batch_df.where(col("stage").isNotNull()).select(
            "plan_id", "stage", "ts"
        )
        plans_to_evaluate = batch_df.where("closed").select("plan_id")
        late_count = 0
        if metrics["steps"]:
            self.journal.record(steps, batch_id)
        # The watermark is global, so no step is late if the stateful operator accepted the earliest one.
        if metrics["steps"] and metrics["earliest"] != metrics["earliest_taken"]:
            earliest_accepted = (
                batch_df.where(col("stage").isNull())
                .groupBy("plan_id")
                .agg(F.min("taken_from").alias("since"))
            )
            is_late = unix_micros("ts") < coalesce("since", lit(_MAX_TIMESTAMP))
            late_steps, late_count = stage_with_count(
                join_lookup(
                    steps, earliest_accepted, {"plan_id": col("plan_id")}
                ).where(is_late)
            )
        if late_count:
            late_with_batch_id = late_steps.withColumn(
                "batch_id", lit(batch_id)
            ).distinct()
            self.late_steps.insert_new(
                late_with_batch_id, among=col("batch_id") == batch_id
            )
            plans_to_evaluate = plans_to_evaluate.union(late_steps.select("plan_id"))
        if late_count or metrics["closed"]:
            self._judge(plans_to_evaluate, batch_id)

    def _judge(self, plans: DataFrame, batch_id: int) -> None:
        outcomes = deadlines.detect_stalled_plans(
            self.journal.events.rows_with(plans), self._limit_seconds
        )
        outcomes, metrics = stage_with_metrics(outcomes, stalls=count_if("stalled"))
        if metrics["stalls"]:
            self.reports.insert_new(
                outcomes.where("stalled").withColumn("batch_id", lit(batch_id))
            )
        self.journal.results.upsert(outcomes, batch_id)


def _get_shard_count(steps: DataFrame, table_path: str) -> int:
    """Return the shard count. Like Spark's state partition count, it is fixed when the stream first starts."""
    if marker_files := files.matching(steps.sparkSession, f"{table_path}/_SHARDS_*"):
        return int(marker_files[0].rpartition("_")[2])
    shard_count = _SHARDS_PER_PARTITION * shuffle_partitions(steps)
    files.create_marker_file(steps.sparkSession, f"{table_path}/_SHARDS_{shard_count}")
    return shard_count


def _update_plan_states(
    limit: int, _key: tuple, steps: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a shard's state and emit one row for each plan that has new steps or has expired.

    Each row gives the time of the plan's earliest step accepted in this batch, in microseconds, and whether it is closed.
    """
    plan_ids, *timestamp_arrays = state.getOption or ([], [], [])
    opened_at_by_plan, composed_at_by_plan = (
        dict(zip(plan_ids, timestamps)) for timestamps in timestamp_arrays
    )
    earliest_accepted = {}
    for pdf in steps:
        for plan_id, event_micros, composed_at in zip(
            *(pdf[column].tolist() for column in ("plan_id", "micros", "composed"))
        ):
            earliest_accepted[plan_id] = min(
                event_micros, earliest_accepted.get(plan_id, _MAX_TIMESTAMP)
            )
            composed_at_by_plan[plan_id] = min(
                composed_at, composed_at_by_plan.get(plan_id, _MAX_TIMESTAMP)
            )
    for plan_id, event_micros in earliest_accepted.items():
        opened_at_by_plan[plan_id] = min(
            event_micros, opened_at_by_plan.get(plan_id, _MAX_TIMESTAMP)
        )

    state_updates = []
    timeouts = {}
    watermark_ms = state.getCurrentWatermarkMs()
    for plan_id, opened_at in opened_at_by_plan.items():
        timeout_ms = opened_at // 1000 + 1
        is_closed = (
            composed_at_by_plan[plan_id] <= opened_at + limit
            or timeout_ms < watermark_ms
        )
        if not is_closed:
            timeouts[plan_id] = timeout_ms
        if is_closed or plan_id in earliest_accepted:
            state_updates.append(
                (plan_id, earliest_accepted.get(plan_id, _MAX_TIMESTAMP), is_closed)
            )
    if timeouts:
        state.update(
            (
                list(timeouts),
                [opened_at_by_plan[plan_id] for plan_id in timeouts],
                [composed_at_by_plan[plan_id] for plan_id in timeouts],
            )
        )
        state.setTimeoutTimestamp(min(timeouts.values()))
    else:
        state.remove()
    yield pd.DataFrame(state_updates, columns=["plan_id", "taken_from", "closed"])
