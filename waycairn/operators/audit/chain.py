"""Hash chain construction.

Each hash depends on the previous one, so hashing within a chain is sequential. Serialization, sorting
and separate chains run in parallel. Long chains are split into segments of bounded size. A sequential
pass keeps only each segment's starting hash, and then all segments are linked in parallel. No task
holds more than one segment, and losing an executor requires recomputing at most one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from waycairn.operators.audit.bodies import deduplicate_events, event_body
from waycairn.sources.scratch import StagedIterations, staged, stage_with_metrics

EVENTS_PER_SEGMENT = 250_000

_ORDER_COLUMNS = ("ts", "event_id")
# Long chains are range-partitioned together. A segment is one chain's events within one partition.
_SEGMENT_KEY = ["chain", "range"]


class ChainHead(NamedTuple):
    """The latest hash and last assigned sequence number of a chain."""

    hash: str = ""
    seq: int = 0


def get_chain_heads(audit: DataFrame, chain_by: str | None = None) -> DataFrame:
    """Return the head of each ``chain`` as the ``seq`` and ``prev_hash`` to resume from.

    Late-arriving events are chained after newer ones, so ``seq``, if present, takes precedence over time.
    """
    seq = zeroifnull("seq") if "seq" in audit.columns else lit(0)
    last = F.max(
        struct(
            seq.cast("bigint").alias("seq"),
            *_ORDER_COLUMNS,
            col("hash").alias("prev_hash"),
        )
    )
    heads = (
        audit.where(col("hash").isNotNull())
        .groupBy(_chain_key(chain_by).alias("chain"))
        .agg(last.alias("last"))
    )
    return heads.select("chain", "last.seq", "last.prev_hash")


def get_global_chain_head(audit: DataFrame) -> ChainHead:
    """Return the head of the global chain."""
    last = get_chain_heads(audit).first()
    return ChainHead(last.prev_hash, last.seq) if last else ChainHead()


def link_events(
    events: DataFrame,
    chain_by: str | None = None,
    head: ChainHead | DataFrame = ChainHead(),
    leg_events: int = EVENTS_PER_SEGMENT,
    order: Sequence[str] = _ORDER_COLUMNS,
) -> DataFrame:
    """Deduplicate events and hash-chain them by the ``order`` columns, per ``chain_by`` or globally.

    Each chain resumes from ``head``, or from its own row if ``head`` comes from ``get_chain_heads``. The
    result has the event fields, ``seq``, ``prev_hash``, ``hash``, and ``is_head`` marking each chain's last event.
    """
    chain = _chain_key(chain_by)
    # Counting before deduplication can only overestimate chain length, and avoids reading payloads here.
    long_chains = (
        events.groupBy(chain.alias("chain")).count().where(col("count") > leg_events)
    )
    events = deduplicate_events(events, *order).withColumns(
        {"chain": chain, "body": event_body()}
    )
    if long_chains.isEmpty():
        return _link_segments(_with_chain_head(events, head), ["chain"], order)

    long_chains, metrics = stage_with_metrics(long_chains, events=F.sum("count"))
    events = staged(events)
    short_df, long_df = (
        events.join(long_chains, "chain", how) for how in ("left_anti", "left_semi")
    )
    long_df = long_df.repartitionByRange(
        math.ceil(metrics["events"] / leg_events), "chain", *order
    )
    long_df = staged(long_df.withColumn("range", spark_partition_id()), "range")
    segments = _link_segments(
        long_df.join(_compute_segment_starts(long_df, head, order), _SEGMENT_KEY),
        _SEGMENT_KEY,
        order,
    )
    segments = segments.withColumn(
        "is_head", col("is_head") & col("next_range").isNull()
    ).drop("next_range")
    return _link_segments(
        _with_chain_head(short_df, head), ["chain"], order
    ).unionByName(segments)


def _chain_key(chain_by: str | None) -> Column:
    return col(chain_by) if chain_by else lit("")


def _with_chain_head(df: DataFrame, head: ChainHead | DataFrame) -> DataFrame:
    if isinstance(head, DataFrame):
        return df.join(head, "chain", "left").fillna({"seq": 0, "prev_hash": ""})
    return df.withColumns(
        {"seq": lit(head.seq).cast("bigint"), "prev_hash": lit(head.hash)}
    )


def _next_hash(previous: str, body: str) -> str:
    return hashlib.sha256((previous + body).encode()).hexdigest()


def _compute_segment_starts(
    events: DataFrame, head: ChainHead | DataFrame, order: Sequence[str]
) -> DataFrame:
    """Compute each segment's starting ``seq`` and ``prev_hash``, processing the n-th segments of all chains together."""
    chain_window = Window.partitionBy("chain").orderBy("range")
    window_columns = {
        "turn": row_number().over(chain_window),
        "next_range": lead("range").over(chain_window),
    }
    segments = staged(
        events.select(*_SEGMENT_KEY).distinct().withColumns(window_columns)
    )
    has_next_segment = col("next_range").isNotNull()
    schedule = (
        segments.where(has_next_segment)
        .groupBy("turn")
        .agg(collect_set("range"))
        .collect()
    )

    starts = StagedIterations(events.sparkSession)
    current_starts = starts.add(
        _with_chain_head(segments.where(col("turn") == 1), head)
    )
    for _, ranges in sorted(schedule):
        next_starts = (
            events.where(col("range").isin(ranges))
            .join(current_starts.where(has_next_segment), _SEGMENT_KEY)
            .select("chain", "next_range", "seq", "prev_hash", *order, "body")
            .groupBy("chain")
            .applyInArrow(
                lambda segment: _compute_next_segment_start(segment, order),
                "chain string, range int, seq bigint, prev_hash string",
            )
        )
        current_starts = starts.add(segments.join(next_starts, _SEGMENT_KEY))
    return starts.read().drop("turn")


def _compute_next_segment_start(segment: pa.Table, order: Sequence[str]) -> pa.Table:
    bodies = segment.select([*order, "body"]).sort_by(
        [(name, "ascending") for name in order]
    )["body"]
    return pa.table(
        {
            "chain": segment["chain"][:1],
            "range": segment["next_range"][:1],
            "seq": [segment["seq"][0].as_py() + len(segment)],
            "prev_hash": [
                reduce(_next_hash, bodies.to_numpy(), segment["prev_hash"][0].as_py())
            ],
        }
    )


def _link_segments(
    events: DataFrame, segment_key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Link events per ``segment_key``. Every row must carry its segment's starting ``seq`` and ``prev_hash``."""
    passthrough_columns = events.drop(*segment_key, "body", "seq", "prev_hash").columns
    schema = (
        events.select(*passthrough_columns, "seq", "prev_hash")
        .schema.add("hash", "string")
        .add("is_head", "boolean")
    )

    def link_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seq = prev_hash = None
        for batch in batches:
            links = []
            inputs = batch.select(["seq", "prev_hash", "body", "is_head"]).to_pandas()
            for start_seq, start_hash, body, is_head in inputs.itertuples(
                index=False, name=None
            ):
                if prev_hash is None:
                    seq, prev_hash = start_seq, start_hash
                seq += 1
                digest = _next_hash(prev_hash, body)
                links.append((seq, prev_hash, digest, is_head))
                prev_hash = None if is_head else digest
            link_columns = dict(
                zip(("seq", "prev_hash", "hash", "is_head"), zip(*links))
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_columns} | link_columns
            )

    is_last = (
        lead("event_id").over(Window.partitionBy(*segment_key).orderBy(*order)).isNull()
    )
    return (
        events.withColumn("is_head", is_last)
        .sortWithinPartitions(*segment_key, *order)
        .mapInArrow(link_sorted_batches, schema)
    )
