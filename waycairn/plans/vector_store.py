"""A vector collection with a persistent search index, supporting upserts and searches.

Points are partitioned by inverted list and store both the vector and its quantized code. Upserts are append-only:
they write the new versions, plus a tombstone in the list of each replaced version. Once the table has grown
severalfold, the index is retrained and the live points are written to the next generation's table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)

from waycairn.operators.curation import PLACE_KEY
from waycairn.operators.relational import union_all
from waycairn.operators.vectors import coded_search, collection
from waycairn.operators.vectors.quantizer import Quantizer, BroadcastQuantizer
from waycairn.plans.vectors import COLLECTION, REJECTED_UPSERTS
from waycairn.sources.scratch import stage_with_metrics, stage_with_count, staging_scope
from waycairn.sources.warehouse import Table, TableSpec, Warehouse

# Retrain the index when its table exceeds this multiple of its row count at training time.
GROWTH = 4

GENERATIONS = TableSpec(
    "vector_index",
    "generation int, learnt_from bigint, quantizer binary",
    key=("generation",),
)
ANSWERS = TableSpec(
    "vector_answer",
    """call_id bigint, ord int, point_id string, upsert_call_id bigint, place string, lat double, lon double,
    score double""",
    key=("call_id",),
)
_POINT_COLUMNS = ("point_id", "call_id", "vector", *PLACE_KEY, "refreshed_at")


class IndexGeneration(NamedTuple):
    """One index version: its quantizer, point count at training time and table of encoded points."""

    number: int
    learnt_from: int
    quantizer: BroadcastQuantizer
    lists: Table


class VectorStore:
    """The vector collection of a warehouse, persisted across sessions. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._generations = warehouse.table(GENERATIONS)
        self._rejected = warehouse.table(REJECTED_UPSERTS)
        latest = self._generations.read().orderBy(desc("generation")).first()
        self.index = latest and self._generation(
            *latest[:2], Quantizer.from_bytes(latest.quantizer)
        )

    def points(self, cluster_ids: list[int] | None = None) -> DataFrame:
        """Return the live points, optionally reading only the partitions in ``cluster_ids``."""
        rows = self._rows()
        return _get_live_points(
            rows
            if cluster_ids is None
            else rows.filter(col("cluster_id").isin(cluster_ids))
        )

    def upsert(self, calls: DataFrame) -> int:
        """Apply the valid upserts in ``calls``, quarantine invalid ones, and return the number of points changed.

        The latest write per ID wins, so the operation is idempotent and a retry completes an interrupted write.
        """
        self._rejected.insert_new(
            collection.validate_upserts(calls).filter(col("problem").isNotNull())
        )
        rows = self._rows()
        incoming = collection.current_points(calls)
        is_tombstone = col("retires")
        existing = (
            rows.join(calls.select("point_id").distinct(), "point_id", "left_semi")
            .groupBy("point_id", "call_id", "refreshed_at", "cluster_id")
            .agg(bool_or(is_tombstone).alias("retires"))
            .filter(~is_tombstone)
        )
        newest_first = Window.partitionBy("point_id").orderBy(
            desc("refreshed_at"), desc("call_id"), is_tombstone.desc()
        )
        changes, metrics = stage_with_metrics(
            union_all([incoming, existing])
            .withColumn("retires", col("cluster_id").isNotNull())
            .withColumn("wins", row_number().over(newest_first) == 1)
            .filter(col("wins") != is_tombstone),
            changes=F.count("*"),
            written=count_if(~is_tombstone),
        )
        if not metrics["changes"]:
            return 0
        new_versions = changes.filter(~is_tombstone).select(*_POINT_COLUMNS)
        tombstones = changes.filter(is_tombstone)
        if (
            self.index
            and rows.count() + metrics["changes"] <= GROWTH * self.index.learnt_from
        ):
            new_rows = union_all([self._coded(new_versions, self.index), tombstones])
            self.index.lists.append(new_rows.hint("rebalance", "cluster_id"))
        else:
            self._learn(
                _get_live_points(rows)
                .join(tombstones, "call_id", "left_anti")
                .select(*_POINT_COLUMNS)
                .union(new_versions)
            )
        return metrics["written"]

    def search(
        self,
        calls: DataFrame,
        keep: int = 5,
        tile: coded_search.TileSize = coded_search.TileSize(),
    ) -> DataFrame:
        """Return approximate nearest neighbours with exact scores for valid search ``calls``, as ``ANSWERS`` rows."""
        if self.index is None:
            return calls.sparkSession.createDataFrame([], ANSWERS.columns).limit(0)
        queries = collection.filter_valid_searches(calls).select(
            col("call_id").alias("search_id"), "vector"
        )
        rows = self._rows().drop("refreshed_at")

        def read_lists(
            filter_fn: Callable[[DataFrame], DataFrame], cluster_ids: list[int]
        ) -> DataFrame:
            return filter_fn(
                rows.filter(col("cluster_id").isin(cluster_ids))
            ).withColumnRenamed("call_id", "upsert_call_id")

        read_live = partial(read_lists, _get_live_points)
        read_all_versions = partial(read_lists, _drop_tombstones)
        results = coded_search.search_inverted_lists(
            queries, read_live, self.index.quantizer, keep, tile, read_all_versions
        )
        result_columns = "ord", "point_id", "upsert_call_id", *PLACE_KEY, "score"
        return results.select(col("search_id").alias("call_id"), *result_columns)

    def _rows(self) -> DataFrame:
        """Return all point versions and tombstones. Each call triggers a new Spark file listing."""
        if self.index is None:
            return self._warehouse.spark.createDataFrame(
                [], _inverted_lists_spec(0).columns
            ).limit(0)
        return self.index.lists.read()

    def _learn(self, points: DataFrame) -> None:
        """Build the next index generation from ``points``. Its metadata row is written last and commits it."""
        points, count = stage_with_count(points)
        quantizer = Quantizer.learn(points, count)
        index = self._generation(
            self.index.number + 1 if self.index else 1, count, quantizer
        )
        index.lists.replace(self._coded(points, index).hint("rebalance", "cluster_id"))
        metadata = pa.table(
            {
                "generation": [index.number],
                "learnt_from": [count],
                "quantizer": [quantizer.to_bytes()],
            }
        )
        self._generations.append(self._warehouse.spark.createDataFrame(metadata))
        self.index = index

    def _generation(
        self, number: int, training_count: int, quantizer: Quantizer
    ) -> IndexGeneration:
        broadcast = BroadcastQuantizer(self._warehouse.spark, quantizer)
        return IndexGeneration(
            number,
            training_count,
            broadcast,
            self._warehouse.table(_inverted_lists_spec(number)),
        )

    @staticmethod
    def _coded(points: DataFrame, index: IndexGeneration) -> DataFrame:
        return coded_search.with_codes(points, index.quantizer).withColumn(
            "retires", lit(False)
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~col("retires")).drop("retires")


def _get_live_points(rows: DataFrame) -> DataFrame:
    return _drop_tombstones(rows).join(rows.filter("retires"), "call_id", "left_anti")


def _inverted_lists_spec(generation: int) -> TableSpec:
    columns = f"{COLLECTION.columns}, code binary, error float, retires boolean, cluster_id int"
    return TableSpec(f"vector_list_{generation}", columns, partition_by="cluster_id")


def serve_calls(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Work off ``calls`` refresh by refresh, upserts first, and return all stored answers.

    A rerun goes on from the last refresh that changed the store. Refreshes without a search are
    applied together with the next, so the number of passes is that of the refreshes with one.
    """
    store = VectorStore(warehouse)
    results = warehouse.table(ANSWERS)
    refresh_micros = unix_micros("refreshed_at")
    if store.index:
        high_watermark = store.points().agg(F.max(refresh_micros)).first()[0]
        calls = calls.filter(
            col("refreshed_at") >= timestamp_micros(lit(high_watermark))
        )
    pending = calls
    for (batch_micros,) in sorted(
        calls.filter(col("kind") == "search")
        .select(refresh_micros)
        .distinct()
        .collect()
    ):
        refresh_ts = timestamp_micros(lit(batch_micros))
        with staging_scope(warehouse.spark):
            store.upsert(pending.filter(col("refreshed_at") <= refresh_ts))
            results.insert_new(
                store.search(calls.filter(col("refreshed_at") == refresh_ts))
            )
        pending = calls.filter(col("refreshed_at") > refresh_ts)
    store.upsert(pending)
    return results.read()
