"""Approximate nearest-neighbour search over inverted lists of product-quantized vectors (IVF-PQ).

A query first scans the codes of its nearest list to get a score threshold, then probes every list that
could contain a better point. Full vectors are read only for candidates whose estimated score is close
enough, and are then reranked exactly. No training happens here, and the query-point cross product is
never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, desc, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waycairn.operators import tiles
from waycairn.operators.relational import top_per_group, union_all
from waycairn.operators.vectors.matrices import unit_matrix
from waycairn.operators.vectors.quantizer import Quantizer, BroadcastQuantizer
from waycairn.operators.vectors.search import top_k_matches, match_schema, tile_matches
from waycairn.sources.scratch import staged, stage_with_metrics

LIST_ID_COLUMN = "cluster_id"
# Uniquely identifies a stored version of a point.
VERSION_KEY = ("point_id", "upsert_call_id")
# Reads the points in the given lists, with their ``VERSION_KEY`` and the columns that ``with_codes`` adds.
ListReader = Callable[[list[int]], DataFrame]
# Processes a block of queries against a block of points from a list that they all probe.
TileFunction = Callable[[pa.Table, pa.Table], pa.Table]

_BATCH_SIZE = 2048
# A point is a candidate if its estimated score is at most this many standard errors below the threshold.
_ERROR_MULTIPLIER = 3.0
# If a tile has any candidate for a query, also include this many of its top points per requested result.
_CANDIDATES_PER_RESULT = 4


class TileSize(NamedTuple):
    """The number of queries and points one task compares. ``queries`` also caps how many are broadcast."""

    queries: int = 1024
    points: int = 8192


def with_codes(points: DataFrame, quantizer: BroadcastQuantizer) -> DataFrame:
    """Add the ``LIST_ID_COLUMN``, ``code`` and quantization ``error`` of each ``vector``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            list_ids, codes, errors = quantizer.value.encode(
                unit_matrix(batch["vector"])
            )
            new_columns = (
                list_ids.astype(np.int32),
                [code.tobytes() for code in codes],
                errors.astype(np.float32),
            )
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.column_names, LIST_ID_COLUMN, "code", "error"],
            )

    return points.mapInArrow(
        encode,
        f"{points.schema.toDDL()}, {LIST_ID_COLUMN} int, code binary, error float",
    )


def search_inverted_lists(
    queries: DataFrame,
    open_lists: ListReader,
    quantizer: BroadcastQuantizer,
    k: int,
    tile: TileSize = TileSize(),
    open_versions: ListReader | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` points per query (``search_id``, ``vector``), with exact ``score`` and ``ord``.

    ``open_lists`` reads the current points. Candidate vectors are read with ``open_versions``, if
    given, which may skip the cost of filtering out superseded versions.
    """

    def estimate_scores(query_block: pa.Table, code_block: pa.Table) -> np.ndarray:
        vectors = unit_matrix(query_block["vector"]).astype(np.float32)
        return np.hstack(
            [
                vectors @ _decode_vectors(batch, quantizer.value).T
                for batch in _slice_batches(code_block.to_batches())
            ]
        )

    def select_top_estimates(query_block: pa.Table, code_block: pa.Table) -> pa.Table:
        count = min(k, len(code_block))
        top_scores = np.partition(estimate_scores(query_block, code_block), -count)[
            :, -count:
        ]
        return pa.table(
            {
                "search_id": np.repeat(query_block["search_id"].to_numpy(), count),
                "to_beat": top_scores.ravel(),
            }
        )

    def select_candidates(query_block: pa.Table, code_block: pa.Table) -> pa.Table:
        errors = (
            code_block["error"].to_numpy() / quantizer.value.centres.shape[1] ** 0.5
        )
        is_candidate = _candidate_mask(
            estimate_scores(query_block, code_block),
            errors,
            query_block["to_beat"].to_numpy(),
            k,
        )
        return code_block.select([LIST_ID_COLUMN, *VERSION_KEY]).filter(is_candidate)

    def rerank(query_block: pa.Table, point_block: pa.Table) -> pa.Table:
        return tile_matches(
            query_block.select(["search_id", "vector"]),
            point_block.drop_columns(LIST_ID_COLUMN),
            ["point_id"],
            k,
        )

    read_codes = _caching_code_reader(open_lists)
    queries_with_threshold = queries.withColumn("to_beat", lit(-1.0))
    if len(quantizer.value.centres) > 1:
        initial_scores = _choose_join_strategy(queries, quantizer, tile)(
            read_codes, select_top_estimates, "search_id long, to_beat float"
        )
        kth_scores = top_per_group(
            initial_scores, ["search_id"], [desc("to_beat")], k
        ).where(col("ord") == k)
        queries_with_threshold = staged(
            queries.join(kth_scores.drop("ord"), "search_id", "left").fillna(
                -1.0, ["to_beat"]
            )
        )
    probe_lists = _choose_join_strategy(queries_with_threshold, quantizer, tile)
    candidates = probe_lists(
        read_codes,
        select_candidates,
        f"{LIST_ID_COLUMN} int, point_id string, upsert_call_id bigint",
    )
    candidates, metrics = stage_with_metrics(
        candidates, lists=collect_set(LIST_ID_COLUMN)
    )

    versions = (open_versions or open_lists)(list(metrics["lists"]))
    points = versions.join(candidates, list(VERSION_KEY), "left_semi").drop(
        "code", "error"
    )
    matches = probe_lists(
        lambda _list_ids: points,
        rerank,
        match_schema(queries, points.drop(LIST_ID_COLUMN)).toDDL(),
    )
    return top_k_matches(matches, queries, ["point_id"], k)


def _caching_code_reader(open_lists: ListReader) -> ListReader:
    """Return a reader that stages each list's codes on first access, since a list has one small file per upsert."""
    cached_ids: set[int] = set()
    staged_dfs: list[DataFrame] = []

    def read_codes(list_ids: list[int]) -> DataFrame:
        if (missing_ids := sorted(set(list_ids) - cached_ids)) or not staged_dfs:
            staged_dfs.append(
                staged(
                    open_lists(missing_ids).select(
                        LIST_ID_COLUMN, *VERSION_KEY, "code", "error"
                    )
                )
            )
            cached_ids.update(missing_ids)
        return union_all(staged_dfs).where(col(LIST_ID_COLUMN).isin(list_ids))

    return read_codes


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_SIZE)
    )


def _decode_vectors(batch: pa.RecordBatch, quantizer: Quantizer) -> np.ndarray:
    codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(
        len(batch), -1
    )
    return quantizer.decode(batch[LIST_ID_COLUMN].to_numpy(), codes)


def _candidate_mask(
    estimates: np.ndarray, errors: np.ndarray, thresholds: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the points that could be in the top ``k`` of any query."""
    kth_index, overfetch_index = (
        -min(count, len(errors)) for count in (k, k * _CANDIDATES_PER_RESULT)
    )
    partitioned = np.partition(estimates, [overfetch_index, kth_index])
    within_margin = (
        estimates + _ERROR_MULTIPLIER * errors + 1e-5
        >= np.maximum(partitioned[:, kth_index], thresholds)[:, None]
    )
    is_overfetched = (
        estimates >= partitioned[:, overfetch_index, None]
    ) & within_margin.any(axis=1, keepdims=True)
    return (within_margin | is_overfetched).any(axis=0)


def _probed_lists_mask(
    queries: pa.Table | pa.RecordBatch, quantizer: Quantizer
) -> np.ndarray:
    """Return a mask of the lists each query probes: its nearest or, given a ``to_beat`` threshold, all in range."""
    vectors = unit_matrix(queries["vector"]).reshape(-1, quantizer.centres.shape[1])
    if "to_beat" in queries.column_names:
        return quantizer.lists_in_reach(vectors, queries["to_beat"].to_numpy())
    return quantizer.nearest_lists(vectors)[:, None] == np.arange(
        len(quantizer.centres)
    )


def _choose_join_strategy(
    queries: DataFrame, quantizer: BroadcastQuantizer, tile: TileSize
) -> Callable[[ListReader, TileFunction, str], DataFrame]:
    """Choose a broadcast or tiled join between queries and their probed lists, based on the query count."""
    query_head = queries.limit(tile.queries + 1).toArrow()
    if len(query_head) > tile.queries:
        return partial(_run_tiled, *_route_queries(queries, quantizer), tile)
    return partial(
        _run_broadcast,
        queries.sparkSession.sparkContext.broadcast(
            (query_head, _probed_lists_mask(query_head, quantizer.value))
        ),
    )


def _run_broadcast(
    shared: Broadcast, open_lists: ListReader, work: TileFunction, schema: str
) -> DataFrame:
    """Apply ``work`` to the broadcast queries while scanning their lists, to avoid shuffling the points."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, probe_mask = shared.value
        for batch in batches:
            list_ids = batch[LIST_ID_COLUMN].to_numpy()
            for list_id in np.unique(list_ids):
                point_block = pa.table(batch.filter(list_ids == list_id))
                yield from work(
                    queries.filter(probe_mask[:, list_id]), point_block
                ).to_batches()

    return open_lists(np.flatnonzero(shared.value[1].any(axis=0)).tolist()).mapInArrow(
        scan, schema
    )


def _route_queries(
    queries: DataFrame, quantizer: BroadcastQuantizer
) -> tuple[DataFrame, list[int]]:
    """Return one row per query and probed list, along with the distinct IDs of those lists."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            query_indices, list_ids = np.nonzero(
                _probed_lists_mask(batch, quantizer.value)
            )
            yield pa.record_batch(
                {
                    "search_id": batch["search_id"].take(query_indices),
                    LIST_ID_COLUMN: list_ids.astype(np.int32),
                }
            )

    routes, metrics = stage_with_metrics(
        queries.mapInArrow(route, f"search_id long, {LIST_ID_COLUMN} int"),
        lists=collect_set(LIST_ID_COLUMN),
    )
    return queries.join(routes, "search_id"), list(metrics["lists"])


def _run_tiled(
    visits: DataFrame,
    lists: list[int],
    tile: TileSize,
    open_lists: ListReader,
    work: TileFunction,
    schema: str,
) -> DataFrame:
    """Cogroup each list's queries and points by tile, spreading large or heavily probed lists across tasks."""
    points = open_lists(lists)
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_tile(query_block: pa.Table, point_block: pa.Table) -> pa.Table:
        return (
            work(query_block, point_block.drop_columns(list(tiles.TILE)))
            if len(query_block) and len(point_block)
            else empty_result
        )

    query_block_counts = visits.groupBy(LIST_ID_COLUMN).agg(
        tiles.block_count(F.count("*"), tile.queries).alias("left_blocks")
    )
    point_block_counts = points.groupBy(LIST_ID_COLUMN).agg(
        tiles.block_count(F.count("*"), tile.points).alias("right_blocks")
    )
    # Safe to broadcast: one row per list, and the number of lists is bounded.
    layout = broadcast(query_block_counts.join(point_block_counts, LIST_ID_COLUMN))
    tile_key = [LIST_ID_COLUMN, *tiles.TILE]
    left = tiles.assign_left_tiles(
        visits.join(layout, LIST_ID_COLUMN), col("search_id")
    )
    right = tiles.assign_right_tiles(
        points.join(layout, LIST_ID_COLUMN).select(
            *points.columns, *layout.columns[1:]
        ),
        col("point_id"),
    )
    return (
        left.groupBy(*tile_key)
        .cogroup(right.groupBy(*tile_key))
        .applyInArrow(process_tile, schema)
    )
