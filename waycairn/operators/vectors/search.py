"""Exact and approximate k-nearest-neighbour search by cosine similarity.

Points are partitioned into about sqrt(n) clusters (an IVF index). A query first probes its nearest
clusters to get a score threshold, then probes every other cluster that may exceed it. The number of
probes therefore adapts to each query: few where vectors cluster well, and many where they do not.

All work is split into tiles of bounded size. Each task multiplies a tile in chunks and emits only the
top-k points per query, so the query-point cross product is never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    rint,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waycairn.operators import tiles
from waycairn.operators.relational import join_lookup, repartition_by, top_per_group
from waycairn.operators.vectors import clustering
from waycairn.operators.vectors.matrices import (
    VECTORS_PER_SLICE,
    slice_batches,
    limit_arrow_batch_size,
    unit_matrix,
)
from waycairn.operators.vectors.probing import ClusterStats
from waycairn.sources.scratch import staged, stage_with_metrics, stage_with_count

# Vectors per side of a tile: 50 MB each at 768 dimensions in double precision.
VECTORS_PER_TILE = 8192
# A query with an integer AS_OF column only matches points where valid_from <= as_of < valid_until.
AS_OF = "as_of"
VALIDITY = ("valid_from", "valid_until")
# Scores are rounded to 9 decimals for ranking, so equal vectors tie and the point key breaks the tie.
_SCORE_SCALE = 1e9
_SENTINEL_SCORE = -2.0
_QUERIES_PER_PRODUCT = 512
# 2 MB of scores per matrix product; ranking makes a few copies of them.
_SCORES_PER_PRODUCT = 1 << 18
# The initial probe covers at least this many points per requested result.
_CANDIDATES_PER_RESULT = 12
# An exact query that would probe more than this fraction of the clusters falls back to brute force.
_WIDE_FRACTION = 1 / 8


def exact_search(
    queries: DataFrame,
    points: DataFrame,
    point_key: Sequence[str],
    keep: int = 5,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return the top ``keep`` points per query by cosine ``score``, with their rank in ``ord``.

    Both inputs need a ``vector`` column, and the result has all their other columns. A query's other
    columns must uniquely identify it. Ties are broken by ascending ``point_key``.

    If the queries fit in one tile, they are broadcast and the points are scanned once without a shuffle,
    which is cheaper than clustering them. Larger query sets use the index to prune clusters that cannot
    contain a better match. The result is the same either way.
    """
    queries, query_count = stage_with_count(queries)
    if query_count > tile_vectors:
        return indexed_search(
            queries, points, point_key, keep, recall=1.0, tile_vectors=tile_vectors
        )
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        _compress_slices(queries.toArrow())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _match_slices(broadcast_queries.value, batches, point_key, keep)

    with limit_arrow_batch_size(queries.sparkSession):
        matches = points.mapInArrow(search_partition, match_schema(queries, points))
        return staged(top_k_matches(matches, queries, point_key, keep))


def _compress_slices(vectors: pa.Table) -> list[bytes]:
    """Serialize the table as compressed slices, so a task only needs to decompress one at a time."""

    def serialize(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(table.combine_chunks())
        return sink.getvalue().to_pybytes()

    return [
        serialize(vectors.slice(offset, VECTORS_PER_SLICE))
        for offset in range(0, len(vectors), VECTORS_PER_SLICE)
    ]


def _match_slices(
    queries: Sequence[bytes],
    points: Iterable[pa.RecordBatch],
    point_key: Sequence[str],
    keep: int,
) -> Iterator[pa.RecordBatch]:
    """Match queries from ``_compress_slices`` against ``points``, one slice of each side at a time."""
    top_scores_by_slice = np.full(
        (len(queries), VECTORS_PER_SLICE, keep), _SENTINEL_SCORE
    )
    for point_slice in slice_batches(points):
        for compressed, top_scores in zip(queries, top_scores_by_slice):
            query_slice = pa.ipc.open_stream(compressed).read_all()
            yield from tile_matches(
                query_slice,
                pa.table(point_slice),
                point_key,
                keep,
                top_scores[: len(query_slice)],
            ).to_batches()


def _stage_slices(vectors: DataFrame, tile_vectors: int) -> tuple[DataFrame, int]:
    """Stage the rows as compressed slices (``packed``, ``slice_no``) and return them with the block count."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, min(tile_vectors, VECTORS_PER_SLICE)):
            yield pa.record_batch(
                {"packed": _compress_slices(pa.table(batch)), "size": [len(batch)]}
            )

    slices = vectors.mapInArrow(compress_partition, "packed binary, size bigint")
    numbered_slices = slices.withColumn("slice_no", monotonically_increasing_id())
    with limit_arrow_batch_size(vectors.sparkSession):
        staged_slices, metrics = stage_with_metrics(
            numbered_slices, count=F.sum("size")
        )
    return staged_slices.drop("size"), math.ceil((metrics["count"] or 0) / tile_vectors)


def _search_all_tiles(
    queries: DataFrame,
    points: DataFrame,
    point_key: Sequence[str],
    keep: int,
    tile_vectors: int,
) -> DataFrame:
    """Return the top matches per tile by brute force. Both sides are shuffled as compressed slices."""
    query_slices, left_blocks = _stage_slices(queries, tile_vectors)
    schema = match_schema(queries, points)
    if not left_blocks:
        return queries.sparkSession.createDataFrame([], schema)
    point_slices, right_blocks = _stage_slices(points, tile_vectors)
    layout = {
        "left_blocks": lit(left_blocks).cast("long"),
        "right_blocks": lit(right_blocks).cast("long"),
    }
    arrow_schema = to_arrow_schema(schema)

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        batches = (
            batch
            for compressed in right["packed"]
            for batch in pa.ipc.open_stream(compressed.as_buffer())
        )
        matches = list(
            _match_slices(left["packed"].to_pylist(), batches, point_key, keep)
        )
        return pa.Table.from_batches(matches) if matches else arrow_schema.empty_table()

    left = repartition_by(
        tiles.assign_left_tiles(query_slices.withColumns(layout), col("slice_no")),
        *tiles.TILE,
    )
    right = repartition_by(
        tiles.assign_right_tiles(point_slices.withColumns(layout), col("slice_no")),
        *tiles.TILE,
    )
    return (
        left.groupBy(*tiles.TILE)
        .cogroup(right.groupBy(*tiles.TILE))
        .applyInArrow(search_tile, schema)
    )


def indexed_search(
    queries: DataFrame,
    points: DataFrame,
    point_key: Sequence[str],
    keep: int = 5,
    recall: float = 0.98,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Like ``exact_search``, but skip clusters as long as a query's expected recall meets ``recall``.

    Scores are exact, and a ``recall`` of 1 gives exact results. Pruning does not depend on the number
    of queries. Large or frequently probed clusters are split into tiles like any other work.

    A query is replicated to each cluster it probes. An exact query that prunes too few clusters, as is
    typical for text embeddings, falls back to tiled brute force, which needs far less replication.
    """
    points, point_count = stage_with_count(points)
    if not point_count:
        return exact_search(queries.limit(0), points, point_key, keep)
    queries, query_key = staged(queries), queries.drop("vector").columns
    clusters = clustering.fit_coarse_clusters(
        points, min(math.isqrt(point_count), clustering.MAX_CLUSTERS)
    )
    with limit_arrow_batch_size(points.sparkSession):
        members = staged(clustering.assign_clusters(points, clusters))
    cluster_stats = ClusterStats.measure(members, clusters)

    def select_nearest(stats: ClusterStats, batch: pa.RecordBatch) -> np.ndarray:
        return stats.nearest(
            unit_matrix(batch["vector"]), keep * _CANDIDATES_PER_RESULT
        )

    def select_additional(stats: ClusterStats, batch: pa.RecordBatch) -> np.ndarray:
        threshold = batch["to_beat"].fill_null(_SENTINEL_SCORE).to_numpy()
        score_std = batch["spread"].fill_null(0).to_numpy()
        vectors = unit_matrix(batch["vector"])
        return stats.promising(
            vectors,
            select_nearest(stats, batch),
            threshold,
            score_std,
            allowed_misses=(1 - recall) * keep,
        )

    def probe_clusters(visits: DataFrame) -> DataFrame:
        visits = visits.select(*queries.columns, explode("groups").alias("cluster_id"))
        return _search_groups(
            visits,
            members.drop("similarity"),
            clusters.sizes,
            point_key,
            keep,
            tile_vectors,
        )

    initial_matches = staged(
        probe_clusters(_with_probe_clusters(queries, cluster_stats, select_nearest))
    )
    scores = sort_array(collect_list("score"), asc=False)
    thresholds = initial_matches.groupBy(*query_key).agg(
        get(scores, keep - 1).alias("to_beat"), F.max("spread").alias("spread")
    )
    queries_with_thresholds = join_lookup(
        queries, thresholds, {name: col(name) for name in query_key}
    )
    extra_probes = _with_probe_clusters(
        queries_with_thresholds, cluster_stats, select_additional
    )
    if recall < 1:
        return top_k_matches(
            initial_matches.union(probe_clusters(extra_probes)),
            queries,
            point_key,
            keep,
        )

    is_wide = size("groups") > _WIDE_FRACTION * len(clusters.sizes)
    ivf_matches = top_k_matches(
        initial_matches.union(probe_clusters(extra_probes.where(~is_wide))),
        queries,
        point_key,
        keep,
    )
    flagged_matches = join_lookup(
        ivf_matches,
        extra_probes.select(*query_key, is_wide.alias("is_wide")),
        {name: col(name) for name in query_key},
    )
    brute_force_matches = _search_all_tiles(
        extra_probes.where(is_wide).select(*queries.columns),
        points,
        point_key,
        keep,
        tile_vectors,
    )
    matches = (
        flagged_matches.where(~col("is_wide"))
        .select(*ivf_matches.columns)
        .union(top_k_matches(brute_force_matches, queries, point_key, keep))
    )
    return staged(matches)


def _with_probe_clusters(
    queries: DataFrame,
    shapes: ClusterStats,
    select_clusters: Callable[[ClusterStats, pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Stage the queries with a ``groups`` column of the cluster ids chosen by ``select_clusters``."""
    broadcast_stats = queries.sparkSession.sparkContext.broadcast(vars(shapes))

    def add_cluster_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = ClusterStats(**broadcast_stats.value)
        for batch in slice_batches(batches, _QUERIES_PER_PRODUCT):
            cluster_ids = [
                np.flatnonzero(mask) for mask in select_clusters(stats, batch)
            ]
            yield batch.append_column(
                "groups", pa.array(cluster_ids, pa.list_(pa.int32()))
            )

    with limit_arrow_batch_size(queries.sparkSession):
        return staged(
            queries.mapInArrow(
                add_cluster_ids, f"{queries.schema.toDDL()}, groups array<int>"
            )
        )


def _search_groups(
    visits: DataFrame,
    members: DataFrame,
    sizes: np.ndarray,
    point_key: Sequence[str],
    keep: int,
    tile_vectors: int,
) -> DataFrame:
    """Return the top matches per tile of each probed ``cluster_id``. Other clusters are not shuffled."""
    layout = visits.groupBy("cluster_id").agg(
        tiles.block_count(count("*"), tile_vectors).alias("left_blocks"),
        tiles.block_count(lit(sizes)[col("cluster_id")], tile_vectors).alias(
            "right_blocks"
        ),
    )
    schema = match_schema(visits.drop("cluster_id"), members.drop("cluster_id"))
    probe_key = struct(*visits.drop("vector").columns)
    # Safe to broadcast: the layout has one row per cluster, so at most MAX_CLUSTERS rows.
    queries, points = (
        side.join(broadcast(layout), "cluster_id") for side in (visits, members)
    )
    tile_key = ["cluster_id", *tiles.TILE]

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return tile_matches(
            left.drop_columns(tile_key), right.drop_columns(tile_key), point_key, keep
        )

    return (
        tiles.assign_left_tiles(queries, probe_key)
        .groupBy(*tile_key)
        .cogroup(
            tiles.assign_right_tiles(points, struct(*point_key)).groupBy(*tile_key)
        )
        .applyInArrow(search_tile, schema)
    )


def match_schema(queries: DataFrame, points: DataFrame) -> StructType:
    """Return the output schema of ``tile_matches``."""
    fields = [*queries.drop("vector").schema, *points.drop("vector").schema]
    return (
        StructType(fields).add("score", "double").add("spread", "double").toNullable()
    )


def top_k_matches(
    matches: DataFrame, queries: DataFrame, point_key: Sequence[str], keep: int
) -> DataFrame:
    """Reduce per-tile matches to the top ``keep`` per query, with their rank in ``ord``."""
    score_desc = rint(col("score") * _SCORE_SCALE).desc()
    return top_per_group(
        matches.drop("spread"),
        queries.drop("vector").columns,
        [score_desc, *point_key],
        keep,
    )


def tile_matches(
    query_table: pa.Table,
    point_table: pa.Table,
    point_key: Sequence[str],
    keep: int,
    top_scores: np.ndarray | None = None,
) -> pa.Table:
    """Return each query's top matches in one tile. ``spread`` is the standard deviation of all its scores there.

    ``top_scores`` optionally holds each query's running top-k scores from earlier tiles. It is updated
    in place, and points that rank below all of those scores are dropped.
    """
    point_table, point_matrix = _sort_points_by_key(point_table, point_key)
    keep = min(keep, len(point_matrix))
    top_indices = np.empty((len(query_table), keep), np.int64)
    scores = np.empty((len(query_table), keep))
    score_std = np.empty(len(query_table))
    chunk_size = min(
        _QUERIES_PER_PRODUCT, math.ceil(_SCORES_PER_PRODUCT / max(len(point_matrix), 1))
    )
    for start in range(0, len(query_table) if keep else 0, chunk_size):
        rows = slice(start, start + chunk_size)
        similarities = unit_matrix(query_table["vector"][rows]) @ point_matrix.T
        score_std[rows] = similarities.std(axis=1)
        if AS_OF in query_table.column_names:
            as_of, (valid_from, valid_until) = query_table[AS_OF].to_numpy()[
                rows, None
            ], (point_table[name].to_numpy() for name in VALIDITY)
            similarities[~((valid_from <= as_of) & (as_of < valid_until))] = (
                _SENTINEL_SCORE
            )
        sort_key = np.arange(len(point_matrix)) - np.rint(
            similarities * _SCORE_SCALE
        ) * len(point_matrix)
        top_indices[rows] = np.argpartition(sort_key, keep - 1, axis=1)[:, :keep]
        scores[rows] = np.take_along_axis(similarities, top_indices[rows], axis=1)

    is_candidate = scores > _SENTINEL_SCORE
    if top_scores is not None:
        top_scores[:] = np.sort(np.hstack([top_scores, scores]))[:, keep:]
        is_candidate &= np.rint(scores * _SCORE_SCALE) >= np.rint(
            top_scores[:, :1] * _SCORE_SCALE
        )
    query_rows, positions = np.nonzero(is_candidate)
    sides = query_table.drop_columns("vector").take(query_rows), point_table.take(
        top_indices[query_rows, positions]
    )
    columns = {name: side[name] for side in sides for name in side.column_names}
    return pa.table(
        {
            **columns,
            "score": scores[query_rows, positions],
            "spread": score_std[query_rows],
        }
    )


def _sort_points_by_key(
    point_table: pa.Table, point_key: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Return the non-vector columns and the matrix of unit vectors, both sorted by ``point_key``.

    The matrix is filled slice by slice, so it is the only full copy made of the vectors.
    """
    order = pc.sort_indices(point_table, [(name, "ascending") for name in point_key])
    vectors = point_table["vector"]
    positions = np.argsort(order.to_numpy())
    point_matrix = np.empty(
        (len(point_table), len(vectors[0]) if len(point_table) else 0)
    )
    for offset in range(0, len(point_table), VECTORS_PER_SLICE):
        point_matrix[positions[offset : offset + VECTORS_PER_SLICE]] = unit_matrix(
            vectors.slice(offset, VECTORS_PER_SLICE)
        )
    return point_table.drop_columns("vector").take(order), point_matrix
