"""Near-duplicate detection for embeddings using an exact range join on cosine similarity.

For L2-normalized vectors, a cosine similarity threshold is equivalent to a Euclidean radius, so the
join can use metric space partitioning:

1. Collapse identical vectors into a single weighted point.
2. Partition each label's points into Voronoi cells. A point's home cell is that of its nearest pivot.
3. Use the triangle inequality to find other cells that may hold a neighbour, and replicate the point
   to them as a guest.
4. Join each cell independently, in tiles of bounded size. Points within half the radius of the pivot (the
   cell's core) are all neighbours, so a dense cluster is counted without pairwise comparisons.

Pivots are selected from a sample. They only affect partitioning, never the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sqrt,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from waycairn.functions.arrays import index_range
from waycairn.llm.corpus import deduplicate_by_id
from waycairn.llm.tiles import (
    GUEST,
    LINKED,
    OPEN,
    TILE_COLUMNS,
    replicate_to_tiles,
    merge_labels,
    get_tile_pairs,
)
from waycairn.operators.components import find_connected_components, with_component
from waycairn.operators.relational import (
    broadcast_if_small,
    salted_join,
    repartition_by,
)
from waycairn.sources.scratch import with_staging_cleanup, staged

# Tolerance well above floating-point error, so rounding cannot push a distance across a bound.
_MARGIN = 1e-6
_SAMPLE_PER_PIVOT = 16


@dataclass(frozen=True)
class RangeJoinConfig:
    """Cosine similarity threshold and partitioning settings for the range join.

    A label with n points gets ``pivot_factor`` √n pivots, up to ``max_pivots``. A task holds two
    blocks of about ``block_rows`` points, regardless of cell size.
    """

    threshold: float = 0.98
    pivot_factor: float = 0.125
    max_pivots: int = 2048
    block_rows: int = 2048

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity equals the threshold."""
        return math.sqrt(2 - 2 * self.threshold)


@with_staging_cleanup
def find_embedding_duplicates(
    embeddings: DataFrame, join: RangeJoinConfig = RangeJoinConfig()
) -> DataFrame:
    """Link ``vec_id, embedding, label`` rows that share a label and meet the similarity threshold.

    Returns one row per vector with ``vec_id``, ``n_links`` (its number of direct links), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether it has that minimum id).

    A vector has no links if its label is null, or if it is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions never link. Rows with a null id are dropped,
    duplicate ids resolve to the minimum row, and other columns are ignored. Empty input returns
    no rows.
    """
    vectors = _assign_spaces(embeddings)
    valid = vectors.filter(col("space").isNotNull())
    valid = valid.withColumn(
        "digest", unhex(sha2(concat(col("vector").cast("string"), "space"), 256))
    )
    by_vector = valid.groupBy("space", "vector", "digest")
    points = staged(
        by_vector.agg(F.min("vec_id").alias("point"), count("*").alias("size"))
    )

    neighbours = staged(_find_neighbours(staged(_assign_cells(points, join)), join))
    degrees = neighbours.groupBy("point").agg(F.sum("links").alias("links"))
    components = find_connected_components(neighbours.select("point", "peer"))
    clustered = with_component(
        points.drop("space", "vector").join(degrees, "point", "left"),
        "point",
        components,
    )
    valid_results = salted_join(
        valid, clustered, ["digest"], spread_by="vec_id", sizes=points
    ).select(
        "vec_id",
        (zeroifnull("links") + col("size") - 1).alias("n_links"),
        col("component").alias("component_id"),
    )
    invalid_results = vectors.filter(col("space").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _assign_spaces(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id, vector, space``, where ``space`` is a blocking key of dimension and label, or null if invalid."""
    deduplicated = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding", "label"), "vec_id"
    )
    vector = col("embedding")
    is_finite_nonzero = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    space = concat(size(vector).cast("string"), lit(" "), col("label").cast("string"))
    return deduplicated.select(
        "vec_id", vector.alias("vector"), when(is_finite_nonzero, space).alias("space")
    )


def _assign_cells(points: DataFrame, join: RangeJoinConfig) -> DataFrame:
    """Add ``cell`` and ``role``, emitting one row for each point's home cell and one per guest cell."""
    space_sizes = broadcast_if_small(
        points.groupBy("space").agg(count("*").alias("size"))
    )
    with_counts = salted_join(
        points,
        space_sizes.toDF("space", "n_points"),
        ["space"],
        spread_by="point",
        sizes=space_sizes,
    )
    n_points = col("n_points")
    sample_hash = xxhash64(lit("pivot"), "point")
    n_pivots = least(ceil(sqrt(n_points) * join.pivot_factor), lit(join.max_pivots))
    n_shards = ceil(n_points / join.block_rows)

    def select_space_pivots(sample: pa.Table) -> pa.Table:
        pivots = _select_pivots(
            _l2_normalize(_to_scaled_matrix(sample.sort_by("draw"))),
            sample["n_pivots"][0].as_py(),
            join.radius,
        )
        return (
            sample.select(["space", "n_shards"])
            .slice(0, 1)
            .append_column("pivots", [[pivots.tobytes()]])
        )

    def assign_shard_cells(shard: pa.Table, pivot_table: pa.Table) -> pa.Table:
        row = cell = role = np.empty(0, np.int64)
        if shard.num_rows:
            unit_vectors = _l2_normalize(_to_scaled_matrix(shard))
            # A space with an empty sample becomes a single cell, so any pivot works.
            pivots = (
                np.frombuffer(pivot_table["pivots"][0].as_py())
                if pivot_table.num_rows
                else np.eye(1, unit_vectors.shape[1])
            )
            row, cell, role = _compute_placements(
                unit_vectors, pivots.reshape(-1, unit_vectors.shape[1]), join.radius
            )
        return (
            shard.drop_columns("shard")
            .take(row)
            .append_column("cell", [cell])
            .append_column("role", [role])
        )

    pivots = (
        with_counts.filter(pmod(sample_hash, n_points) < n_pivots * _SAMPLE_PER_PIVOT)
        .select(
            "space",
            "vector",
            sample_hash.alias("draw"),
            n_pivots.alias("n_pivots"),
            n_shards.alias("n_shards"),
        )
        .groupBy("space")
        .applyInArrow(select_space_pivots, "space string, n_shards long, pivots binary")
    )
    shards = with_counts.select(
        "space",
        "point",
        "size",
        "vector",
        pmod(xxhash64("point"), n_shards).alias("shard"),
    )
    cogrouped = shards.groupBy("space", "shard").cogroup(
        _replicate_pivots(pivots).groupBy("space", "shard")
    )
    return cogrouped.applyInArrow(
        assign_shard_cells,
        f"{shards.drop('shard').schema.toNullable().toDDL()}, cell long, role long",
    )


def _replicate_pivots(pivots: DataFrame) -> DataFrame:
    """Replicate a space's pivots to its n shards via √n intermediate rows, so no single task writes every copy."""
    n_shards = col("n_shards")
    relay = col("relay")
    n_relays = ceil(sqrt(n_shards))
    relays = repartition_by(
        pivots.withColumn("relay", explode(index_range(n_relays))), "space", "relay"
    )
    return relays.select(
        "space",
        explode(sequence(relay, n_shards - 1, n_relays)).alias("shard"),
        "pivots",
    )


def _select_pivots(sample: np.ndarray, max_pivots: int, radius: float) -> np.ndarray:
    """Select up to ``max_pivots`` well-separated pivots, each the centroid of nearby sample points.

    A dense cluster gets a single pivot at its centre. With several, the whole cluster would be replicated to each.
    """
    neighbour_threshold = 1 - radius**2 / 2 - _MARGIN
    overlap_threshold = 1 - 2 * radius**2 - _MARGIN
    pivots = np.empty((0, sample.shape[1]))
    for candidate in sample[:max_pivots]:
        centroid = _l2_normalize(
            sample[sample @ candidate >= max(neighbour_threshold, 0)].sum(
                axis=0, keepdims=True
            )
        )
        if not np.any(pivots @ centroid.T >= overlap_threshold):
            pivots = np.vstack([pivots, centroid])
    return pivots


def _compute_placements(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, cell and role of every point-to-cell assignment."""
    distances = _pairwise_distances(unit_vectors, pivots)
    home_cell = distances.argmin(axis=1, keepdims=True)
    home_distance = distances.min(axis=1, keepdims=True)
    cells = np.arange(len(pivots))

    # If x in home cell h has a neighbour y in home cell c, then d(x,c) <= r + d(y,c) <= r + d(y,h) <= 2r + d(x,h).
    within_bound = distances <= home_distance + 2 * radius + _MARGIN
    # The segment from x to y also crosses the hyperplane bisecting the two pivots, so that hyperplane is within r of x.
    near_boundary = (
        distances**2 - home_distance**2
        <= 2 * radius * _pairwise_distances(pivots[home_cell[:, 0]], pivots) + _MARGIN
    )
    # Replicate in only one direction between two cells, so each pair is compared once. Parity balances the replicas.
    should_replicate = (home_cell < cells) == ((home_cell + cells) % 2 == 0)

    row, cell = np.nonzero(
        (cells == home_cell) | within_bound & near_boundary & should_replicate
    )
    home_role = np.where(home_distance[row, 0] <= radius / 2 - _MARGIN, LINKED, OPEN)
    return row, cell, np.where(cell == home_cell[row, 0], home_role, GUEST)


def _find_neighbours(placements: DataFrame, join: RangeJoinConfig) -> DataFrame:
    """Return ``point, links, peer`` rows: a point, its partial weighted neighbour count and a point in its component."""
    role = col("role")
    # Separate tiles for a small core cost more than they save, so its points are compared pairwise like the rest.
    n_linked = when(
        count_if(role == LINKED) > join.block_rows / 8, count_if(role == LINKED)
    ).otherwise(0)
    cell_stats = placements.groupBy("space", "cell").agg(
        count("*").alias("size"),
        n_linked.alias("n_linked"),
        (count_if(role != GUEST) - n_linked).alias("n_open"),
        count_if(role == GUEST).alias("n_guests"),
        F.sum(when(role == LINKED, col("size"))).alias("core_weight"),
        F.min(when(role == LINKED, col("point"))).alias("core_point"),
    )
    cell_stats = broadcast_if_small(cell_stats)
    members = salted_join(
        placements,
        cell_stats.drop("size"),
        ["space", "cell"],
        spread_by="point",
        sizes=cell_stats,
    )
    members = members.withColumn(
        "role", when((role == LINKED) & (col("n_linked") == 0), OPEN).otherwise(role)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_neighbours(tile, join.threshold)

    tiles = replicate_to_tiles(
        members.drop("core_weight", "core_point"), "point", join.block_rows
    )
    keys = ("space", "cell", *TILE_COLUMNS)
    tile_links = (
        repartition_by(tiles, *keys)
        .groupBy(*keys)
        .applyInArrow(compare_tile, "point long, links long, peer long")
    )
    core_links = members.filter(role == LINKED).select(
        "point", col("core_weight") - col("size"), "core_point"
    )
    return tile_links.union(core_links)


def _find_tile_neighbours(tile: pa.Table, threshold: float) -> pa.Table:
    left, right, pair_mask = get_tile_pairs(tile)
    vectors = _to_scaled_matrix(tile)
    weights = tile["size"].to_numpy()
    point_ids = tile["point"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = pair_mask & (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )

    link_counts = np.zeros_like(weights)
    peer_ids = point_ids.copy()
    for index in np.flatnonzero(adjacency.any(axis=1)):
        row = left[index]
        neighbours = right[adjacency[index]]
        link_counts[row] += weights[neighbours].sum()
        link_counts[neighbours] += weights[row]
        merge_labels(peer_ids, np.append(neighbours, row))
    return pa.table(
        {"point": point_ids, "links": link_counts, "peer": peer_ids}
    ).filter(link_counts > 0)


def _to_scaled_matrix(points: pa.Table) -> np.ndarray:
    """Return the vectors as a float64 matrix. Scaling each by a power of two is exact and keeps its squares in range."""
    matrix = (
        points["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(points.num_rows, -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pairwise_distances(
    left_unit_vectors: np.ndarray, right_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left_unit_vectors @ right_unit_vectors.T, 0))
