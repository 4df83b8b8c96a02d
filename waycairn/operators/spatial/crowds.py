"""Skew-aware spatial join that pairs each point with its top-k items.

Around a popular place both the search points and the items grow with the data, so joining all pairs
would be quadratic. Each cell therefore uses one of three strategies, all of them exact:

* A cell without skew is joined directly.
* A skewed (crowded) cell is partitioned into tiles of bounded size, and each tile emits only its local top-k pairs.
* An oversized cell, which needs many blocks on both sides, is split into subcells. The top-ranked items
  of each subcell are searched first, giving every point a provisional result. A point then probes only
  the subcells that could still improve that result, and those are processed recursively as cells.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from waycairn.operators import tiles
from waycairn.operators.relational import repartition_by, top_per_group, union_all
from waycairn.operators.spatial import grid
from waycairn.operators.spatial.layers import SEARCH_KEY, LayerSet
from waycairn.operators.spatial.pruning import get_pair_row_indices
from waycairn.sources.scratch import staged


def find_candidate_pairs(
    layers: LayerSet,
    probes: DataFrame,
    candidates: DataFrame,
    crowding: grid.Crowding,
    depth: int = 0,
) -> DataFrame:
    """Return in-range pairs that include every point's top k, with the schema of ``LayerSet.matches``."""
    stats = grid.collect_join_stats(probes, candidates, crowding)
    if not stats.crowded_cells:
        return layers.matches(stats.join(probes, candidates.drop("layer")))

    layout = stats.layout
    direct_pairs = layers.matches(
        stats.join(
            grid.exclude_cells(probes, layout),
            grid.exclude_cells(candidates, layout).drop("layer"),
        )
    )
    # Deduplicate first, because identical rows would all be assigned to the same tile.
    candidates = grid.filter_to_cells(candidates, layout).distinct()
    if not stats.oversized_cells or depth == grid.MAX_DEPTH:
        return direct_pairs.union(
            _top_pairs_per_tile(layers, probes, candidates, layout)
        )

    candidates = staged(candidates)
    oversized = layout.filter(stats.is_oversized)
    subcell_items = grid.filter_to_cells(candidates, oversized).withColumn(
        "part", layers.cell_at(depth + 1)
    )
    top_items = top_per_group(
        subcell_items, ["part"], layers.precedence, layers.most_kept
    )
    top_items = staged(top_items.filter(col("ord") <= layers.keep))
    tiled_pairs = _top_pairs_per_tile(
        layers, probes, candidates, layout.filter(~stats.is_oversized)
    )
    top_item_pairs = _top_pairs_per_tile(
        layers,
        probes,
        top_items,
        oversized.withColumn("right_blocks", lit(1).cast("bigint")),
    )
    provisional = staged(
        layers.ranked(union_all([direct_pairs, tiled_pairs, top_item_pairs]))
    )

    unresolved = staged(
        _find_unresolved_probes(
            layers,
            grid.filter_to_cells(probes, oversized),
            provisional,
            _find_truncated_parts(layers, subcell_items, top_items),
        )
    )
    by_subcell = subcell_items.drop("cell").withColumnRenamed("part", "cell")
    return find_candidate_pairs(
        layers, unresolved, by_subcell, crowding, depth + 1
    ).unionByName(provisional.drop("ord"))


def _top_pairs_per_tile(
    layers: LayerSet, probes: DataFrame, candidates: DataFrame, layout: DataFrame
) -> DataFrame:
    """Return each point's top pairs within each tile, for the cells in ``layout``."""
    probe_fields = probes.drop("cell").schema
    candidate_fields = candidates.drop("cell", "layer").schema
    probe_names = probe_fields.names
    candidate_names = candidate_fields.names
    rules = layers.rules

    def search_tile(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        probe_rows, candidate_rows = get_pair_row_indices(
            probe_table, candidate_table, rules
        )
        left = probe_table.select(probe_names).take(probe_rows)
        right = candidate_table.select(candidate_names).take(candidate_rows)
        return pa.table(
            [*left.columns, *right.columns], names=[*probe_names, *candidate_names]
        )

    left = tiles.assign_left_tiles(probes.join(layout, "cell"), struct(*grid.POINT_KEY))
    right = tiles.assign_right_tiles(
        candidates.join(layout, "cell"), struct("lat", "lon", *layers.item_keys)
    )
    tiled = left.groupBy(*grid.TILE_KEY).cogroup(right.groupBy(*grid.TILE_KEY))
    return layers.matches(
        tiled.applyInArrow(search_tile, StructType([*probe_fields, *candidate_fields]))
    )


def _find_truncated_parts(
    layers: LayerSet, subcell_items: DataFrame, top_items: DataFrame
) -> DataFrame:
    """Return the subcells not exhausted by ``top_items``, with the sort key of their k-th item (``last_sent``)."""
    kth_items = top_items.filter(col("ord") == layers.keep).select(
        "part", struct(*layers.precedence).alias("last_sent")
    )
    has_multiple_locations = (col("min_lat") < col("max_lat")) | (
        col("min_lon") < col("max_lon")
    )
    return (
        grid.summarize_subcells(subcell_items)
        .filter(has_multiple_locations)
        .join(kth_items, "part")
    )


def _find_unresolved_probes(
    layers: LayerSet, probes: DataFrame, provisional: DataFrame, subcells: DataFrame
) -> DataFrame:
    """Return probes for the ``subcells`` whose remaining items could improve a point's provisional top k."""
    kth_pairs = provisional.filter(col("ord") == layers.keep).select(
        *SEARCH_KEY,
        struct(*layers.precedence).alias("last_kept"),
        col("distance_km").alias("last_km"),
    )
    min_km = grid.min_distance_km()
    in_range = (min_km <= layers.radius_km) & layers.box_admits("max_", "min_")
    by_distance = col("last_kept.priority").isNull()
    can_improve = when(by_distance, min_km <= col("last_km")).otherwise(
        col("last_sent") < col("last_kept")
    )
    subcell_probes = grid.expand_probes_to_subcells(
        repartition_by(probes.join(kth_pairs, SEARCH_KEY, "left"), *SEARCH_KEY),
        subcells,
    )
    should_probe = (
        col("cell").isNotNull() & in_range & (col("last_kept").isNull() | can_improve)
    )
    return subcell_probes.filter(should_probe).select(*probes.columns)
