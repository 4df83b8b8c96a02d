"""Top-k proximity search around each point, across several layers in one join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from waycairn.operators.relational import union_all
from waycairn.operators.spatial.crowds import find_candidate_pairs
from waycairn.operators.spatial.grid import POINT_KEY, Crowding
from waycairn.operators.spatial.layers import Layer, LayerSet


def rank_nearby(
    points: DataFrame,
    features: DataFrame,
    layers: Sequence[Layer],
    crowding: Crowding = Crowding(),
) -> DataFrame:
    """Return the top-k items of every layer for each distinct point (``at_lat``, ``at_lon``).

    ``features`` must have ``lat`` and ``lon``. The result has the point, ``layer``, the 1-based rank
    ``ord``, ``distance_km`` and the layers' fields.
    """
    layer_set = LayerSet(layers)
    matches = layer_set.ranked(
        find_candidate_pairs(
            layer_set,
            layer_set.probes(points),
            layer_set.candidates(features),
            crowding,
        )
    )
    layer_name = layer_set.per_layer(lambda layer: layer.name).alias("layer")
    return matches.select(
        *POINT_KEY, layer_name, "ord", "distance_km", *layer_set.fields
    )


def as_lists(
    points: DataFrame, matches: DataFrame, fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per point with each layer's matches as an array in rank order, empty if there are none.

    ``fields`` maps each layer to the columns of ``matches`` to include in its array.
    """

    def collect_matches(layer: str, columns: Sequence[str]) -> Column:
        ranked_item = struct("ord", struct(*columns, "distance_km").alias("item"))
        return sort_array(collect_list(when(col("layer") == layer, ranked_item)))[
            "item"
        ].alias(layer)

    combined = union_all([matches, points.select(*POINT_KEY)])
    return combined.groupBy(*POINT_KEY).agg(
        *(collect_matches(*entry) for entry in fields.items())
    )
