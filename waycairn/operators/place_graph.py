"""The graph of places, points of interest (POIs) and species, as node and edge tables.

Two places are adjacent when they share a POI. Place-to-place edges are never materialized, because one
common POI name would produce an edge for every pair of its places. Traversals join on POI names instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from waycairn.operators.components import find_connected_components, with_component
from waycairn.operators.curation import SILVER_ARTICLES
from waycairn.operators.relational import join_lookup, top_per_group
from waycairn.sources.scratch import StagedIterations, staged

PLACE, POI, SPECIES = "Place", "POI", "Species"
HAS_POI, OBSERVED = "HAS_POI", "OBSERVED"


def build_edges(silver: DataFrame) -> DataFrame:
    """Build distinct ``place, rel, target`` edges. Article rows map to POIs, and all other rows to species."""
    rel = when(col("source") == SILVER_ARTICLES, HAS_POI).otherwise(OBSERVED)
    named_rows = silver.filter(col("poi") != "")
    return named_rows.select(
        "place", rel.alias("rel"), col("poi").alias("target")
    ).distinct()


def build_nodes(places: DataFrame, edges: DataFrame) -> DataFrame:
    """Build distinct ``label, name`` nodes for all edge endpoints and all places, including those without facts."""
    place_node = struct(lit(PLACE).alias("label"), col("place").alias("name"))
    target_label = when(col("rel") == HAS_POI, POI).otherwise(SPECIES)
    target_node = struct(target_label.alias("label"), col("target").alias("name"))
    endpoints = edges.select(inline(array(place_node, target_node)))
    return places.select(inline(array(place_node))).unionByName(endpoints).distinct()


def get_poi_links(edges: DataFrame) -> DataFrame:
    """Return the ``HAS_POI`` edges as ``place, poi`` pairs."""
    return edges.filter(col("rel") == HAS_POI).select(
        "place", col("target").alias("poi")
    )


def related_pois(links: DataFrame, limit: int = 10) -> DataFrame:
    """Return each place's first ``limit`` POIs ordered by name, with the place's total ``degree``."""
    degrees = links.groupBy("place").agg(count("*").alias("degree"))
    return (
        top_per_group(links, ["place"], ["poi"], limit)
        .join(degrees, "place")
        .select("place", "ord", "poi", "degree")
    )


def find_connected_areas(places: DataFrame, links: DataFrame) -> DataFrame:
    """Return each place's connected component (``area``), identified by its minimum place, and the component sizes."""
    min_places = staged(links.groupBy("poi").agg(F.min("place").alias("lesser")))
    pointers = join_lookup(links, min_places, {"poi": col("poi")}).select(
        "place", "lesser"
    )

    # Count each POI once, at its minimum place, since all of its places are in the same component.
    poi_counts = min_places.groupBy(col("lesser").alias("place")).agg(
        count("*").alias("own_pois")
    )
    members = (
        with_component(places, "place", find_connected_components(pointers))
        .join(poi_counts, "place", "left")
        .select(
            "place",
            col("component").alias("area"),
            zeroifnull("own_pois").alias("own_pois"),
        )
    )
    sizes = members.groupBy("area").agg(
        count("*").alias("area_places"), F.sum("own_pois").alias("area_pois")
    )
    return join_lookup(members, sizes, {"area": col("area")}).drop("own_pois")


def compute_hop_distances(
    origins: DataFrame, places: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each place's minimum ``hops`` to any of ``origins``, breaking ties by the smallest ``origin``.

    Runs a multi-source breadth-first search. Links are undirected, so a neighbour of the frontier is
    unvisited unless it is in the current or previous frontier. Both steps of each hop are staged, so
    Spark can detect when they become small and stop shuffling the links.
    """
    shared_pois = links.groupBy("poi").count().filter(col("count") > 1)
    links = staged(
        join_lookup(links, shared_pois, {"poi": col("poi")})
        .dropna(subset=["count"])
        .drop("count")
    )
    levels = StagedIterations(places.sparkSession)
    origin_places = places.join(origins, "place", "left_semi").select(
        "place", col("place").alias("origin")
    )
    previous_frontier = frontier = levels.add(origin_places.withColumn("hops", lit(0)))
    while levels.sizes[-1]:
        frontier_pois = staged(
            links.join(frontier, "place")
            .groupBy("poi")
            .agg(F.min("origin").alias("origin"))
        )
        next_frontier = (
            links.join(frontier_pois, "poi")
            .groupBy("place")
            .agg(F.min("origin").alias("origin"))
            .join(frontier.union(previous_frontier), "place", "left_anti")
        )
        previous_frontier = frontier
        frontier = levels.add(next_frontier.withColumn("hops", lit(len(levels.sizes))))
    return places.join(levels.read(), "place", "left").select("place", "hops", "origin")
