"""Maintain the stored graph of places, points of interest and species."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waycairn.operators import place_graph
from waycairn.sources.scratch import staged
from waycairn.sources.warehouse import TableSpec, Warehouse

NODES = TableSpec(
    "graph_node", "label string NOT NULL, name string NOT NULL", key=("label", "name")
)
EDGES = TableSpec(
    "graph_edge",
    "place string NOT NULL, rel string NOT NULL, target string NOT NULL",
    key=("place", "rel", "target"),
)


def merge_facts(warehouse: Warehouse, places: DataFrame, silver: DataFrame) -> None:
    """Build nodes and edges from ``places`` and ``silver``, and insert those not already in the graph.

    Nodes are written first so that an interrupted job leaves no dangling edges.
    """
    edges = staged(place_graph.build_edges(silver))
    warehouse.table(NODES).insert_new(place_graph.build_nodes(places, edges))
    warehouse.table(EDGES).insert_new(edges)
