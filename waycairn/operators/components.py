"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from waycairn.operators.relational import salted_join
from waycairn.sources.scratch import staged, stage_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows, where ``component`` is the smallest node reachable from ``node``.

    ``edges`` has two columns of the same orderable type and is treated as undirected. The smallest
    node of each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and long chains converge in about log(n) iterations.
    """
    node = col("node")
    component = col("component")
    min_neighbor = col("least")
    valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    parents = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("component")
    )
    while True:
        parents = staged(parents.distinct())
        degrees, metrics = stage_with_metrics(
            _compute_degrees(parents),
            chains=count_if((col("outgoing") > 0) & (col("incoming") > 0)),
            forks=count_if(col("outgoing") > 1),
        )
        if not metrics["chains"] and not metrics["forks"]:
            return parents
        if metrics["chains"]:
            targets = degrees.select(
                node.alias("component"), "least", col("incoming").alias("size")
            )
            parents = salted_join(parents, targets, ["component"], spread_by="node")
            parents = parents.select(
                "node", coalesce(min_neighbor, component).alias("component")
            )
        if metrics["forks"]:
            parents = staged(parents)
            sources = parents.groupBy("node").agg(
                F.min("component").alias("least"), count("*").alias("size")
            )
            parents = salted_join(
                parents, staged(sources), ["node"], spread_by="component"
            ).select(
                when(component == min_neighbor, node)
                .otherwise(component)
                .alias("node"),
                min_neighbor.alias("component"),
            )


def with_component(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``key``, using the output of ``find_connected_components``."""
    joined = df.join(components.withColumnRenamed("node", key), key, "left")
    return joined.withColumn("component", coalesce("component", key))


def _compute_degrees(parents: DataFrame) -> DataFrame:
    """Compute each node's smallest parent (``least``), out-degree (``outgoing``) and in-degree (``incoming``)."""
    targets = parents.select(col("component").alias("node"))
    return (
        parents.unionByName(targets, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("component").alias("least"),
            count("component").alias("outgoing"),
            count_if(col("component").isNull()).alias("incoming"),
        )
    )
