"""Distributed connected components, computed without collecting edges to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import prepare_lookup, materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce ``(node, other)`` edges to star graphs, with ``other`` as the component's root.

    The root is the smallest node and has no row of its own. Each iteration picks every node's
    smallest neighbour as its parent, redirects parent edges to the grandparent, and redirects all
    other edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never
    grows, and no adjacency lists are collected.
    """
    edges_df = materialise(_orient_edges(edges_df).distinct())
    while True:
        parents_df = prepare_lookup(
            edges_df.groupBy("node").agg(F.min("other").alias("other"))
        )
        updated_edges_df = materialise(
            edges_df.join(parents_df.toDF("node", "parent"), "node")
            .join(parents_df.toDF("other", "beyond"), "other", "left")
            .selectExpr(
                "IF(other = parent, node, parent) AS node",
                "coalesce(beyond, other) AS other",
                "other != parent OR beyond IS NOT NULL AS changed",
            )
        )
        if not updated_edges_df.filter("changed").count():
            return parents_df
        edges_df = _orient_edges(updated_edges_df)


def with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, given the result of :func:`connected_components`."""
    joined_df = nodes_df.join(components_df.toDF("node", "component"), "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def with_duplicate_cluster(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each component's ``class_first`` (min ``first``) and ``class_size`` (total ``copies``)."""
    nodes_df = with_component(nodes_df, components_df)
    component_stats_df = nodes_df.groupBy("component").agg(
        F.min("first").alias("class_first"),
        F.sum("copies").alias("class_size"),
        F.count("*").alias("nodes"),
    )
    clusters_df = prepare_lookup(component_stats_df.filter("nodes > 1").drop("nodes"))
    return nodes_df.join(clusters_df, "component", "left").withColumns(
        {
            "class_first": F.coalesce("class_first", "first"),
            "class_size": F.coalesce("class_size", "copies"),
        }
    )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_exprs = ["greatest(node, other) AS node", "least(node, other) AS other"]
    return edges_df.filter("node != other").selectExpr(*endpoint_exprs)
