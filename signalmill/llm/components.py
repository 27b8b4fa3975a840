"""Distributed connected components, computed without collecting the graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.joins import Lookup
from signalmill.session import materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("component", "node")).alias("points_down", "end")
    )
    violates_star = (F.max("points_down") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(violates_star.alias("is_tangled"))
        .filter("is_tangled")
        .count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest id reachable from it, as ``component``.

    The smallest node of each component is omitted. Each iteration connects a node's smaller neighbours to their
    minimum and then applies pointer jumping, based on the star operations of Kiveris et al. (2014). Long chains shrink
    geometrically. Neighbours are only aggregated, never collected into adjacency lists, and the join for a high-degree
    node is spread over as many tasks as needed.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("component"),
    )
    node = F.col("node")
    component = F.col("component")
    while not _is_star_forest(
        edges := materialize(edges.filter(node != component).distinct())
    ):
        min_neighbours = Lookup(
            edges.groupBy("node").agg(F.min("component").alias("smallest"))
        )
        relinked_edges = min_neighbours.join(edges, ["node"]).select(
            F.when(component == F.col("smallest"), node)
            .otherwise(component)
            .alias("start"),
            F.col("smallest").alias("node"),
        )
        edges = min_neighbours.join(relinked_edges, ["node"], "left").select(
            F.col("start").alias("node"),
            F.coalesce("smallest", "node").alias("component"),
        )
    return edges


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges within one task to at most one per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while not np.array_equal(*roots[endpoints]):
        np.minimum.at(
            roots, endpoints.ravel(), np.tile(roots[endpoints].min(axis=0), 2)
        )
        roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]
