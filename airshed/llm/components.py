"""Connected components, computed locally within a task or distributed across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.grouping import with_group_totals
from airshed.storage.tables import Workspace, materialise


def compute_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a forest of stars. The edge count never grows, a long chain needs
    about log n iterations, and no node's adjacency list is ever collected.
    """
    src, dst = (F.col(name) for name in edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with Workspace(edge_list.sparkSession, "components") as workspace:
        edges = workspace.keep(_small_star(edges))
        while not _is_star_forest(edges):
            edges = workspace.keep(_small_star(_large_star(edges)))
        return materialise(edges, "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.union(edges.select("root", "node")).toDF("centre", "node")
    neighbours = with_group_totals(
        neighbours, ["centre"], "node", smallest=F.min("node")
    )
    larger_neighbours = neighbours.filter(F.col("node") > F.col("centre"))
    return larger_neighbours.select(
        "node", F.least("centre", "smallest").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["node"], "root", smallest=F.min("root"))
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(
        child.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select("node", F.lit(True).alias("is_leaf"))
    endpoints = endpoints.union(edges.select("root", F.lit(False)))
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_leaf") & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").count() == 0
