"""Cluster near-duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.operators.components import find_component_roots
from tierforge.operators.skew import join_lookup


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's pairs to one edge from each non-root node to the smallest node in its connected component.

    For a dense cluster of n nodes, the task emits n - 1 edges instead of every pair.
    """
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the smallest ``member`` in the connected component of each ``node``.

    ``edges`` point from a ``node`` to a smaller ``parent``. Components are computed by distributed star contraction.
    """
    roots = find_component_roots(edges.select("node", "parent").distinct())
    nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    component_ids = nodes_with_roots.groupBy("parent").agg(
        F.min("member").alias("component")
    )
    return join_lookup(nodes_with_roots, component_ids, ["parent"]).drop("parent")
