"""Connected components for grouping IDs that are transitively linked by shared values.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Long paths shrink geometrically and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.operators.skew import join_lookup
from tierforge.sources.scratch import stage


def group_by_shared_values(df: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Return one row per non-null member with ``group_id`` (the smallest member of its group) and ``group_size``.

    Members that share any non-null value belong to the same group. Each member is linked only to the smallest
    member with that value, so the edge count is linear rather than quadratic in the number of members sharing it.
    """
    node_values = stage(
        df.select(column(member_col).alias("node"), column(value_col).alias("value"))
        .dropna(subset="node")
        .distinct()
    )
    min_nodes = node_values.groupBy("value").agg(
        F.min("node").alias("parent"), F.count("*").alias("holders")
    )
    shared_values = join_lookup(
        node_values, min_nodes.filter(F.col("holders") > 1), ["value"], "inner"
    )
    roots = find_component_roots(
        shared_values.filter(F.col("node") != F.col("parent")).select("node", "parent")
    )

    members = node_values.select("node").distinct().join(roots, "node", "left")
    members = members.select(
        F.col("node").alias(member_col), F.coalesce("parent", "node").alias("group_id")
    )
    group_sizes = roots.groupBy(F.col("parent").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return join_lookup(members, group_sizes, ["group_id"]).fillna({"group_size": 1})


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite edges until every non-root node points to the smallest node in its component.

    Each input edge must point from a ``node`` to a smaller ``parent``.
    """
    edges = stage(edges)
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return join_lookup(edges, min_parents, ["parent"]).select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_lookup(edges, min_parents, ["node"])
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
