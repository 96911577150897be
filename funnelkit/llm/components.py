"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.runtime import release, stored
from funnelkit.llm.skew import SALT, join_salted_groups, salted, collect_salt_mask


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from a two-column edge list.

    Returns ``node`` and ``component``, the smallest id reachable from that node. The smallest node
    of each component has no row. Only built-in functions are used, and high-degree nodes are salted
    to handle skew. Only the final iteration's table remains in the shared directory.
    """
    parent_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    parent_edges = _materialize_edges(parent_edges)
    while not _is_star_forest(parent_edges):
        previous_edges = parent_edges
        parent_edges = _materialize_edges(_small_star(_large_star(parent_edges)))
        release(previous_edges)
    return parent_edges.withColumnRenamed("parent", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return stored(edges.filter("node != parent").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    not_converged = F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("id").agg(not_converged).filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    salted_edges = salted(edges, "node")
    endpoints = salted_edges.selectExpr(
        f"stack(2, parent, parent, {SALT}, node, parent, null) AS (parent, lowest, {SALT})"
    )
    min_parents = endpoints.groupBy("parent").agg(
        F.min("lowest").alias("lowest"), collect_salt_mask()
    )
    return join_salted_groups(salted_edges, min_parents, ["parent"]).selectExpr(
        "node", "lowest AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its smallest parent."""
    salted_edges = salted(edges, "parent")
    min_parents = salted_edges.groupBy("node").agg(
        F.min("parent").alias("lowest"), collect_salt_mask()
    )
    return join_salted_groups(salted_edges, min_parents, ["node"]).selectExpr(
        "explode(array(node, parent)) AS node", "lowest AS parent"
    )
