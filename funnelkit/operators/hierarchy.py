"""Least-squares hierarchical reconciliation, so children sum to their parent (Hay et al., 2010).

Two passes avoid assembling a linear system. Bottom-up, each node takes a weighted average of its
own value and the sum of its children's estimates, giving that sum less weight the more values
contribute to it. Top-down, each node distributes the residual among its children in proportion to
their variance (``freedom``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.errors import OutputValidationError
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint


def reconcile_hierarchy(levels: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each node's ``height``, ``path``, ``stated`` value and reconciled ``balanced`` value.

    ``levels`` holds the stated values from the leaves up, and ``keys`` identifies each tree. A row
    has a ``stated`` value and a ``path``: the node's name followed by those of its ancestors. Rows
    for the same node are summed. An ancestor without a row has no stated value and is unconstrained.
    """
    node_keys, estimated_levels = [*keys, "path"], []
    for stated in levels:
        child_totals = (
            _key_by_parent(estimated_levels[-1], keys)
            if estimated_levels
            else _empty_child_totals(stated, keys)
        )
        sums = [F.sum(name).alias(name) for name in ("stated", "children", "slack")]
        estimated_levels.append(
            checkpoint(
                _combine_estimates(
                    union_by_name([stated, child_totals]).groupBy(node_keys).agg(*sums)
                )
            )
        )

    reconciled_levels = [
        estimated_levels.pop().withColumn("balanced", F.col("estimate"))
    ]
    for level in reversed(estimated_levels):
        residual_shares = reconciled_levels[0].selectExpr(
            *keys, "path AS parent", "(balanced - children) / slack AS share"
        )
        children = level.withColumn("parent", F.expr("slice(path, 2, size(path))"))
        # Avoid a broadcast: Spark's file-based size estimates can be hundreds of times too low.
        parent_keys = [*keys, "parent"]
        joined = salted_join(
            children, residual_shares, parent_keys, spread_by=["path"], both_large=True
        )
        reconciled_levels.insert(
            0, joined.withColumn("balanced", F.expr("estimate + freedom * share"))
        )
    return union_by_name(
        level.select(*keys, F.lit(height).alias("height"), "path", "stated", "balanced")
        for height, level in enumerate(reconciled_levels)
    )


def check_hierarchy_totals(nodes: DataFrame, keys: Sequence[str]) -> None:
    """Raise unless every parent equals the sum of its children, within rounding tolerance."""
    children = nodes.filter(F.size("path") > 1).selectExpr(
        *keys, "slice(path, 2, size(path)) AS path", "balanced AS child"
    )
    abs_error = F.abs(
        F.coalesce(F.sum("balanced"), F.lit(float("inf"))) - F.sum("child")
    )
    checks = (
        union_by_name([nodes, children])
        .groupBy(*keys, "path")
        .agg((abs_error > 1e-9 * F.sum(F.abs("child") + 2)).alias("is_off"))
    )
    if violation := checks.filter("is_off").drop("is_off").first():
        raise OutputValidationError(
            f"the children of {violation.asDict()} do not add up to it"
        )


def _key_by_parent(children: DataFrame, keys: Sequence[str]) -> DataFrame:
    return children.selectExpr(
        *keys,
        "slice(path, 2, size(path)) AS path",
        "estimate AS children",
        "freedom AS slack",
    )


def _empty_child_totals(leaves: DataFrame, keys: Sequence[str]) -> DataFrame:
    return leaves.selectExpr(*keys, "path", "0D AS children", "0D AS slack").limit(0)


def _combine_estimates(nodes: DataFrame) -> DataFrame:
    """Add each subtree's own best ``estimate`` and ``freedom``; a shift of x costs x^2 / freedom."""
    stated = F.col("stated")
    children = F.col("children")
    slack = F.col("slack")
    weight = slack / (1 + slack)
    return nodes.withColumns(
        {
            "estimate": F.coalesce(
                children + (stated - children) * weight, children, stated
            ),
            "freedom": F.when(stated.isNull(), slack).otherwise(
                F.coalesce(weight, F.lit(1.0))
            ),
        }
    )
