"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and the number of iterations is polylogarithmic in the component size, regardless of its diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.joins import lookup
from forumpulse.scratch import materialize


def component_leaders(
    edges: DataFrame, src: str, dst: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Return each connected ``node`` with its component's minimum node (``leader``) and size (``members``).

    Each distinct combination of the ``groups`` columns is treated as a separate graph.
    """
    links = edges.selectExpr(
        *groups, f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS other"
    )
    links = materialize(links.where("node != other").distinct())
    while not _is_star_forest(links, groups):
        for step in (_large_star, _small_star):
            links = materialize(step(links, groups), replacing=[links])

    leaf_nodes = links.withColumnRenamed("other", "leader")
    sizes = leaf_nodes.groupBy(*groups, "leader").agg(
        (F.count("*") + 1).alias("members")
    )
    return lookup(leaf_nodes, sizes, [*groups, "leader"]).unionByName(
        sizes.withColumn("node", F.col("leader"))
    )


def _symmetrize_edges(links: DataFrame, groups: Sequence[str]) -> DataFrame:
    return links.selectExpr(
        *groups, "stack(2, node, other, other, node) AS (node, other)"
    )


def _is_star_forest(links: DataFrame, groups: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    edges_by_node = _symmetrize_edges(links, groups).groupBy(*groups, "node")
    return (
        edges_by_node.agg(F.expr("min(other) < node AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _with_min_neighbour(links: DataFrame, groups: Sequence[str]) -> DataFrame:
    min_neighbours = links.groupBy(*groups, "node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    return lookup(links, min_neighbours, [*groups, "node"])


def _large_star(links: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(links, groups), groups)
    return neighbours.where("other > node").selectExpr(
        *groups, "other AS node", "least AS other"
    )


def _small_star(links: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(links, groups)
    new_links = neighbours.selectExpr(
        *groups, "if(other = least, node, other) AS node", "least AS other"
    )
    return new_links.distinct()
