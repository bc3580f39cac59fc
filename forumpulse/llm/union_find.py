"""Connected components of linked documents: run union-find in each task, then merge the forests across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.corpus import store
from forumpulse.operators.components import component_leaders

LINKS_PER_TASK = 1 << 20


def find_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its component.

    Unions are vectorized over all edges: each round hooks every root onto its smallest adjacent root, then applies
    path compression.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given materialized ID pairs, return each ``doc_id`` with the smallest ID in its component as ``component``.

    Links are hash-partitioned on both endpoints, which avoids skew regardless of the shape of the graph. The
    per-task forests are merged by star contraction, which is skipped if there is only one partition.
    """

    def find_local_components(partition: pa.Table) -> pa.Table:
        nodes, roots = find_roots(
            partition["left"].to_numpy(), partition["right"].to_numpy()
        )
        return pa.table({"doc_id": nodes, "component": roots})

    num_parts = links.count() // links_per_task + 1
    bucketed = links.toDF("left", "right").withColumn(
        "part", F.pmod(F.xxhash64("left", "right"), F.lit(num_parts))
    )
    forests = bucketed.groupBy("part").applyInArrow(
        find_local_components, "doc_id bigint, component bigint"
    )
    if num_parts > 1:
        forests = component_leaders(forests, "doc_id", "component").selectExpr(
            "node AS doc_id", "leader AS component"
        )
    return store(forests)
