"""Connected components, each identified by its smallest id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpace.llm.scratch import Materializer, join_materialized


def find_component_roots(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges between ids `a` and `b`, map each non-root `node` to its `root`, the smallest id in its component.

    Edges point from larger to smaller ids. Each iteration reattaches a node's other parents to its smallest parent
    and applies pointer jumping, until every component is a star. No task needs to collect all edges of a node.
    """
    edges_df = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges_df = materialize(edges_df.distinct())
    while True:
        roots_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("root"))
        )
        reparented_df = join_materialized(edges_df, roots_df, ["node"]).selectExpr(
            "if(parent = root, node, parent) AS node",
            "root AS parent",
            "parent != root AS moved",
        )
        joined_df = join_materialized(
            reparented_df,
            roots_df.withColumnRenamed("node", "parent"),
            ["parent"],
            "left",
        )
        if joined_df.filter("moved OR root IS NOT NULL").isEmpty():
            return roots_df
        edges_df = materialize(
            joined_df.selectExpr("node", "coalesce(root, parent) AS parent").distinct()
        )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given the edges `left[i]`-`right[i]` within one task.

    Linking each node to its root preserves connectivity with one edge per node, regardless of the input edge count.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots
