"""Connected and strongly connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from linkpace.network.propagation import (
    BACKWARD,
    FORWARD,
    to_bidirectional_edges,
    propagate,
    propagate_min_labels,
)
from linkpace.operators.skew import lookup_join
from linkpace.workspace import materialize

_HOPS_PER_CONTRACTION = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Replace each undirected edge's `tail` and `head` with `component`, its component's representative node.

    Each node is labelled with the lowest-hash node within a few hops, and nodes with the same label are
    contracted. Components shrink geometrically, so even a chain converges in few iterations.
    """
    other_cols = [name for name in edges.columns if name not in ("tail", "head")]
    edges, iteration = materialize(edges), 0
    while not (active_edges := edges.filter("tail != head")).isEmpty():
        neighbours = active_edges.selectExpr(
            f"{FORWARD} AS layer", "stack(2, tail, head, head, tail) AS (tail, head)"
        )
        seed_label_sql = (
            f"struct(xxhash64(tail, {iteration}) AS lot, tail AS node) AS label"
        )
        seeds = neighbours.selectExpr(
            "layer", "tail AS node", seed_label_sql
        ).distinct()
        labels = materialize(
            propagate_min_labels(seeds, neighbours, _HOPS_PER_CONTRACTION)
        )
        for end in ("tail", "head"):
            labelled = lookup_join(
                edges,
                labels.selectExpr(f"node AS {end}", "label.node AS _taken"),
                [end],
                "left",
            )
            edges = labelled.withColumn(end, coalesce("_taken", end)).drop("_taken")
        edges, iteration = materialize(edges), iteration + 1
    return edges.select(*other_cols, col("tail").alias("component"))


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its `pivot`, the representative node of its strongly connected component.

    Label propagation finds each node's top-ranked ancestor and descendant, ranking by descending degree. If
    they are the same node, it is the pivot. An edge whose endpoints differ in either label cannot lie within a
    component, so it is dropped before the next iteration.
    """
    edges = materialize(edges.filter("tail != head").select("tail", "head").distinct())
    pivots = nodes.selectExpr("node", "string(NULL) AS pivot")
    while not edges.isEmpty():
        seeds = (
            edges.selectExpr("explode(array(tail, head)) AS node")
            .groupBy("node")
            .agg(
                expr(
                    "struct(-count(*) AS isolation, xxhash64(node) AS lot, node) AS label"
                )
            )
            .selectExpr("*", f"explode(array({FORWARD}, {BACKWARD})) AS layer")
        )
        labels = materialize(
            propagate(seeds, to_bidirectional_edges(edges))
            .groupBy("node")
            .agg(
                expr(f"min(label.node) FILTER (WHERE layer = {FORWARD}) AS ancestor"),
                expr(
                    f"min(label.node) FILTER (WHERE layer = {BACKWARD}) AS descendant"
                ),
            )
        )
        pivots = pivots.unionByName(
            labels.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS pivot"
            )
        )
        unassigned = labels.filter("ancestor != descendant")
        for end, join_keys in (
            ("tail", ["tail"]),
            ("head", ["head", "ancestor", "descendant"]),
        ):
            edges = lookup_join(
                edges, unassigned.withColumnRenamed("node", end), join_keys
            )
        edges = materialize(edges.select("tail", "head"))
    return pivots.groupBy("node").agg(expr("coalesce(max(pivot), node) AS pivot"))


def summarize_strong_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's strongly connected component, its size, and whether traffic can enter and leave it."""
    edges = links.selectExpr("start_node AS tail", "end_node AS head")
    for end in ("tail", "head"):
        edges = lookup_join(
            edges, nodes.selectExpr(f"node AS {end}"), [end], "left_semi"
        )
    members = materialize(strongly_connected_components(nodes, edges))
    for end in ("tail", "head"):
        edges = lookup_join(
            edges, members.selectExpr(f"node AS {end}", f"pivot AS {end}_pivot"), [end]
        )
    crossings = edges.filter("tail_pivot != head_pivot").selectExpr(
        "stack(2, tail_pivot, 'out', head_pivot, 'in') AS (pivot, crossing)"
    )
    component_stats = (
        members.unionByName(crossings, allowMissingColumns=True)
        .groupBy("pivot")
        .agg(
            expr("min(node) AS component"),
            expr("count(node) AS component_nodes"),
            expr("count_if(crossing = 'in') > 0 AS can_enter"),
            expr("count_if(crossing = 'out') > 0 AS can_leave"),
        )
    )
    return lookup_join(members, materialize(component_stats), ["pivot"]).drop("pivot")
