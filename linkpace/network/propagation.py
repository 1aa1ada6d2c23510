"""Minimum-label propagation, used for shortest paths, connected components and jam tracing.

Labels have the columns `layer`, `node` and `label`; any additional columns identify independent searches.
Edges have `layer`, `tail` and `head`, plus any columns used by the label expressions. Layers let one loop
process several graphs, such as a network and its reverse.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from linkpace.operators.skew import (
    SALT_COLUMN,
    fits_broadcast,
    find_hot_keys,
    replicate_for_salts,
    with_salt,
)
from linkpace.workspace import checkpoint, materialize

FORWARD = 0
BACKWARD = 1

# Hops per job. A higher value needs fewer checkpoints, but may run extra hops after the labels converge.
_HOPS_PER_CHECKPOINT = 6


class Edges:
    """Directed edges from `tail` to `head`, materialized once for repeated joins.

    The edges are broadcast if their materialized size allows it. Otherwise, the outgoing edges of high-degree
    nodes (hubs) are salted across several tasks to avoid skew.
    """

    def __init__(self, rows: DataFrame):
        self._rows, self._hubs = materialize(rows), None
        if fits_broadcast(self._rows):
            self._rows = broadcast(self._rows)
        elif (hubs := find_hot_keys(self._rows, ["tail"])) is not None:
            salted = with_salt(self._rows, hubs, ["tail"], "hash(head)")
            self._rows = salted.withColumnRenamed(SALT_COLUMN, "_edge_salt")
            self._hubs = hubs

    def leaving(
        self, rows: DataFrame, condition: str = "true", how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to the outgoing edges of their `node` that satisfy `condition`.

        Because of salting, a left join may return several unmatched copies of a hub's row.
        """
        if self._hubs is None:
            return rows.join(self._rows, expr(f"node = tail AND {condition}"), how)
        join_condition = expr(
            f"node = tail AND {SALT_COLUMN} = _edge_salt AND {condition}"
        )
        return (
            replicate_for_salts(rows, self._hubs, ["node"])
            .join(self._rows, join_condition, how)
            .drop(SALT_COLUMN, "_edge_salt")
        )


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return `edges` in the FORWARD layer and a reversed copy in the BACKWARD layer."""
    other_cols = [name for name in edges.columns if name not in ("tail", "head")]
    return edges.selectExpr(
        f"stack(2, {FORWARD}, tail, head, {BACKWARD}, head, tail) AS (layer, tail, head)",
        *other_cols,
    )


def propagate_min_labels(seeds: DataFrame, edges: DataFrame, hops: int) -> DataFrame:
    """Assign each node the minimum seed label within `hops` hops."""
    labels = seeds.withColumn("fresh", lit(True))
    return advance(
        labels, materialize_layered_edges(edges), "label", "true", hops
    ).drop("fresh")


def propagate(
    seeds: DataFrame,
    edges: DataFrame,
    message_sql: str = "label",
    edge_filter: str = "true",
) -> DataFrame:
    """Propagate labels from `seeds` until convergence, with no hop limit (Bellman-Ford).

    At each hop, updated nodes send the value of `message_sql` along outgoing edges that satisfy `edge_filter`.
    Each node keeps the minimum of its current label and its incoming messages.
    """
    layered_edges = materialize_layered_edges(edges)
    labels = seeds.withColumn("fresh", lit(True))
    while True:
        labels = checkpoint(advance(labels, layered_edges, message_sql, edge_filter))
        if labels.filter("fresh").isEmpty():
            return labels.drop("fresh")


def materialize_layered_edges(edges: DataFrame) -> Edges:
    """Materialize `edges` for use with `advance`."""
    return Edges(edges.withColumnRenamed("layer", "edge_layer"))


def advance(
    labels: DataFrame,
    edges: Edges,
    message_sql: str,
    edge_filter: str,
    hops: int = _HOPS_PER_CHECKPOINT,
) -> DataFrame:
    """Lazily propagate the `fresh` labels for `hops` hops, marking those improved by the last hop as `fresh`.

    Messages are pre-aggregated, so a node with a high in-degree receives one message per task.
    """
    search_keys = [
        name for name in labels.columns if name not in ("node", "label", "fresh")
    ]
    current_sql = "struct(node, label, label AS before)"
    candidate_sql = f"struct(if({edge_filter}, head, NULL) AS node, {message_sql} AS label, NULL AS before)"
    min_label = expr("min(label) AS label")
    improved = expr("NOT min(label) <=> min(before) AS fresh")
    # Include node in the partition keys so that labels are rebalanced after every hop. With a single partition, or
    # partitioning by search keys alone, all hops would run without a shuffle in tasks sized for the few initial labels.
    labels = labels.repartition(*search_keys, "node")
    for _ in range(hops):
        with_edges = edges.leaving(labels, "layer = edge_layer AND fresh", "left")
        candidates = with_edges.selectExpr(
            *search_keys, f"inline(array({current_sql}, {candidate_sql}))"
        )
        labels = (
            candidates.filter("node IS NOT NULL")
            .groupBy(*search_keys, "node")
            .agg(min_label, improved)
        )
    return labels
