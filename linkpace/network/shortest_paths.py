"""Exact shortest paths between many pairs of nodes.

A full search from every source would cost O(sources * nodes). Two optimizations keep each search local.

A few hubs can put the whole network within a few hops, so the highest-degree nodes are searched first, once each
in both directions. This gives every pair's best path through a hub and, by the triangle inequality, lower bounds
on all other distances. The per-source searches then exclude the hubs.

Every few hops, each search is pruned to the labels that could still improve the path to one of its targets.
A target is settled once its path cannot improve, and a source's labels are dropped once all its targets are
settled. The cost therefore scales with trip length, whether or not the network has real hubs.

Roads must have positive lengths. `hub_count` affects performance only.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, least, lit, posexplode

from linkpace.network.propagation import (
    BACKWARD,
    FORWARD,
    advance,
    to_bidirectional_edges,
    materialize_layered_edges,
    propagate,
)
from linkpace.operators.skew import lookup_join
from linkpace.workspace import checkpoint, materialize

HUB_COUNT = 2

# Prevents a path that ties with a bound from being pruned because of floating-point summation order.
_TOLERANCE = f"{1 + 1e-9}D"

_INFINITY_SQL = "double('inf')"


class _PathRepresentation(NamedTuple):
    """SQL templates for the path state tracked during a search. Paths must compare by length first."""

    empty: str
    of_road: str
    joined: str
    metres: str
    bare: str

    def lengths(self, columns: Sequence[str], prefix: str) -> list[str]:
        """Return SQL expressions for the lengths of the paths in `columns`, aliased as `<prefix>_<column>`."""
        return [
            f"{self.metres.format(column)} AS {prefix}_{column}" for column in columns
        ]


_LENGTH_ONLY = _PathRepresentation(
    empty="0D", of_road="length", joined="{0} + {1}", metres="{}", bare="{}"
)

_LENGTH_AND_USE = _PathRepresentation(
    empty="struct(0D AS metres, false AS uses_link)",
    of_road="struct(length AS metres, uses_link)",
    joined="""if({0} IS NULL OR {1} IS NULL, NULL,
                 struct({0}.metres + {1}.metres AS metres, {0}.uses_link OR {1}.uses_link AS uses_link))""",
    metres="{}.metres",
    bare="{}",
)

_LENGTH_AND_LINKS = _PathRepresentation(
    empty="struct(0D AS metres, cast(array() AS array<string>) AS links)",
    of_road="struct(length AS metres, array(link) AS links)",
    joined="""if({0} IS NULL OR {1} IS NULL, NULL,
                 struct({0}.metres + {1}.metres AS metres, concat({0}.links, {1}.links) AS links))""",
    metres="{}.metres",
    bare="struct({}.metres AS metres, cast(array() AS array<string>) AS links)",
)


def shortest_distances(
    pairs: DataFrame, roads: DataFrame, hub_count: int = HUB_COUNT
) -> DataFrame:
    """Return the shortest distance in `metres` for each distinct (`source`, `target`); null if unreachable."""
    return _search(pairs, roads, _LENGTH_ONLY, hub_count).withColumnRenamed(
        "path", "metres"
    )


def shortest_distances_with_link_usage(
    pairs: DataFrame, roads: DataFrame, link: str, hub_count: int = HUB_COUNT
) -> DataFrame:
    """Return `shortest_distances` with a `uses_link` flag indicating whether the path includes `link`.

    Ties are broken in favour of paths that avoid the link. Unlike in `shortest_paths`, memory per path is
    constant regardless of its number of links.
    """
    flagged_roads = roads.withColumn("uses_link", col("link").eqNullSafe(link))
    return _search(pairs, flagged_roads, _LENGTH_AND_USE, hub_count).select(
        "source", "target", "path.*"
    )


def shortest_paths(
    pairs: DataFrame, roads: DataFrame, hub_count: int = HUB_COUNT
) -> DataFrame:
    """Return `shortest_distances` with each path's `links`, breaking ties by the lexicographically smallest list."""
    return _search(pairs, roads, _LENGTH_AND_LINKS, hub_count).select(
        "source", "target", "path.*"
    )


def _search(
    pairs: DataFrame, roads: DataFrame, path_repr: _PathRepresentation, hub_count: int
) -> DataFrame:
    edges = roads.selectExpr(
        "start_node AS tail", "end_node AS head", f"{path_repr.of_road} AS step"
    )
    hubs = _top_nodes_by_degree(edges, hub_count)
    to_hubs = [f"to_hub_{index}" for index in range(hub_count)]
    from_hubs = [f"from_hub_{index}" for index in range(hub_count)]
    hub_paths = materialize(
        _compute_hub_paths(edges, hubs, to_hubs, from_hubs, path_repr)
    )

    for end, path_cols in (("source", to_hubs), ("target", from_hubs)):
        hub_lookup = hub_paths.selectExpr(
            f"node AS {end}", *path_cols, *path_repr.lengths(to_hubs + from_hubs, end)
        )
        pairs = lookup_join(pairs, hub_lookup, [end], "left")
    edge_targets = edges.selectExpr("head AS target", "true AS entered").distinct()
    # No path exists if a hub reaches the source but not the target, or the target reaches a hub and the source doesn't.
    unreachable_conditions = [
        f"(source_{hub} IS NOT NULL AND target_{hub} IS NULL)" for hub in from_hubs
    ]
    unreachable_conditions += [
        f"(target_{hub} IS NOT NULL AND source_{hub} IS NULL)" for hub in to_hubs
    ]
    pairs = lookup_join(
        pairs, materialize(edge_targets), ["target"], "left"
    ).withColumns(
        {
            "path": expr(
                f"least({', '.join(map(path_repr.joined.format, to_hubs, from_hubs))}, NULL)"
            ),
            "settled": expr(
                " OR ".join(
                    [*unreachable_conditions, "(entered IS NULL AND source != target)"]
                )
            ),
        }
    )
    non_hub_edges = lookup_join(
        edges.filter(~col("tail").isin(hubs) & ~col("head").isin(hubs)).withColumn(
            "layer", lit(FORWARD)
        ),
        hub_paths.selectExpr(
            "node AS head", *path_repr.lengths(to_hubs + from_hubs, "head")
        ),
        ["head"],
        "left",
    )
    return _search_without_hubs(
        materialize(pairs.drop(*to_hubs, *from_hubs)),
        non_hub_edges,
        to_hubs,
        from_hubs,
        path_repr,
    )


def _search_without_hubs(
    pairs: DataFrame,
    non_hub_edges: DataFrame,
    to_hubs: list[str],
    from_hubs: list[str],
    path_repr: _PathRepresentation,
) -> DataFrame:
    """Search `non_hub_edges` for a better `path` for each pair that is not yet `settled`."""
    bound_aggs, edge_filter = _build_pruning_expressions(to_hubs, from_hubs, path_repr)
    edges = materialize_layered_edges(non_hub_edges)
    distance = path_repr.metres.format("label")
    results = []
    labels = pairs.selectExpr(
        "source", "source AS node", f"{path_repr.empty} AS label", "true AS fresh"
    ).distinct()
    while True:
        results.append(pairs.filter("settled").select("source", "target", "path"))
        pairs = pairs.filter("NOT settled")
        if pairs.isEmpty():
            return reduce(DataFrame.union, results)
        search_bounds = (
            pairs.groupBy("source")
            .agg(*map(expr, bound_aggs))
            .withColumn("layer", lit(FORWARD))
        )
        labels = labels.join(search_bounds, "source").filter(f"{distance} <= radius")
        next_labels = advance(
            labels, edges, path_repr.joined.format("label", "step"), edge_filter
        )
        labels = checkpoint(next_labels.select("source", "node", "label", "fresh"))
        # Any undiscovered path extends a `fresh` label, so it must be longer than the shortest such label.
        frontiers = materialize(
            labels.filter("fresh")
            .groupBy("source")
            .agg(expr(f"min({distance}) AS frontier"))
        )
        candidates = pairs.join(
            labels.selectExpr("source", "node AS target", "label"),
            ["source", "target"],
            "left",
        )
        pairs = materialize(
            candidates.join(frontiers, "source", "left")
            .withColumn("path", least("path", "label"))
            .withColumn(
                "settled",
                expr(
                    f"frontier IS NULL OR ({path_repr.metres.format('path')} < frontier) IS TRUE"
                ),
            )
            .drop("label", "frontier")
        )
        # Labels behind the frontier are only used to reject longer paths, so only their length is needed.
        compact_label = expr(
            f"if({distance} < frontier, {path_repr.bare.format('label')}, label)"
        )
        labels = (
            labels.join(frontiers, "source")
            .withColumn("label", compact_label)
            .drop("frontier")
        )


def _build_pruning_expressions(
    to_hubs: list[str], from_hubs: list[str], path_repr: _PathRepresentation
) -> tuple[list[str], str]:
    """Return SQL aggregates that bound a source's unsettled pairs, and a filter for edges that could improve a path."""
    best_length = f"{_TOLERANCE} * {path_repr.metres.format('path')}"
    bound_aggs = [f"max(nvl({best_length}, {_INFINITY_SQL})) AS radius"]
    bounds = ["radius"]
    for to_hub, from_hub in zip(to_hubs, from_hubs, strict=True):
        bound_aggs += [
            f"max(source_{to_hub}) AS source_{to_hub}",
            f"max(nvl({best_length} + {_TOLERANCE} * target_{to_hub}, {_INFINITY_SQL})) AS slack_{to_hub}",
            f"max(nvl({best_length} - target_{from_hub} / {_TOLERANCE}, {_INFINITY_SQL})) AS slack_{from_hub}",
        ]
        bounds += [
            f"{_TOLERANCE} * (source_{to_hub} + head_{from_hub})",
            f"slack_{to_hub} - head_{to_hub}",
            f"slack_{from_hub} + head_{from_hub}",
        ]
    return (
        bound_aggs,
        f"{path_repr.metres.format('label')} + {path_repr.metres.format('step')} <= least({', '.join(bounds)})",
    )


def _top_nodes_by_degree(edges: DataFrame, count: int) -> list[str]:
    degrees = (
        edges.selectExpr("explode(array(tail, head)) AS node").groupBy("node").count()
    )
    return [row.node for row in degrees.orderBy(desc("count"), "node").take(count)]


def _compute_hub_paths(
    edges: DataFrame,
    hubs: list[str],
    to_hubs: list[str],
    from_hubs: list[str],
    path_repr: _PathRepresentation,
) -> DataFrame:
    """Return one row per node with its shortest paths to and from each hub, in columns `to_hubs` and `from_hubs`."""
    seeds = (
        edges.sparkSession.range(1, numPartitions=1)
        .select(posexplode(lit(hubs).cast("array<string>")).alias("hub", "node"))
        .selectExpr(
            "*",
            f"explode(array({FORWARD}, {BACKWARD})) AS layer",
            f"{path_repr.empty} AS label",
        )
    )
    message_sql = f"if(layer = {FORWARD}, {path_repr.joined.format('label', 'step')}, {path_repr.joined.format('step', 'label')})"
    path_aggs = [
        expr(f"min(label) FILTER (WHERE hub = {index} AND layer = {layer}) AS {name}")
        for layer, names in ((BACKWARD, to_hubs), (FORWARD, from_hubs))
        for index, name in enumerate(names)
    ]
    return (
        propagate(seeds, to_bidirectional_edges(edges), message_sql)
        .groupBy("node")
        .agg(*path_aggs)
    )
