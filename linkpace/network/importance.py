"""PageRank of roads, weighted by the observed platoon transitions between them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from linkpace.network.propagation import Edges
from linkpace.operators.skew import lookup_join
from linkpace.traffic.tracks import find_link_transitions
from linkpace.workspace import checkpoint, materialize

_STEPS_PER_CHECKPOINT = 5


def link_importance(
    log: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each road's PageRank `score` after `iterations`, with its incoming and outgoing transition counts."""
    counts = materialize(
        find_link_transitions(log, links)
        .groupBy("from_link", "to_link")
        .agg(expr("count(*) AS moves"))
    )
    moves_in = counts.groupBy(expr("to_link AS link")).agg(
        expr("sum(moves) AS moves_in")
    )
    moves_out = counts.groupBy(expr("from_link AS link")).agg(
        expr("sum(moves) AS moves_out")
    )
    transitions = Edges(
        lookup_join(
            counts.withColumnRenamed("from_link", "link"), moves_out, ["link"]
        ).selectExpr(
            "link AS tail",
            "to_link AS head",
            f"{damping}D * moves / moves_out AS share",
        )
    )
    scores = _page_rank(links.select("link"), transitions, iterations)
    return (
        scores.join(moves_in, "link", "left").join(moves_out, "link", "left").fillna(0)
    )


def _page_rank(links: DataFrame, transitions: Edges, iterations: int) -> DataFrame:
    """Compute PageRank by power iteration, avoiding a global sum at each step.

    Mass lost to damping or dangling links is redistributed uniformly (teleportation). The final score is
    therefore a sum of uniform teleport terms, each propagated for the remaining iterations. It is enough to
    propagate one unit of mass per link once and derive the teleport weights from the per-step totals.
    """
    mass_by_step = _walk(links, transitions, iterations)
    totals = dict(mass_by_step.groupBy("step").agg(F.sum("mass")).collect())
    teleport_weights: list[float] = []
    for iteration in range(iterations + 1):
        retained_mass = sum(
            weight * totals.get(iteration - i, 0.0)
            for i, weight in enumerate(teleport_weights)
        )
        teleport_weights.append((1 - retained_mass) / totals.get(0, 1.0))
    step_weight = lit(teleport_weights[::-1])[col("step")]
    return mass_by_step.groupBy(expr("node AS link")).agg(
        F.sum(col("mass") * step_weight).alias("score")
    )


def _walk(links: DataFrame, transitions: Edges, steps: int) -> DataFrame:
    """Return the `mass` on each link (`node`) at each `step` from 0 to `steps`, starting with one unit per link."""
    current = links.selectExpr("0 AS step", "link AS node", "1D AS mass")
    batches, pending = [current], []
    for step in range(1, steps + 1):
        incoming_mass = (
            transitions.leaving(current)
            .groupBy("head")
            .agg(expr("sum(mass * share) AS mass"))
        )
        current = incoming_mass.selectExpr(f"{step} AS step", "head AS node", "mass")
        pending.append(current)
        if len(pending) == _STEPS_PER_CHECKPOINT:
            batches.append(checkpoint(reduce(DataFrame.union, pending)))
            current = batches[-1].filter(f"step = {step}")
            pending = []
    return reduce(DataFrame.union, batches + pending)
