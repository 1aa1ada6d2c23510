"""Network routing and comparisons with observed traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from linkpace.functions.numeric import is_finite_positive
from linkpace.network.propagation import propagate
from linkpace.network.shortest_paths import (
    shortest_distances,
    shortest_distances_with_link_usage,
    shortest_paths,
)
from linkpace.operators.skew import lookup_join
from linkpace.traffic.tracks import build_visits
from linkpace.traffic.trips import filter_valid_slots
from linkpace.workspace import materialize

_OBSERVED = 0
_FREE_FLOW = 1

# Distance differences below this threshold are treated as rounding error.
_DISTANCE_TOLERANCE_METRES = 1e-6


def travel_times_from(
    log: DataFrame, links: DataFrame, nodes: DataFrame, origin: str
) -> DataFrame:
    """Return the minimum travel time from `origin` to each node at observed and free-flow speeds; null if unreachable.

    A road's observed speed is the mean of its moving readings, or its free-flow speed if there are none.
    """
    observed_speeds = (
        log.filter(is_finite_positive("v"))
        .groupBy("link")
        .agg(expr("avg(v) AS observed"))
    )
    speeds_sql = f"stack(2, {_OBSERVED}, coalesce(observed, free_flow_speed), {_FREE_FLOW}, free_flow_speed)"
    edges = (
        links.join(observed_speeds, "link", "left")
        .selectExpr(
            "start_node AS tail",
            "end_node AS head",
            "length",
            f"{speeds_sql} AS (layer, speed)",
        )
        .filter(is_finite_positive("length", "speed"))
        .selectExpr("layer", "tail", "head", "length / speed AS seconds")
    )
    layers = explode(lit([_OBSERVED, _FREE_FLOW])).alias("layer")
    single_row = nodes.sparkSession.range(1, numPartitions=1)
    seeds = single_row.select(
        layers, lit(origin).alias("node"), lit(0.0).alias("label")
    )
    travel_times = (
        propagate(seeds, edges, "label + seconds")
        .groupBy("node")
        .agg(
            expr(f"min(label) FILTER (WHERE layer = {_OBSERVED}) AS travel_seconds"),
            expr(
                f"min(label) FILTER (WHERE layer = {_FREE_FLOW}) AS free_flow_seconds"
            ),
        )
    )
    return nodes.select("node").join(travel_times, "node", "left")


def compute_detours(log: DataFrame, links: DataFrame) -> DataFrame:
    """Compare each platoon's driven distance with the shortest distance between the same endpoints."""
    roads = links.filter(is_finite_positive("length")).select(
        "link", "start_node", "end_node", "length"
    )
    driven = materialize(
        lookup_join(build_visits(log, roads).rows, roads, ["link"], sized_like=log)
        .groupBy("name")
        .agg(
            expr("min_by(start_node, visit_no) AS source"),
            expr("max_by(end_node, visit_no) AS target"),
            expr("sum(length) AS driven_metres"),
        )
    )
    shortest = materialize(
        shortest_distances(driven.select("source", "target").distinct(), roads)
    )
    return lookup_join(driven, shortest, ["source", "target"]).selectExpr(
        "name",
        "source AS from_node",
        "target AS to_node",
        "driven_metres",
        "metres AS shortest_metres",
        "try_divide(driven_metres, metres) AS detour_ratio",
    )


def _aggregate_demand(demand: DataFrame) -> DataFrame:
    """Return total `vehicles` per (`source`, `target`) pair, excluding pairs with identical endpoints."""
    return materialize(
        filter_valid_slots(demand)
        .filter("orig != dest")
        .groupBy(expr("orig AS source"), expr("dest AS target"))
        .agg(expr("sum(demand * (t_end - t_start)) AS vehicles"))
    )


def compute_closure_detours(
    demand: DataFrame, links: DataFrame, closed_link: str
) -> DataFrame:
    """Compare shortest distances before and after closing `closed_link`, rerouting only the pairs that use it."""
    od_demand = _aggregate_demand(demand)
    roads = links.filter(is_finite_positive("length"))
    od_keys = ["source", "target"]
    before = shortest_distances_with_link_usage(
        od_demand.select(*od_keys), roads, closed_link
    ).withColumnRenamed("metres", "open_metres")
    after = shortest_distances(
        before.filter("uses_link").select(*od_keys),
        roads.filter(col("link") != closed_link),
    )
    outcome = """CASE WHEN open_metres IS NULL THEN 'no_path' WHEN closed_metres IS NULL THEN 'cut_off'
                      WHEN extra_vehicle_metres > 0 THEN 'detour' ELSE 'unaffected' END"""
    extra_distance = f"if(closed_metres - open_metres < {_DISTANCE_TOLERANCE_METRES}, 0, vehicles * (closed_metres - open_metres))"
    return (
        od_demand.join(before, od_keys)
        .join(after, od_keys, "left")
        .withColumn("closed_metres", expr("if(uses_link, metres, open_metres)"))
        .selectExpr(
            "source AS orig",
            "target AS dest",
            "vehicles",
            "open_metres",
            "closed_metres",
        )
        .withColumn("extra_vehicle_metres", expr(extra_distance))
        .withColumn("outcome", expr(outcome))
    )


def assign_demand(demand: DataFrame, links: DataFrame, log: DataFrame) -> DataFrame:
    """Assign all demand to shortest paths (all-or-nothing) and return each road's assigned and observed load."""
    od_demand = _aggregate_demand(demand)
    paths = shortest_paths(
        od_demand.select("source", "target"), links.filter(is_finite_positive("length"))
    )
    assigned = (
        od_demand.join(paths, ["source", "target"])
        .selectExpr("explode(links) AS link", "vehicles")
        .groupBy("link")
        .agg(expr("sum(vehicles) AS assigned_vehicles"), expr("count(*) AS pairs"))
    )
    observed = (
        log.filter("name IS NOT NULL")
        .groupBy("link", "name")
        .agg(expr("max(dn) AS dn"))
        .groupBy("link")
        .agg(expr("sum(dn) AS observed_vehicles"))
    )
    return (
        links.select("link")
        .join(assigned, "link", "left")
        .join(observed, "link", "left")
        .fillna(0)
    )
