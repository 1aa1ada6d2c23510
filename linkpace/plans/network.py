"""Jobs for graph analysis of the road network."""

from pyspark.sql import DataFrame, SparkSession

from linkpace.network import components, importance, jams, routing
from linkpace.plans.common import BRIDGE_LINK
from linkpace.sources.dataset import Dataset


def fastest_times_from_node(
    spark: SparkSession, data_dir: str, origin: str = "K0"
) -> DataFrame:
    """Compute shortest travel times from `origin` to all nodes, to measure how congestion affects accessibility.

    Returns one row per node with the travel time at observed and free-flow speeds; null if the node is unreachable.
    """
    data = Dataset(spark, data_dir)
    return routing.travel_times_from(data.log(), data.links(), data.nodes(), origin)


def trip_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platoon's distance travelled with the shortest path between the same endpoints.

    Returns one row per platoon with both distances and their ratio. Missing readings can push the ratio below 1.
    """
    data = Dataset(spark, data_dir)
    return routing.compute_detours(data.log(), data.links())


def assign_demand_to_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign planned demand to shortest paths, for comparison with observed traffic.

    Returns one row per link: the number of vehicles and origin-destination pairs assigned to it, and the observed
    vehicle count.
    """
    data = Dataset(spark, data_dir)
    return routing.assign_demand(data.demand(), data.links(), data.log())


def link_closure_detours(
    spark: SparkSession, data_dir: str, closed_link: str = BRIDGE_LINK
) -> DataFrame:
    """Compute the impact of a link closure on planned demand: detour distances and disconnected pairs.

    Returns one row per origin-destination pair: its vehicle count, the shortest distance before and after closure,
    the extra vehicle metres, and an `outcome` of 'unaffected', 'detour', 'cut_off' or 'no_path'. An unknown
    `closed_link` has no effect.
    """
    data = Dataset(spark, data_dir)
    return routing.compute_closure_detours(data.demand(), data.links(), closed_link)


def link_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score links by their centrality in the observed traffic flow.

    The score is PageRank over the platoons' link-to-link transitions, after 20 iterations. Returns one row per
    link; the scores sum to 1.
    """
    data = Dataset(spark, data_dir)
    return importance.link_importance(data.log(), data.links())


def network_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the directed network's strongly connected components, to identify areas traffic cannot enter or leave.

    Returns one row per node: its component, labelled by its minimum node ID, the component's size, and whether
    the component has inbound and outbound links.
    """
    data = Dataset(spark, data_dir)
    return components.summarize_strong_components(data.nodes(), data.links())


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent congested links into connected components for each five-minute window.

    Returns one row per window and congested link: its `cluster`, labelled by its minimum link ID, and the
    cluster's link count and total length.
    """
    data = Dataset(spark, data_dir)
    return jams.jam_clusters(data.log(), data.links())


def trace_jam_fronts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each jam's tail upstream across links and measure its propagation speed from the bottleneck.

    Returns one row per jam and minute: the bottleneck and its start time, the links covered, the tail position,
    its distance from the bottleneck, and the change in that distance per second.
    """
    data = Dataset(spark, data_dir)
    return jams.jam_fronts(data.log(), data.links())
