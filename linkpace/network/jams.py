"""Multi-road traffic jams: clustering congested roads and tracing queue spillback from bottlenecks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct

from linkpace.functions.numeric import time_bucket
from linkpace.network.components import connected_components
from linkpace.network.propagation import FORWARD, propagate
from linkpace.operators.skew import lookup_join
from linkpace.traffic.congestion import with_episode_start
from linkpace.traffic.readings import (
    congested,
    filter_within_road_bounds,
    aggregate_road_windows,
)
from linkpace.workspace import materialize


def jam_clusters(
    log: DataFrame, links: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Group each window's congested roads into connected clusters, identified by their minimum link ID."""
    congested_roads = aggregate_road_windows(log, links, window_seconds).filter(
        congested()
    )
    members = connected_components(
        congested_roads.selectExpr(
            "window_start",
            "link",
            "length",
            "struct(window_start, start_node AS node) AS tail",
            "struct(window_start, end_node AS node) AS head",
        )
    )
    clusters = members.groupBy("component").agg(
        expr("min(link) AS cluster"),
        expr("count(*) AS cluster_links"),
        expr("sum(length) AS cluster_metres"),
    )
    return lookup_join(members, clusters, ["component"]).drop("component", "length")


def jam_fronts(
    log: DataFrame,
    links: DataFrame,
    window_seconds: int = 60,
    min_seconds: int = 180,
    spillback_metres: float = 100,
) -> DataFrame:
    """Return the position and upstream speed of each jam's tail for every window in which the jam is active.

    A congestion episode is attributed to a downstream road if, at its onset, that road had an older queue
    within `spillback_metres` of their junction. An episode with no such cause is a bottleneck, and a jam is
    a bottleneck plus all episodes that trace back to it. Bottlenecks shorter than `min_seconds` are treated
    as ordinary red-light queues and excluded.

    The result has one row per `bottleneck_link`, `jam_start_t` and `window_start`, with the number of `links`,
    the `tail_link` and `tail_x` of the farthest slow reading, `extent_metres` from there to the bottleneck's end,
    and `spread_speed`, the growth of that extent in metres per second (negative while the jam clears).
    """
    queues = materialize(_find_queues(log, links, window_seconds))
    episodes = materialize(
        _attribute_congestion_episodes(queues, window_seconds, spillback_metres)
    )
    bottlenecks = episodes.filter(
        f"cause IS NULL AND seconds >= {min_seconds}"
    ).selectExpr(
        f"{FORWARD} AS layer",
        "spell AS node",
        "struct(spell AS jam, 0D AS metres_ahead) AS label",
    )
    upstream = episodes.filter("cause IS NOT NULL").selectExpr(
        f"{FORWARD} AS layer", "cause.spell AS tail", "spell AS head", "cause.length"
    )
    labels = propagate(
        bottlenecks,
        upstream,
        "struct(label.jam AS jam, label.metres_ahead + length AS metres_ahead)",
    )
    fronts = (
        queues.join(labels.selectExpr("node AS spell", "label.*"), "spell")
        .groupBy(
            expr("jam.link AS bottleneck_link"),
            expr("jam.start_t AS jam_start_t"),
            "window_start",
        )
        .agg(
            expr("count(*) AS links"),
            expr(
                "max(struct(metres_ahead + length - tail_x AS extent_metres, link AS tail_link, tail_x)) AS front"
            ),
        )
    )
    jam_window = Window.partitionBy("bottleneck_link", "jam_start_t").orderBy(
        "window_start"
    )
    growth, elapsed = (
        col(name) - lag(name).over(jam_window)
        for name in ("front.extent_metres", "window_start")
    )
    tail_cols = ("front.tail_link", "front.tail_x", "front.extent_metres")
    return fronts.select(
        "*", *tail_cols, (growth / elapsed).alias("spread_speed")
    ).drop("front")


def _find_queues(log: DataFrame, links: DataFrame, window_seconds: int) -> DataFrame:
    """Return each congested road and window with its episode key (`spell`), onset time and queue tail position."""
    windows = (
        filter_within_road_bounds(log, links, "free_flow_speed")
        .groupBy("link", time_bucket(window_seconds))
        .agg(
            expr("avg(v) AS mean_speed"),
            expr(f"min(x) FILTER (WHERE {congested('v')}) AS tail_x"),
            expr(f"min(t) FILTER (WHERE {congested('v')}) AS slow_t"),
        )
    )
    return (
        with_episode_start(
            windows.join(links, "link").filter(congested()), window_seconds
        )
        .withColumn(
            "onset_t", F.min("slow_t").over(Window.partitionBy("link", "start_t"))
        )
        .withColumn("spell", struct("link", "start_t"))
        .select(
            "spell",
            "onset_t",
            "link",
            "start_node",
            "end_node",
            "length",
            "window_start",
            "tail_x",
        )
    )


def _attribute_congestion_episodes(
    queues: DataFrame, window_seconds: int, spillback_metres: float
) -> DataFrame:
    """Return each episode's duration in `seconds` and its `cause`. Causes always start earlier, preventing cycles."""
    # Keep only the oldest queue blocking each junction to avoid a many-to-many join between its roads.
    blockers = (
        queues.filter(col("tail_x") <= spillback_metres)
        .groupBy(expr("start_node AS end_node"), "window_start")
        .agg(
            expr("min(struct(onset_t, spell, length, end_node AS leads_to)) AS blocker")
        )
    )
    episodes = queues.groupBy("spell", "onset_t", "start_node", "end_node").agg(
        expr("min(window_start) AS window_start"),
        expr(f"count(*) * {window_seconds} AS seconds"),
    )
    cause_condition = "blocker.onset_t < onset_t AND blocker.leads_to != start_node"
    with_blockers = lookup_join(
        episodes, blockers, ["end_node", "window_start"], "left"
    )
    return with_blockers.selectExpr(
        "spell", "seconds", f"if({cause_condition}, blocker, NULL) AS cause"
    )
