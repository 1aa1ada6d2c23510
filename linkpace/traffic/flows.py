"""Traffic flows: route shares, turning counts and select link analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from linkpace.functions.numeric import time_bucket
from linkpace.operators.positions import filter_valid_platoon_records
from linkpace.operators.sequences import OrderedGroups
from linkpace.operators.skew import lookup_join
from linkpace.traffic.tracks import find_link_transitions, build_visits
from linkpace.workspace import materialize


def summarize_completed_routes(log: DataFrame, links: DataFrame) -> DataFrame:
    """Summarize completed trips by route, with each route's share of its origin-destination pair's trips.

    Routes are built from link visits rather than readings, so the array collected per platoon is no longer
    than the returned route.
    """
    arrived_df = materialize(log.filter("link = 'arrived'").select("name").distinct())
    trips_df = (
        lookup_join(
            build_visits(log, links).rows,
            arrived_df,
            ["name"],
            "left_semi",
            sized_like=log,
        )
        .groupBy("name")
        .agg(
            expr("sort_array(collect_list(struct(visit_no, link))).link AS path"),
            expr("max(last_t) - min(entered_t) AS seconds"),
        )
        .selectExpr(
            "array_join(path, '>') AS route",
            "path[0] AS first",
            "element_at(path, -1) AS last",
            "seconds",
        )
    )
    aggregates = [expr("count(*) AS trips"), expr("avg(seconds) AS mean_seconds")]
    routes_df = materialize(trips_df.groupBy("route", "first", "last").agg(*aggregates))
    routes_df = lookup_join(
        routes_df,
        links.selectExpr("link AS first", "start_node AS from_node"),
        ["first"],
    )
    routes_df = lookup_join(
        routes_df, links.selectExpr("link AS last", "end_node AS to_node"), ["last"]
    )
    return _with_share(routes_df, ["from_node", "to_node"], "route", "trips").select(
        "route", "from_node", "to_node", "trips", "share", "mean_seconds"
    )


def count_turns(
    log: DataFrame, links: DataFrame, window_seconds: int = 900
) -> DataFrame:
    """Count turns between connected roads per window, with each turn's share of its approach's total."""
    counts_df = (
        find_link_transitions(log, links)
        .groupBy(time_bucket(window_seconds), "from_link", "to_link")
        .agg(expr("count(*) AS turns"))
    )
    turns_df = lookup_join(
        materialize(counts_df),
        links.selectExpr("link AS from_link", "end_node AS node"),
        ["from_link"],
    )
    turns_df = lookup_join(
        turns_df,
        links.selectExpr("link AS to_link", "start_node AS node"),
        ["to_link", "node"],
    )
    return _with_share(
        turns_df, ["window_start", "from_link"], "to_link", "turns"
    ).select("window_start", "from_link", "to_link", "node", "turns", "share")


def _with_share(
    counts_df: DataFrame, group_cols: Sequence[str], member_col: str, count_col: str
) -> DataFrame:
    """Add each row's `share` of its group's `count_col` total. Groups at hub nodes grow with network size."""
    totals_df = (
        OrderedGroups.of(counts_df, group_cols, [member_col])
        .overall("_total", "sum", count_col)
        .rows
    )
    return totals_df.withColumn("share", col(count_col) / col("_total")).drop("_total")


def compute_select_link_flows(
    log: DataFrame, links: DataFrame, selected_link: str
) -> DataFrame:
    """Count the platoons on each other road that also use `selected_link`: overall, before and after entering it."""
    is_selected = col("link") == selected_link
    valid_df = filter_valid_platoon_records(log)
    # Link names are unique, so this broadcasts at most one row.
    selected_link_df = broadcast(links.filter(is_selected))
    entries_df = (
        valid_df.filter(is_selected)
        .join(selected_link_df, "link", "left_semi")
        .groupBy("name")
        .agg(expr("min(t) AS entry_t"))
    )
    time_bounds = [expr("min(t) AS first_t"), expr("max(t) AS last_t")]
    other_links_df = (
        valid_df.filter(~is_selected).groupBy("name", "link").agg(*time_bounds)
    )
    return (
        lookup_join(
            other_links_df,
            materialize(entries_df),
            ["name"],
            "left",
            sized_like=valid_df,
        )
        .groupBy("link")
        .agg(
            expr("count(*) AS platoons"),
            expr("count(entry_t) AS users"),
            expr("count_if(first_t < entry_t) AS users_before"),
            expr("count_if(last_t > entry_t) AS users_after"),
        )
        .filter("users > 0")
        .join(links, "link", "left_semi")
        .withColumn("user_share", expr("users / platoons"))
    )
