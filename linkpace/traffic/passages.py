"""Road metrics derived from platoon traversals: cumulative counts and travel time reliability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkpace.functions.numeric import time_bucket
from linkpace.operators.positions import filter_valid_platoon_records
from linkpace.operators.ranking import percentile, cumulative_value_counts
from linkpace.operators.skew import lookup_join
from linkpace.schemas import STEP_SECONDS
from linkpace.traffic.tracks import build_traversals
from linkpace.workspace import materialize


def compute_cumulative_counts(
    log: DataFrame, links: DataFrame, window_seconds: int = 60
) -> DataFrame:
    """Compute each road's cumulative entry and exit counts at the end of every window with an entry or exit.

    A platoon exits a road when it enters the next. It exits its last road one step after its last reading, but
    only if it is later logged as arrived or abandoned; an unfinished trip stays on its road.
    """
    trip_ends_df = (
        filter_valid_platoon_records(log)
        .filter("link IN ('arrived', 'abandoned')")
        .groupBy("name")
        .agg(expr("max(t) AS ended_t"))
    )
    exit_time_expr = f"coalesce(entered_t + travel_seconds, if(ended_t > last_t, last_t + {STEP_SECONDS}, NULL))"
    # Aggregation leaves one row per road and window, so high-traffic roads do not skew the partitions.
    cumulative_window = Window.partitionBy("link").orderBy("window_start")
    return (
        lookup_join(
            build_traversals(log, links),
            materialize(trip_ends_df),
            ["name"],
            "left",
            sized_like=log,
        )
        .selectExpr(
            "link",
            f"stack(2, entered_t, true, {exit_time_expr}, false) AS (t, entering)",
        )
        .filter("t IS NOT NULL")
        .groupBy("link", time_bucket(window_seconds))
        .agg(
            expr("count_if(entering) AS entries"),
            expr("count_if(NOT entering) AS exits"),
        )
        .withColumns(
            {
                f"total_{name}": F.sum(name).over(cumulative_window)
                for name in ("entries", "exits")
            }
        )
        .withColumn("platoons_on_link", expr("total_entries - total_exits"))
    )


def compute_travel_time_reliability(log: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each road's exact median and p95 travel time over traversals that continued onto another road."""
    traversals_df = (
        build_traversals(log, links)
        .filter("travel_seconds IS NOT NULL")
        .select("link", "travel_seconds")
    )
    return (
        cumulative_value_counts(materialize(traversals_df), ["link"], "travel_seconds")
        .groupBy("link")
        .agg(
            expr("sum(copies) AS passages"),
            percentile("travel_seconds", 50).alias("median_seconds"),
            percentile("travel_seconds", 95).alias("p95_seconds"),
        )
        .join(links, "link")
        .selectExpr(
            "link",
            "passages",
            "median_seconds",
            "p95_seconds",
            "p95_seconds / median_seconds - 1 AS buffer_index",
            "try_divide(p95_seconds * free_flow_speed, length) AS planning_time_index",
        )
    )
