"""Impute a link's speed in windows without readings from its other windows and its neighbouring links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lag, lit

from linkpace.functions.numeric import explode_windows, time_bucket
from linkpace.models.linear import LinearModel, fit_linear
from linkpace.operators.skew import lookup_join
from linkpace.schemas import RUN_SECONDS
from linkpace.traffic.readings import (
    SPEED_SCALE,
    SPIKE_LIMIT,
    filter_valid_readings,
    speed_ratio_sql,
)
from linkpace.workspace import materialize

# Fraction of free-flow speed assumed for a link with no observations.
_PRIOR_SPEED_RATIO = 0.8

# Features exclude the cell's own speed (no target leakage), so a model fitted on observed cells applies to the rest.
FEATURES = (
    "usual",  # the link's mean speed ratio over its other windows
    "doubt",  # that mean's deviation from the prior, weighted higher when based on few windows
    "adjacent",  # deviation of the previous and next windows
    "nearby",  # deviation of the windows two steps away
    "upstream",  # same-window deviation of the upstream links
    "downstream",  # same-window deviation of the downstream links
    "merging",  # same-window deviation of the other links entering its end node
)


def build_speed_grid(
    log: DataFrame, links: DataFrame, width: int = 300, run_seconds: int = RUN_SECONDS
) -> DataFrame:
    """Return one row per link and window of the run, with its `actual_speed` (null if there are no readings)."""
    speeds = (
        filter_valid_readings(log)
        .groupBy("link", time_bucket(width))
        .agg(expr("avg(v) AS actual_speed"))
    )
    return links.select("*", explode_windows(width, run_seconds)).join(
        speeds, ["link", "window_start"], "left"
    )


def estimate_speeds(
    grid: DataFrame, known_speed: str = "actual_speed", spike_limit: float = SPIKE_LIMIT
) -> DataFrame:
    """Add `estimated_speed` to every row of a grid from `build_speed_grid`.

    The model uses only the speeds in `known_speed`, capped at `spike_limit` times the free-flow speed.
    """
    examples = materialize(
        _with_neighbour_features(
            materialize(_with_history_features(grid, known_speed, spike_limit))
        )
    )
    model = fit_linear(
        examples.filter("share IS NOT NULL"),
        FEATURES,
        "share",
        LinearModel(0.0, {"usual": 1.0}),
    )
    estimate = greatest(model.score(), lit(0.0)) * expr(SPEED_SCALE)
    return examples.select(*grid.columns, estimate.alias("estimated_speed"))


def _with_history_features(
    grid: DataFrame, known_speed: str, spike_limit: float
) -> DataFrame:
    link_window = Window.partitionBy("link")
    ordered_window = link_window.orderBy("window_start")
    lag_cols = {
        f"share_{suffix}": lag("share", offset).over(ordered_window)
        for suffix, offset in zip("abcd", (1, -1, 2, -2))
    }
    return (
        grid.withColumn("share", expr(speed_ratio_sql(f"({known_speed})", spike_limit)))
        .withColumns(
            {
                "total": F.sum("share").over(link_window),
                "known": count("share").over(link_window),
                **lag_cols,
            }
        )
        .withColumn("others", expr("known - int(share IS NOT NULL)"))
        .withColumn(
            "usual",
            expr(
                f"coalesce(try_divide(total - coalesce(share, 0), others), {_PRIOR_SPEED_RATIO})"
            ),
        )
        .selectExpr(
            *grid.columns,
            "share",
            "share - try_divide(total, known) AS deviation",
            "usual",
            f"(usual - {_PRIOR_SPEED_RATIO}) / (others + 1) AS doubt",
            "coalesce(share_a - usual, 0) + coalesce(share_b - usual, 0) AS adjacent",
            "coalesce(share_c - usual, 0) + coalesce(share_d - usual, 0) AS nearby",
        )
    )


def _with_neighbour_features(grid: DataFrame) -> DataFrame:
    """Add neighbouring-link features, pre-aggregating deviations per junction to avoid a pairwise join of its links."""
    junction_stats = (
        grid.filter("deviation IS NOT NULL")
        .selectExpr(
            "window_start",
            "stack(2, end_node, deviation, NULL, start_node, NULL, deviation) AS (node, entering, leaving)",
        )
        .groupBy("node", "window_start")
        .agg(
            expr("sum(entering) AS entering_total"),
            expr("count(entering) AS entering_roads"),
            expr("avg(leaving) AS downstream"),
        )
    )
    upstream_stats = junction_stats.selectExpr(
        "node", "window_start", "try_divide(entering_total, entering_roads) AS upstream"
    )
    merging_sql = "try_divide(entering_total - coalesce(deviation, 0), entering_roads - int(deviation IS NOT NULL))"
    for node_col, node_stats in (
        ("start_node", upstream_stats),
        ("end_node", junction_stats),
    ):
        grid = lookup_join(
            grid,
            node_stats.withColumnRenamed("node", node_col),
            [node_col, "window_start"],
            "left",
        )
    return grid.withColumn("merging", expr(merging_sql)).fillna(
        0.0, ["upstream", "downstream", "merging"]
    )
