"""Speed grids for plotting: per-road time-space diagrams and network heatmaps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkpace.functions.numeric import bucket_start, is_finite, time_bucket
from linkpace.operators.ranking import median, cumulative_value_counts
from linkpace.operators.skew import lookup_join
from linkpace.traffic.readings import filter_within_road_bounds
from linkpace.workspace import materialize


def build_time_space_grid(
    log: DataFrame, links: DataFrame, window_seconds: int = 60, cell_metres: int = 100
) -> DataFrame:
    """Build each road's time-space diagram, with the exact median speed and share of stopped readings per cell."""
    cell_keys = ["link", "window_start", "x_start"]
    readings_df = filter_within_road_bounds(log, links).select(
        "link",
        time_bucket(window_seconds),
        bucket_start("x", cell_metres).alias("x_start"),
        "v",
    )
    return (
        cumulative_value_counts(readings_df, cell_keys, "v")
        .groupBy(*cell_keys)
        .agg(
            expr("sum(copies) AS records"),
            median("v").alias("median_speed"),
            expr("sum(if(v = 0, copies, 0)) / sum(copies) AS stopped_share"),
        )
    )


def get_road_geometry(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the start and end coordinates of links with a positive length and finite node coordinates."""
    geometry_df = links.filter("length > 0")
    for endpoint in ("start", "end"):
        coords_df = nodes.filter(is_finite("x", "y")).selectExpr(
            f"node AS {endpoint}_node", f"x AS {endpoint}_x", f"y AS {endpoint}_y"
        )
        geometry_df = lookup_join(geometry_df, coords_df, [f"{endpoint}_node"])
    return geometry_df.select("link", "length", "start_x", "start_y", "end_x", "end_y")


def build_speed_heatmap(
    log: DataFrame,
    links: DataFrame,
    nodes: DataFrame,
    window_seconds: int = 300,
    cell_metres: int = 250,
) -> DataFrame:
    """Build a speed heatmap, linearly interpolating each reading's position between its road's two nodes."""
    geometry_df = materialize(get_road_geometry(links, nodes))
    cell_cols = [
        expr(
            f"floor((start_{axis} + (end_{axis} - start_{axis}) * x / length) / {cell_metres}) AS cell_{axis}"
        )
        for axis in "xy"
    ]
    return (
        filter_within_road_bounds(
            log, geometry_df, "start_x", "start_y", "end_x", "end_y"
        )
        .groupBy(time_bucket(window_seconds), *cell_cols)
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT link) AS link_count"),
            expr("avg(v) AS mean_speed"),
        )
    )
