"""Congestion episodes and queue statistics per road."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from linkpace.schemas import WINDOW_SECONDS
from linkpace.traffic.readings import (
    congested,
    filter_within_road_bounds,
    aggregate_road_windows,
)


def with_episode_start(windows_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Add `start_t`, the start of each episode: a link's run of windows starting at most `max_gap_seconds` apart.

    The input has one row per link and window, so high-traffic links do not skew the partitions.
    """
    window_spec = Window.partitionBy("link").orderBy("window_start")
    continues_episode = (
        col("window_start") - lag("window_start").over(window_spec) <= max_gap_seconds
    )
    marked_df = windows_df.withColumn(
        "start_t", when(continues_episode, None).otherwise(col("window_start"))
    )
    return marked_df.withColumn("start_t", F.max("start_t").over(window_spec))


def find_congestion_episodes(
    log: DataFrame, links: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Merge each road's consecutive congested windows into episodes, with mean speed and lowest window speed."""
    congested_df = aggregate_road_windows(
        log, links, window_seconds, "sum(v) AS speed_sum"
    ).filter(congested())
    return (
        with_episode_start(congested_df, window_seconds)
        .withColumnRenamed("mean_speed", "window_speed")
        .groupBy("link", "start_t")
        .agg(
            expr(f"max(window_start) + {window_seconds} AS end_t"),
            expr("sum(records) AS records"),
            expr("sum(speed_sum) / sum(records) AS mean_speed"),
            expr("min(window_speed) AS worst_speed"),
        )
    )


def summarize_queues(log: DataFrame, links: DataFrame) -> DataFrame:
    """Summarize queues of stopped platoons per road: timesteps with a queue, queue length and peak time."""
    queues_df = (
        filter_within_road_bounds(log.filter("v = 0 AND name IS NOT NULL"), links)
        .groupBy("link", "t")
        .agg(expr("max(length - x) AS reach"), expr("count(DISTINCT name) AS platoons"))
    )
    return queues_df.groupBy("link").agg(
        expr("count(*) AS queued_steps"),
        expr("avg(reach) AS mean_reach"),
        expr("max(reach) AS max_reach"),
        expr("min_by(t, struct(-reach, t)) AS peak_t"),
        expr("max(platoons) AS max_platoons"),
    )
