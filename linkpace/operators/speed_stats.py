"""Speed statistics per link: by timestep, by window and overall.

The aggregations do not filter rows: null and NaN keys form their own groups. They support batch and streaming
input and use partial aggregation, so each task shuffles only one row per group, even for a busy link.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    lit,
)

from linkpace.functions.measures import (
    merge_partial_aggregates,
    finalize_speed_aggregates,
    speed_aggregates,
    partial_speed_aggregates,
)
from linkpace.functions.numeric import time_bucket
from linkpace.operators.ranking import with_row_number
from linkpace.schemas import STEP_KEY, WINDOW_SECONDS

ROLLUP_WIDTHS = (30, 300, 3600)


def step_stats(records: DataFrame) -> DataFrame:
    """Compute the record count and mean, min and max speed per timestep and link."""
    return records.groupBy(*STEP_KEY).agg(*speed_aggregates())


def window_stats(records: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Compute speed statistics per link and tumbling window of `width` seconds of run time."""
    return records.groupBy(time_bucket(width), "link").agg(*speed_aggregates())


def window_totals(records: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Compute `window_stats` as mergeable partial aggregates."""
    return records.groupBy(time_bucket(width), "link").agg(*partial_speed_aggregates())


def compute_window_rollups(
    records: DataFrame, widths: Sequence[int] = ROLLUP_WIDTHS
) -> DataFrame:
    """Compute window statistics at several widths, with `scope` 'link' and 'network'.

    Records are aggregated once, at the greatest common divisor of `widths`, and the partial aggregates are rolled up.
    """
    partials = window_totals(records, gcd(*widths)).filter("window_start IS NOT NULL")
    return (
        partials.withColumn("width", explode(lit(sorted(set(widths)))))
        .withColumn("scope", explode(lit(["link", "network"])))
        .groupBy(
            "width",
            "scope",
            expr("window_start - pmod(window_start, width) AS window_start"),
            expr("CASE WHEN scope = 'link' THEN link END AS link"),
        )
        .agg(*merge_partial_aggregates())
        .select("width", "scope", "window_start", "link", *finalize_speed_aggregates())
    )


def to_summary_columns(link_stats: DataFrame) -> DataFrame:
    """Select and rename per-link speed statistics to match the summary schema."""
    return link_stats.selectExpr(
        "link",
        "vspeed AS average_speed",
        "min_speed",
        "max_speed",
        "vcount AS vehicle_records",
    )


def summarize_links(records: DataFrame) -> DataFrame:
    """Compute overall speed statistics per link. The mean is over records, not over timestep means."""
    return to_summary_columns(records.groupBy("link").agg(*speed_aggregates()))


def rank_by_speed(summary: DataFrame) -> DataFrame:
    """Sort and number a summary by descending mean speed, with NaN and then null last. Break ties by link."""
    order = [
        desc_nulls_last(expr("nanvl(average_speed, NULL)")),
        asc(isnull("average_speed")),
        asc_nulls_last("link"),
    ]
    return with_row_number(summary, order).orderBy("position")
