"""Alerts on streaming window aggregates. A late record can retract an alert that an earlier batch raised."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from linkpace.functions.numeric import is_finite, is_finite_positive, time_bucket
from linkpace.operators.time_spans import build_time_range_filter
from linkpace.schemas import WINDOW_KEY, WINDOW_SECONDS
from linkpace.sources.tables import Changelog
from linkpace.streaming.control import LiveTable, Schedule, start_updating
from linkpace.workspace import checkpoint, materialize

_SLOWDOWN_SCHEMA = "window_start bigint, link string, vcount bigint, vspeed double, usual_speed double, raised boolean"


def get_alert_updates(
    evaluated_df: DataFrame, alerts: Changelog, time_filter: Column
) -> DataFrame:
    """Return the evaluated windows that are `raised`, or that are active in `alerts` but no longer raised.

    `time_filter` is a predicate on `window_start` that all the windows satisfy. Only matching stored alerts are read.
    """
    active_alerts = alerts.latest(lambda df: df.filter(time_filter)).filter("raised")
    joined_df = evaluated_df.join(
        active_alerts.select(*WINDOW_KEY, expr("raised AS was_raised")),
        list(WINDOW_KEY),
        "left",
    )
    return joined_df.filter("raised OR was_raised").select(*alerts.schema.names)


def compute_baseline_speeds(log: DataFrame) -> DataFrame:
    """Return the mean speed of moving vehicles on each link over a recorded run."""
    return (
        log.filter(is_finite_positive("v") & isnotnull("link"))
        .groupBy("link")
        .agg(expr("avg(v) AS usual_speed"))
    )


def keep_slowdown_alerts(
    records: DataFrame,
    log: DataFrame,
    path: str,
    schedule: Schedule,
    share: float = 0.5,
    min_records: int = 3,
) -> LiveTable:
    """Alert on windows in which a link's mean speed is below `share` times its baseline speed in `log`."""
    baseline_df = materialize(compute_baseline_speeds(log))
    windows_df = (
        records.filter(is_finite("t") & is_finite_positive("v") & isnotnull("link"))
        .groupBy(time_bucket(WINDOW_SECONDS), "link")
        .agg(expr("count(*) AS vcount"), expr("avg(v) AS vspeed"))
    )
    is_slow = (col("vcount") >= min_records) & (
        col("vspeed") < col("usual_speed") * share
    )
    alerts = Changelog(
        records.sparkSession,
        path,
        _SLOWDOWN_SCHEMA,
        WINDOW_KEY,
        sort_by=["window_start"],
    )

    def evaluate_alerts(batch_df: DataFrame) -> DataFrame:
        evaluated_df = checkpoint(
            batch_df.join(baseline_df, "link", "left").withColumn(
                "raised", is_slow.eqNullSafe(True)
            )
        )
        time_filter = build_time_range_filter(
            evaluated_df.filter("window_start IS NOT NULL"),
            "window_start",
            "window_start",
            margin=0,
        )
        return get_alert_updates(
            evaluated_df, alerts, time_filter | isnull("window_start")
        )

    return start_updating(windows_df, alerts, schedule, evaluate_alerts).viewed_as(
        lambda df: df.filter("raised").drop("raised")
    )
