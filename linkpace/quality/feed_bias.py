"""Bias analysis for the stored statistics, which exclude stopped platoons and count observations, not vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, try_divide

from linkpace.functions.numeric import is_finite, is_finite_positive, time_bucket
from linkpace.operators.sequences import OrderedGroups
from linkpace.schemas import (
    ARRIVAL_ORDER,
    RUN_SECONDS,
    SPEED_FIELDS,
    STEP_SECONDS,
    WINDOW_KEY,
    WINDOW_SECONDS,
)
from linkpace.traffic.readings import join_roads, filter_valid_readings
from linkpace.workspace import materialize


def compute_stop_exclusion_bias(log: DataFrame) -> DataFrame:
    """Compute each link's speed overstatement and missing timesteps caused by excluding stopped platoons."""
    step_totals = (
        filter_valid_readings(log)
        .filter("link IS NOT NULL")
        .groupBy("link", "t")
        .agg(
            expr("count(*) AS readings"),
            expr("count_if(v > 0) AS moving"),
            expr("sum(v) AS speed_sum"),
        )
    )
    return step_totals.groupBy("link").agg(
        expr("sum(readings) AS records"),
        expr("sum(readings - moving) AS stopped_records"),
        expr("sum(speed_sum) / sum(readings) AS true_speed"),
        expr("try_divide(sum(speed_sum), sum(moving)) AS moving_speed"),
        # Both means have the same numerator, so their ratio reduces to a ratio of counts.
        expr("try_divide(sum(readings), sum(moving)) AS overstatement"),
        expr("count_if(moving = 0) AS hidden_steps"),
    )


def count_vehicles(records: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Count records, distinct platoons and vehicles per window and link."""
    platoons = (
        records.filter(isnotnull("link") & is_finite("t"))
        .groupBy(time_bucket(width), "link", "name")
        .agg(expr("count(*) AS readings"), expr("max(dn) AS dn"))
    )
    return platoons.groupBy(*WINDOW_KEY).agg(
        expr("sum(readings) AS records"),
        expr("count(name) AS platoons"),
        expr("coalesce(sum(dn) FILTER (WHERE name IS NOT NULL), 0) AS vehicles"),
    )


def run_comparison(recorded: DataFrame, live: DataFrame, width: int = 300) -> DataFrame:
    """Compare moving record counts and mean speeds for each link and window present in either run."""
    combined_runs = recorded.selectExpr(*SPEED_FIELDS, "false AS live").unionByName(
        live.selectExpr(*SPEED_FIELDS, "true AS live")
    )
    return (
        combined_runs.filter(
            isnotnull("link") & is_finite("t") & is_finite_positive("v")
        )
        .groupBy("link", time_bucket(width))
        .agg(
            expr("count_if(NOT live) AS recorded_count"),
            expr("count_if(live) AS live_count"),
            expr("avg(v) FILTER (WHERE NOT live) AS recorded_speed"),
            expr("avg(v) FILTER (WHERE live) AS live_speed"),
        )
        .withColumn("speed_ratio", try_divide("live_speed", "recorded_speed"))
    )


def compute_stop_adjusted_speeds(
    records: DataFrame, links: DataFrame, run_seconds: int = RUN_SECONDS
) -> DataFrame:
    """Compute mean speed per window and road, with and without stops imputed from gaps in the feed.

    Each missing timestep between a platoon's consecutive records is imputed as speed 0 on the later record's road.
    Records are deduplicated by platoon and time, keeping the latest arrival, so `ARRIVAL_ORDER` columns are required.
    """
    valid_records = records.filter(is_finite_positive("v")).filter(
        f"name IS NOT NULL AND t >= 0 AND t < {run_seconds}"
    )
    valid_records = materialize(valid_records)
    deduplicated_records = (
        OrderedGroups.of(
            join_roads(valid_records, links), ["name"], ["t"], sized_like=valid_records
        )
        .combine(f"max(struct({', '.join(ARRIVAL_ORDER)}, link, v)) AS last")
        .previous(previous_t="t")
        .rows
    )
    # Step 0 is the observed record; steps 1..n are timestep offsets from the previous record.
    explode_steps_expr = (
        f"explode(sequence(0, nvl(int((t - previous_t) / {STEP_SECONDS}), 0))) AS step"
    )
    return (
        deduplicated_records.selectExpr(
            "t", "previous_t", "last.link", "last.v", explode_steps_expr
        )
        .filter(f"step = 0 OR previous_t + {STEP_SECONDS} * step <= t - {STEP_SECONDS}")
        .withColumn("t", expr(f"if(step = 0, t, previous_t + {STEP_SECONDS} * step)"))
        .groupBy(time_bucket(WINDOW_SECONDS), "link")
        .agg(
            expr("count_if(step = 0) AS sent_records"),
            expr("count_if(step > 0) AS restored_records"),
            expr("avg(v) FILTER (WHERE step = 0) AS sent_speed"),
            expr("avg(if(step = 0, v, 0)) AS corrected_speed"),
        )
    )
