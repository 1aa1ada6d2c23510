"""Network-wide summaries: trip outcomes and traffic load over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when

from linkpace.functions.numeric import (
    is_finite,
    is_finite_non_negative,
    is_finite_positive,
    time_bucket,
)
from linkpace.operators.positions import filter_valid_platoon_records
from linkpace.operators.skew import lookup_join
from linkpace.traffic.readings import LOST_SECONDS, VEHICLE_SECONDS, congested
from linkpace.traffic.trips import OUTCOME_EXPR


def summarize_by_outcome(log: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate trip and vehicle counts, plus on-road vehicle time, distance and delay, by trip outcome."""
    roads_df = links.filter(is_finite_positive("free_flow_speed")).select(
        "link", "free_flow_speed"
    )
    is_driving = (
        isnotnull("free_flow_speed") & is_finite_non_negative("v") & F.expr("dn > 0")
    )
    metric_exprs = {
        "vehicle_seconds": VEHICLE_SECONDS,
        "vehicle_metres": f"{VEHICLE_SECONDS} * v",
        "delay_seconds": LOST_SECONDS,
    }
    trip_totals_df = (
        lookup_join(filter_valid_platoon_records(log), roads_df, ["link"], "left")
        .groupBy("name")
        .agg(
            F.expr(OUTCOME_EXPR),
            F.expr("coalesce(max(dn), 0) AS vehicles"),
            *[
                F.sum(when(is_driving, F.expr(expr)).otherwise(0)).alias(name)
                for name, expr in metric_exprs.items()
            ],
        )
    )
    return (
        trip_totals_df.groupBy("outcome")
        .agg(
            F.expr("count(*) AS trips"),
            *[F.sum(name).alias(name) for name in ("vehicles", *metric_exprs)],
        )
        .withColumn("delay_share", try_divide("delay_seconds", "vehicle_seconds"))
    )


def compute_network_load(
    log: DataFrame, links: DataFrame, window_seconds: int = 60
) -> DataFrame:
    """Compute network-wide vehicle accumulation and production per window (the macroscopic fundamental diagram).

    Readings are pre-aggregated by link, so each upstream task shuffles only one row per window.
    """
    is_waiting = F.expr("link = 'at_origin'")
    link_totals_df = (
        log.filter(
            is_finite("t")
            & F.expr("dn > 0")
            & (is_waiting | is_finite_non_negative("v"))
        )
        .groupBy(time_bucket(window_seconds), "link")
        .agg(
            F.expr(f"sum({VEHICLE_SECONDS}) AS seconds"),
            F.expr(f"sum({VEHICLE_SECONDS} * v) AS metres"),
        )
        .join(
            links.selectExpr("link", "free_flow_speed", "true AS on_road"),
            "link",
            "left",
        )
        .filter(col("on_road") | is_waiting)
    )
    return (
        link_totals_df.groupBy("window_start")
        .agg(
            F.expr(
                f"sum(if(on_road, seconds, 0)) / {window_seconds} AS driving_vehicles"
            ),
            F.expr(
                f"sum(if(on_road, 0, seconds)) / {window_seconds} AS waiting_vehicles"
            ),
            F.expr(f"sum(if(on_road, metres, 0)) / {window_seconds} AS production"),
            F.expr("count(on_road) AS used_links"),
            F.expr(f"count_if({congested('metres / seconds')}) AS congested_links"),
        )
        .withColumn("mean_speed", try_divide("production", "driving_vehicles"))
    )
