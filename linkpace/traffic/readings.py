"""Helpers for filtering valid log readings and joining them to road attributes.

The network grows with the data, so `links` is never assumed to be small. Where possible, readings are
aggregated before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkpace.functions.numeric import is_finite, is_finite_non_negative, time_bucket
from linkpace.operators.skew import lookup_join
from linkpace.schemas import STEP_SECONDS

# A road is congested while its mean speed is below this fraction of its free-flow speed.
CONGESTED_SPEED_RATIO = 0.5

# Each reading represents all of its platoon's vehicles for one timestep.
VEHICLE_SECONDS = f"{STEP_SECONDS}L * dn"

# Delay relative to free flow, in vehicle-seconds. Requires a positive `free_flow_speed`.
LOST_SECONDS = f"{VEHICLE_SECONDS} * greatest(1 - v / free_flow_speed, 0)"

# Divisor used to normalize a road's speeds, so that all road types can share one model.
SPEED_SCALE = (
    "if(free_flow_speed > 0 AND free_flow_speed < double('inf'), free_flow_speed, 1)"
)

# By default, models clip speeds at this multiple of free-flow speed so that sensor spikes do not dominate.
SPIKE_LIMIT = 2.0


def filter_valid_readings(log: DataFrame) -> DataFrame:
    """Keep rows with a finite time and a finite, non-negative speed. Includes stopped platoons."""
    return log.filter(is_finite("t") & is_finite_non_negative("v"))


def join_roads(df: DataFrame, links: DataFrame, *road_fields: str) -> DataFrame:
    """Inner join `df` to `links` on an exact `link` match, adding `road_fields`."""
    return lookup_join(df, links.select("link", *road_fields), ["link"])


def filter_within_road_bounds(
    log: DataFrame, links: DataFrame, *road_fields: str
) -> DataFrame:
    """Keep valid readings positioned within their road's length, adding its `length` and `road_fields`."""
    readings_df = join_roads(
        filter_valid_readings(log).filter(is_finite("x")), links, "length", *road_fields
    )
    return readings_df.filter("x BETWEEN 0 AND length")


def aggregate_road_windows(
    log: DataFrame, links: DataFrame, window_seconds: int, *extra_aggregates: str
) -> DataFrame:
    """Compute `records`, `mean_speed` and `extra_aggregates` per road and window, joined to all road attributes."""
    aggregates = map(
        expr, ["count(*) AS records", "avg(v) AS mean_speed", *extra_aggregates]
    )
    return (
        filter_valid_readings(log)
        .groupBy("link", time_bucket(window_seconds))
        .agg(*aggregates)
        .join(links, "link")
    )


def congested(speed_expr: str = "mean_speed") -> str:
    """Return a SQL predicate that is true when `speed_expr` is below the congestion threshold."""
    return f"{speed_expr} < free_flow_speed * {CONGESTED_SPEED_RATIO}"


def speed_ratio_sql(speed_expr: str, spike_limit: float) -> str:
    """Return a SQL expression for `speed_expr` normalized by `SPEED_SCALE` and clipped at `spike_limit`."""
    limit_expr = f"double('{spike_limit}')"
    return f"if({speed_expr} > {limit_expr} * {SPEED_SCALE}, {limit_expr}, {speed_expr} / {SPEED_SCALE})"
