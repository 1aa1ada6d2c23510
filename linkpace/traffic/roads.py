"""Per-road performance metrics: delay, flow, density and speed over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last

from linkpace.functions.numeric import (
    explode_windows,
    is_finite,
    is_finite_non_negative,
    time_bucket,
)
from linkpace.operators.limits import top_n_per_group
from linkpace.operators.ranking import rank_distinct_values
from linkpace.operators.skew import lookup_join
from linkpace.schemas import RUN_SECONDS, WINDOW_SECONDS
from linkpace.traffic.readings import (
    VEHICLE_SECONDS,
    join_roads,
    aggregate_road_windows,
    filter_valid_readings,
)
from linkpace.workspace import materialize


def rank_by_delay(log: DataFrame, links: DataFrame) -> DataFrame:
    """Return each road's vehicle time, vehicle distance and delay relative to free flow, ranked by delay."""
    roads = links.filter("free_flow_speed > 0")
    totals = (
        join_roads(
            log.filter(is_finite_non_negative("v")).filter("dn > 0"),
            roads,
            "free_flow_speed",
        )
        .groupBy("link")
        .agg(
            expr(f"sum({VEHICLE_SECONDS}) AS seconds"),
            expr(f"sum({VEHICLE_SECONDS} * v) AS metres"),
            expr(
                f"sum({VEHICLE_SECONDS} * greatest(free_flow_speed - v, 0)) AS lost_metres"
            ),
        )
    )
    delays = materialize(
        roads.join(totals, "link", "left").selectExpr(
            "link",
            "coalesce(seconds, 0) AS vehicle_seconds",
            "coalesce(metres, 0) AS vehicle_metres",
            "coalesce(lost_metres, 0) / free_flow_speed AS delay_seconds",
        )
    )
    ranks = rank_distinct_values(delays, "delay_seconds", descending=True)
    return lookup_join(delays, ranks, ["delay_seconds"]).selectExpr(
        *delays.columns, "rank AS delay_rank"
    )


def find_slowest_links(
    log: DataFrame,
    links: DataFrame,
    top_n: int = 10,
    window_seconds: int = 300,
    min_records: int = 5,
) -> DataFrame:
    """Return the `top_n` roads per window with the lowest ratio of mean speed to free-flow speed.

    Roads with fewer than `min_records` records in the window are excluded.
    """
    speed_ratios = (
        aggregate_road_windows(log, links.filter("free_flow_speed > 0"), window_seconds)
        .filter(col("records") >= min_records)
        .withColumn("speed_ratio", expr("mean_speed / free_flow_speed"))
    )
    slowest_links = top_n_per_group(
        speed_ratios, ["window_start"], ["speed_ratio", "link"], top_n
    )
    return slowest_links.select(
        "window_start", "position", "link", "records", "mean_speed", "speed_ratio"
    )


def compute_flow_density(
    log: DataFrame, links: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute fundamental diagram points per road and window using Edie's definitions.

    Density is vehicle time divided by the window's time-space area; flow is vehicle distance divided by that area.
    """
    agg_exprs = (
        f"sum({VEHICLE_SECONDS}) AS seconds",
        f"sum({VEHICLE_SECONDS} * v) AS metres",
    )
    return (
        aggregate_road_windows(
            log.filter("dn > 0"), links.filter("length > 0"), window_seconds, *agg_exprs
        )
        .selectExpr(
            "*",
            f"{window_seconds} * length AS area",
            "jam_density * coalesce(number_of_lanes, 1) AS full_density",
        )
        .selectExpr(
            "link",
            "window_start",
            "seconds / area AS density",
            "metres / area AS flow",
            "metres / seconds AS space_mean_speed",
            "if(full_density > 0, seconds / area / full_density, NULL) AS saturation",
        )
    )


def speed_density_fit(log: DataFrame, links: DataFrame) -> DataFrame:
    """Fit a least-squares regression of speed on density for each road, using one point per timestep.

    The regression uses vehicle counts and is rescaled to density afterwards, so the join with `links`
    needs only one row per road.
    """
    points = (
        filter_valid_readings(log)
        .filter("dn > 0")
        .groupBy("link", "t")
        .agg(expr("sum(dn) AS vehicles"), expr("avg(v) AS speed"))
    )
    fits = points.groupBy("link").agg(
        expr("count(*) AS points"),
        expr("min(vehicles) < max(vehicles) AS varied"),
        expr("regr_intercept(speed, vehicles) AS intercept"),
        expr("regr_slope(speed, vehicles) AS per_vehicle"),
        expr(
            "if(min(speed) < max(speed), regr_r2(speed, vehicles), NULL) AS r_squared"
        ),
    )
    return (
        fits.filter("varied")
        .join(links.filter("length > 0"), "link")
        .selectExpr(
            "link", "points", "intercept", "per_vehicle * length AS slope", "r_squared"
        )
    )


def fill_speed_gaps(
    records: DataFrame,
    links: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    max_fill_seconds: int = 120,
    run_seconds: int = RUN_SECONDS,
) -> DataFrame:
    """Return a speed and its `source` for every road and window of the run.

    Windows without records are forward-filled with the last observed speed for up to `max_fill_seconds`.
    After that, the road is assumed to be empty and its free-flow speed is used.
    """
    observed_speeds = (
        records.filter(is_finite("v") & expr(f"t >= 0 AND t < {run_seconds}"))
        .groupBy("link", time_bucket(window_seconds))
        .agg(expr("count(*) AS records"), expr("avg(v) AS observed"))
    )
    lookback_window = (
        Window.partitionBy("link")
        .orderBy("window_start")
        .rangeBetween(-max_fill_seconds, 0)
    )
    return (
        links.select(
            "link", "free_flow_speed", explode_windows(window_seconds, run_seconds)
        )
        .join(observed_speeds, ["link", "window_start"], "left")
        .withColumn("recent", last("observed", ignorenulls=True).over(lookback_window))
        .selectExpr(
            "link",
            "window_start",
            "coalesce(records, 0) AS records",
            "coalesce(recent, free_flow_speed) AS speed",
            """CASE WHEN observed IS NOT NULL THEN 'observed'
                    WHEN recent IS NOT NULL THEN 'carried'
                    ELSE 'free_flow' END AS source""",
        )
    )
