"""Traffic signal metrics: approach performance by phase, and audits of signal plans against observed traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, when

from linkpace.functions.numeric import is_finite, is_finite_positive, time_bucket
from linkpace.operators.skew import lookup_join
from linkpace.schemas import STEP_SECONDS
from linkpace.session import get_shuffle_partitions
from linkpace.traffic.readings import LOST_SECONDS, join_roads, filter_valid_readings
from linkpace.workspace import materialize

TIMING_FIELDS = ("cycle", "green_start", "green_seconds")

# Standard levels of service for a signalled junction, as maximum delay per vehicle in seconds. Higher delays are F.
SERVICE_LEVELS = {"A": 10, "B": 20, "C": 35, "D": 55, "E": 80}

# Whole seconds since an approach last turned green. Plans are anchored at t = 0 and repeat in both directions.
_SECONDS_SINCE_GREEN = "pmod(pmod(floor(t), cycle) - green_start, cycle)"


def _plan_duration_sql(plan_expr: str) -> str:
    return (
        f"aggregate({plan_expr}, 0L, (total, seconds) -> total + coalesce(seconds, 0))"
    )


def get_signalled_approaches(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the links that end at a node with a valid signal plan, adding `node` and `TIMING_FIELDS`.

    A signal group that is out of range for the plan gets no green time.
    """
    signals = nodes.filter(
        "size(signal_plan) > 0 AND forall(signal_plan, seconds -> seconds > 0)"
    )
    return lookup_join(
        links, signals.selectExpr("node AS end_node", "signal_plan"), ["end_node"]
    ).selectExpr(
        *links.columns,
        "end_node AS node",
        f"{_plan_duration_sql('signal_plan')} AS cycle",
        f"{_plan_duration_sql('slice(signal_plan, 1, greatest(signal_group, 0))')} AS green_start",
        "coalesce(get(signal_plan, signal_group), 0) AS green_seconds",
    )


def is_green() -> Column:
    """Return a boolean column that is true when the approach's signal is green at `t`."""
    return expr(f"{_SECONDS_SINCE_GREEN} < green_seconds")


def compute_phase_stats(
    log: DataFrame, links: DataFrame, nodes: DataFrame, zone_metres: float = 100
) -> DataFrame:
    """Aggregate readings within `zone_metres` of the stop line by signalled approach and phase (green or red)."""
    approaches = materialize(get_signalled_approaches(links, nodes))
    readings = join_roads(
        filter_valid_readings(log).filter(is_finite("x")),
        approaches,
        "length",
        "node",
        *TIMING_FIELDS,
    )
    zone_readings = readings.filter(f"x BETWEEN length - {zone_metres} AND length")
    light_col = when(is_green(), "green").otherwise("red").alias("light")
    return zone_readings.groupBy("link", light_col, "node").agg(
        expr("count(*) AS records"),
        expr("count_if(v = 0) AS stopped_records"),
        expr("avg(v) AS mean_speed"),
    )


def count_cycle_failures(
    log: DataFrame, links: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count cycles with traffic and failed cycles per signalled approach.

    A cycle fails when a platoon is still stopped at the end of the green phase.
    """
    approaches = materialize(
        get_signalled_approaches(links, nodes).filter("green_seconds > 0")
    )
    in_last_green_step = (
        f"green_seconds - {_SECONDS_SINCE_GREEN} BETWEEN 1 AND {STEP_SECONDS}"
    )
    return (
        join_roads(filter_valid_readings(log), approaches, "node", *TIMING_FIELDS)
        .groupBy("link", "node", expr("floor((t - green_start) / cycle)"))
        .agg(expr(f"any(v = 0 AND {in_last_green_step}) AS failed"))
        .groupBy("link", "node")
        .agg(expr("count(*) AS cycles"), expr("count_if(failed) AS failed_cycles"))
        .withColumn("failure_share", expr("failed_cycles / cycles"))
    )


def compute_service_levels(
    log: DataFrame, links: DataFrame, nodes: DataFrame, window_seconds: int = 900
) -> DataFrame:
    """Compute approach delay per vehicle for each signalled junction and window, graded by `SERVICE_LEVELS`."""
    approaches = materialize(
        get_signalled_approaches(
            links.filter(is_finite_positive("free_flow_speed")), nodes
        )
    )
    when_clauses = " ".join(
        f"WHEN delay_per_vehicle <= {max_delay} THEN '{grade}'"
        for grade, max_delay in SERVICE_LEVELS.items()
    )
    return (
        join_roads(
            filter_valid_readings(log).filter("name IS NOT NULL AND dn > 0"),
            approaches,
            "node",
            "free_flow_speed",
        )
        .groupBy("node", time_bucket(window_seconds), "name")
        .agg(expr("max(dn) AS dn"), expr(f"sum({LOST_SECONDS}) AS lost"))
        .groupBy("node", "window_start")
        .agg(
            expr("sum(dn) AS vehicles"),
            expr("round(sum(lost) / sum(dn), 9) AS delay_per_vehicle"),
        )
        .withColumn("service_level", expr(f"CASE {when_clauses} ELSE 'F' END"))
    )


def estimate_cycles(
    log: DataFrame, links: DataFrame, min_cycle: int = 20, max_cycle: int = 150
) -> DataFrame:
    """Return each node's `stopped_records` and the cycle length estimated from the periodicity of those stops.

    For each candidate length in whole seconds, the times at which an approach has a queue are converted to
    phase angles, which cluster at the true cycle length (the Rayleigh test). Approaches are red at
    different times, so they are scored separately and their scores are summed.
    """
    # Grouping by hour caps each collected set at 3,600 values, however many platoons are stopped on the link.
    hourly_stops = (
        log.filter(is_finite("t") & expr("v = 0"))
        .groupBy("link", floor(col("t") / 3600))
        .agg(expr("count(*) AS stopped"), expr("collect_set(floor(t)) AS seconds"))
        .join(links.selectExpr("link", "end_node AS node"), "link")
    )
    # Repartition explicitly so that this small input is not coalesced into a few tasks before it is exploded.
    approach_scores = (
        hourly_stops.repartition(get_shuffle_partitions(log.sparkSession), "link")
        .selectExpr("*", f"explode(sequence({min_cycle}, {max_cycle})) AS cycle")
        .selectExpr(
            "node", "link", "cycle", "stopped", "posexplode(seconds) AS (place, second)"
        )
        .withColumn("angle", expr("2 * pi() * pmod(second, cycle) / cycle"))
        .groupBy("node", "link", "cycle")
        .agg(
            expr("sum(stopped) FILTER (WHERE place = 0) AS stopped"),
            expr(
                "(pow(sum(cos(angle)), 2) + pow(sum(sin(angle)), 2)) / count(*) AS score"
            ),
        )
    )
    return (
        approach_scores.groupBy("node", "cycle")
        .agg(
            expr("sum(stopped) AS stopped_records"),
            expr("round(sum(score), 6) AS score"),
        )
        .groupBy("node", "stopped_records")
        .agg(expr("double(max_by(cycle, struct(score, cycle))) AS estimated_cycle"))
    )


def audit_cycles(
    log: DataFrame, links: DataFrame, nodes: DataFrame, min_stops: int = 100
) -> DataFrame:
    """Compare planned and estimated cycle lengths for signals with at least `min_stops` stopped records."""
    plans = nodes.filter("size(signal_plan) > 0").selectExpr(
        "node", f"{_plan_duration_sql('signal_plan')} AS planned_cycle"
    )
    approaches = lookup_join(
        links, plans.selectExpr("node AS end_node"), ["end_node"], "left_semi"
    )
    estimates = estimate_cycles(log, approaches).filter(
        col("stopped_records") >= min_stops
    )
    return estimates.join(plans, "node").select(
        "node", "stopped_records", "planned_cycle", "estimated_cycle"
    )
