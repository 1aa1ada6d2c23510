"""Trip-level aggregations. A trip consists of all of a platoon's rows that have a finite timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, sequence, when

from linkpace.functions.numeric import (
    bucket_start,
    is_finite,
    is_finite_non_negative,
    is_finite_positive,
)
from linkpace.operators.positions import filter_valid_platoon_records
from linkpace.operators.ranking import percentile
from linkpace.operators.sequences import OrderedGroups
from linkpace.operators.skew import lookup_join
from linkpace.schemas import RUN_SECONDS
from linkpace.workspace import materialize

# Aggregate expression that derives a trip's outcome from its rows.
OUTCOME_EXPR = """CASE WHEN any(link = 'arrived') THEN 'arrived'
                  WHEN any(link = 'abandoned') THEN 'abandoned'
                  ELSE 'unfinished' END AS outcome"""

_TRIP_AGGREGATES = (
    "min(orig) AS orig",
    "min(dest) AS dest",
    "max(dn) AS dn",
    "min(first_t) AS first_t",
)


def build_trips(log: DataFrame) -> DataFrame:
    """Return one row per trip with `orig`, `dest`, `dn`, `first_t` and `seconds` to arrival (null if not arrived)."""
    # min() on a string column requires a sort aggregate, so reduce the row count with a hash aggregate first.
    pre_aggregated = (
        filter_valid_platoon_records(log)
        .groupBy("name", "orig", "dest")
        .agg(
            expr("max(dn) AS dn"),
            expr("min(t) AS first_t"),
            expr("min(t) FILTER (WHERE link = 'arrived') AS arrived_t"),
        )
    )
    return pre_aggregated.groupBy("name").agg(
        *map(expr, _TRIP_AGGREGATES), expr("min(arrived_t) - min(first_t) AS seconds")
    )


def summarize_trips(log: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per trip with its wait time, outcome, travel time, distinct road count and mean speed."""
    valid_speed = when(is_finite_non_negative("v"), col("v"))
    trip_link_stats = (
        lookup_join(
            filter_valid_platoon_records(log),
            links.selectExpr("link", "true AS on_road"),
            ["link"],
            "left",
        )
        .groupBy("name", "orig", "dest", "link", "on_road")
        .agg(
            expr("max(dn) AS dn"),
            expr("min(t) AS first_t"),
            F.sum(valid_speed).alias("speed_sum"),
            count(valid_speed).alias("speed_count"),
        )
    )
    departure_time_sql = "min(first_t) FILTER (WHERE on_road)"
    return trip_link_stats.groupBy("name").agg(
        *map(expr, _TRIP_AGGREGATES),
        expr(f"{departure_time_sql} - min(first_t) AS wait_seconds"),
        expr(OUTCOME_EXPR),
        expr(
            f"min(first_t) FILTER (WHERE link = 'arrived') - {departure_time_sql} AS travel_seconds"
        ),
        expr("count(DISTINCT if(on_road, link, NULL)) AS link_count"),
        expr(
            "try_divide(sum(if(on_road, speed_sum, 0)), sum(if(on_road, speed_count, 0))) AS mean_speed"
        ),
    )


def compute_travel_time_matrix(log: DataFrame) -> DataFrame:
    """Compute trip counts, vehicle counts and exact travel time percentiles per origin and destination.

    Travel times include time spent waiting.
    """
    # Unfinished trips get an infinite duration so that they sort last and are left out of the percentile ranks.
    trips = materialize(
        build_trips(log)
        .dropna(subset=["orig", "dest"])
        .fillna(float("inf"), ["seconds"])
    )
    durations = (
        OrderedGroups.of(trips, ["orig", "dest"], ["seconds"])
        .combine(
            "count(*) AS trips",
            "sum(dn) AS vehicles",
            "count_if(seconds < double('inf')) AS copies",
        )
        .running("last_place", "sum", "copies")
        .overall("group_size", "sum", "copies")
        .rows.withColumn("seconds", expr("if(copies > 0, seconds, NULL)"))
    )
    return durations.groupBy("orig", "dest").agg(
        expr("sum(trips) AS trips"),
        expr("coalesce(sum(vehicles), 0) AS vehicles"),
        expr("sum(copies) AS completed_trips"),
        expr("try_divide(sum(seconds * copies), sum(copies)) AS mean_seconds"),
        percentile("seconds", 50).alias("median_seconds"),
        percentile("seconds", 95).alias("p95_seconds"),
    )


def filter_valid_slots(demand: DataFrame) -> DataFrame:
    """Return the slots with a non-null origin and destination, finite positive demand and a valid time range.

    The `times` struct is flattened into `t_start` and `t_end` columns.
    """
    slots = demand.select("orig", "dest", "times.*", "demand").dropna(
        subset=["orig", "dest"]
    )
    return slots.filter(
        is_finite("t_start", "t_end")
        & is_finite_positive("demand")
        & expr("t_start < t_end")
    )


def compare_demand_to_departures(
    demand: DataFrame,
    log: DataFrame,
    period_seconds: int = 300,
    run_seconds: int = RUN_SECONDS,
) -> DataFrame:
    """Compare planned vehicles with departed trips and vehicles per origin, destination and period."""
    period_starts = sequence(
        bucket_start("t_start", period_seconds), floor("t_end"), lit(period_seconds)
    )
    planned = (
        filter_valid_slots(demand)
        .withColumns(
            {
                "t_start": expr("greatest(t_start, 0)"),
                "t_end": expr(f"least(t_end, {run_seconds})"),
            }
        )
        .filter("t_start < t_end")
        .withColumn("period_start", explode(period_starts))
        .withColumn(
            "overlap",
            expr(
                f"least(t_end, period_start + {period_seconds}) - greatest(t_start, period_start)"
            ),
        )
        .filter("overlap > 0")
        .selectExpr(
            "orig",
            "dest",
            "period_start",
            "demand * overlap AS planned",
            "0 AS trips",
            "0 AS dn",
        )
    )
    departed = (
        build_trips(log)
        .filter(
            f"orig IS NOT NULL AND dest IS NOT NULL AND first_t >= 0 AND first_t < {run_seconds}"
        )
        .withColumn("period_start", bucket_start("first_t", period_seconds))
        .selectExpr(
            "orig",
            "dest",
            "period_start",
            "0D AS planned",
            "1 AS trips",
            "coalesce(dn, 0) AS dn",
        )
    )
    return (
        planned.unionByName(departed)
        .groupBy("orig", "dest", "period_start")
        .agg(
            expr("sum(planned) AS planned_vehicles"),
            expr("sum(trips) AS departed_trips"),
            expr("sum(dn) AS departed_vehicles"),
        )
    )
