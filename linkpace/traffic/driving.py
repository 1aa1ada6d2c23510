"""Platoon driving metrics: standstills, following gaps and virtual detector counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkpace.functions.numeric import is_finite, time_bucket
from linkpace.operators.sequences import OrderedGroups
from linkpace.schemas import STEP_SECONDS
from linkpace.traffic.readings import filter_valid_readings
from linkpace.traffic.tracks import build_tracks


def find_standstills(log: DataFrame, links: DataFrame) -> DataFrame:
    """Return each run of readings where a platoon is stopped on one link, and whether it moved again."""
    runs = (
        build_tracks(filter_valid_readings(log), links, fields=["v"])
        .previous(previous_link="link", previous_v="v")
        .runs(
            "spell_no",
            "(link = previous_link AND (v = 0) = (previous_v = 0)) IS NOT TRUE",
            ["link"],
            "max(v) = 0 AS stopped",
            "min(t) AS start_t",
            "max(t) AS last_t",
            "count(*) AS readings",
        )
        .overall("last_moving_spell", "max", "if(stopped, 0, spell_no)")
    )
    return runs.rows.filter("stopped").selectExpr(
        "name",
        "start_t",
        "link",
        "readings",
        f"last_t - start_t + {STEP_SECONDS} AS stop_seconds",
        "last_moving_spell > spell_no AS resumed",
    )


def compute_following_gaps(
    log: DataFrame, links: DataFrame, ttc_threshold_seconds: float = 3
) -> DataFrame:
    """Summarize following gaps per road, counting those with a time to collision below `ttc_threshold_seconds`.

    Platoons are scanned front to back within each link and timestep, which avoids a self-join. Platoons at the
    same position share a leader: the platoon at the next position ahead whose name sorts first.
    """
    readings_df = filter_valid_readings(log).filter(is_finite("x"))
    positions_df = build_tracks(readings_df, links, fields=["x", "v"]).rows
    followers_df = (
        OrderedGroups.of(
            positions_df, ["link", "t"], ["x", "name"], sized_like=readings_df
        )
        .reversed()
        .previous(ahead_x="x", ahead_v="v")
        .running(
            "leader", "min", "if(ahead_x > x, struct(ahead_x AS x, ahead_v AS v), NULL)"
        )
        .rows.filter("leader IS NOT NULL")
        .selectExpr("link", "leader.x - x AS gap", "v - leader.v AS closing_speed")
    )
    return followers_df.groupBy("link").agg(
        expr("count(*) AS followers"),
        expr("avg(gap) AS mean_gap"),
        expr("min(gap) AS min_gap"),
        expr(f"count_if(gap < {ttc_threshold_seconds} * closing_speed) AS close_calls"),
    )


def count_midpoint_crossings(
    log: DataFrame, links: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Compute crossings, vehicle counts and speeds per window for a virtual detector at each road's midpoint."""
    crossings_df = (
        build_tracks(
            log.filter(is_finite("x") & expr("dn > 0")),
            links,
            fields=["x", "dn"],
            road_fields=["length"],
        )
        .previous(previous_t="t", previous_link="link", previous_x="x")
        .rows.filter(
            "link = previous_link AND previous_x < length / 2 AND x >= length / 2"
        )
        .withColumn("speed", expr("(x - previous_x) / (t - previous_t)"))
    )
    return crossings_df.groupBy("link", time_bucket(window_seconds)).agg(
        expr("count(*) AS crossings"),
        expr("sum(dn) AS vehicles"),
        expr("avg(speed) AS mean_speed"),
        expr("count(*) / sum(1 / speed) AS harmonic_speed"),
    )
