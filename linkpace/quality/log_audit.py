"""Data quality checks that validate a trajectory log against the road network."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from linkpace.functions.numeric import is_finite
from linkpace.operators.skew import lookup_join
from linkpace.schemas import POSITION_FIELDS, STATUS_LINKS, STEP_SECONDS
from linkpace.traffic.tracks import build_tracks


class Rule(NamedTuple):
    """A validation rule: rows matching the `tests` predicate must satisfy `holds`.

    A null result from `holds` counts as a violation. `tests` may only reference `on_road`.
    """

    name: str
    holds: str
    tests: str = "true"


RULES = (
    Rule("no_name", "name IS NOT NULL"),
    Rule("bad_time", "t >= 0 AND t < double('inf')"),
    Rule("bad_size", "dn >= 1"),
    Rule("unknown_node", "orig_known AND dest_known"),
    Rule("unknown_link", f"on_road OR link IN {STATUS_LINKS}"),
    Rule("off_link", "NOT isnan(x) AND x BETWEEN 0 AND length", tests="on_road"),
    Rule(
        "bad_speed",
        "NOT isnan(v) AND v BETWEEN 0 AND 2 * free_flow_speed",
        tests="on_road",
    ),
)


def find_invalid_rows(log: DataFrame, links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the log rows that violate any of `RULES`, with the violated rule names in `broken_rules`."""
    link_lookup = links.selectExpr(
        "link", "length", "free_flow_speed", "true AS on_road"
    )
    enriched = lookup_join(log, link_lookup, ["link"], "left")
    for node_column in ("orig", "dest"):
        node_lookup = nodes.selectExpr(
            f"node AS {node_column}", f"true AS {node_column}_known"
        )
        enriched = lookup_join(
            enriched, node_lookup, [node_column], "left", sized_like=log
        )
    violation_exprs = {
        rule.name: f"({rule.tests} AND ({rule.holds}) IS NOT TRUE)" for rule in RULES
    }
    rule_names_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in violation_exprs.items()
    )
    return enriched.filter(" OR ".join(violation_exprs.values())).selectExpr(
        *POSITION_FIELDS, f"array_compact(array({rule_names_sql})) AS broken_rules"
    )


def count_rule_violations(
    log: DataFrame, links: DataFrame, invalid_rows: DataFrame
) -> DataFrame:
    """Count the tested and failed rows for each rule, including rules with no violations."""
    link_counts = (
        log.groupBy("link")
        .count()
        .join(links.selectExpr("link", "true AS on_road"), "link", "left")
    )
    count_exprs = [
        f"nvl(sum(count) FILTER (WHERE {rule.tests}), 0) AS {rule.name}"
        for rule in RULES
    ]
    tested = link_counts.selectExpr(*count_exprs).unpivot(
        [], None, "rule", "rows_tested"
    )
    failed = (
        invalid_rows.select(explode("broken_rules").alias("rule"))
        .groupBy("rule")
        .count()
    )
    return tested.join(failed, "rule", "left").selectExpr(
        "rule", "rows_tested", "coalesce(count, 0) AS rows_failed"
    )


def find_track_discontinuities(log: DataFrame, links: DataFrame) -> DataFrame:
    """Return the readings where a track has a time gap, moves backwards or jumps between unconnected links."""
    lagged = build_tracks(
        log.filter(is_finite("x")),
        links,
        fields=["x"],
        road_fields=["start_node", "end_node"],
    ).previous(
        previous_t="t", previous_link="link", previous_x="x", previous_end="end_node"
    )
    return (
        lagged.rows.filter("previous_t IS NOT NULL")
        .selectExpr(
            "name",
            "t",
            "link",
            "previous_t",
            "previous_link",
            f"t - previous_t > {STEP_SECONDS} AS time_gap",
            "link = previous_link AND x < previous_x AS backwards",
            "link != previous_link AND start_node != previous_end AS jump",
        )
        .filter("time_gap OR backwards OR jump")
    )
