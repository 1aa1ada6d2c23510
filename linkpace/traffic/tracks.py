"""Platoon trajectories: time-ordered readings and the link visits derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkpace.operators.positions import filter_valid_platoon_records
from linkpace.operators.sequences import OrderedGroups
from linkpace.traffic.readings import join_roads


def build_tracks(
    log: DataFrame,
    links: DataFrame,
    fields: Sequence[str] = (),
    road_fields: Sequence[str] = (),
) -> OrderedGroups:
    """Return one road reading per `name` and `t`, in time order, with its `link`, `fields` and `road_fields`.

    Deduplication keeps the first reading when ordered by link and then by `fields`, so the result does not
    depend on duplicate rows or input order.
    """
    valid_records = filter_valid_platoon_records(log)
    readings = join_roads(valid_records, links, *road_fields)
    return OrderedGroups.of(
        readings, ["name"], ["t"], sized_like=valid_records
    ).keep_least("link", *fields, *road_fields)


def build_visits(log: DataFrame, links: DataFrame) -> OrderedGroups:
    """Group each platoon's consecutive readings on the same link into visits, numbered by `visit_no`.

    A time gap between readings does not end a visit.
    """
    return (
        build_tracks(log, links)
        .previous(previous_link="link")
        .runs(
            "visit_no",
            "link IS DISTINCT FROM previous_link",
            ["link"],
            "min(t) AS entered_t",
            "max(t) AS last_t",
            "count(*) AS readings",
        )
    )


def build_traversals(log: DataFrame, links: DataFrame) -> DataFrame:
    """Return each visit with its next link and the travel time from entering this link to entering the next."""
    visits_with_next = (
        build_visits(log, links)
        .reversed()
        .previous(next_link="link", left_t="entered_t")
    )
    return visits_with_next.rows.selectExpr(
        "name",
        "int(visit_no) AS visit_no",
        "link",
        "entered_t",
        "last_t",
        "readings",
        "next_link",
        "left_t - entered_t AS travel_seconds",
    )


def find_link_transitions(log: DataFrame, links: DataFrame) -> DataFrame:
    """Return each link change in a track: `from_link`, `to_link` and the `t` of the first reading on the new link."""
    readings = build_tracks(log, links).previous(from_link="link").rows
    return readings.filter("from_link != link").selectExpr(
        "name", "t", "from_link", "link AS to_link"
    )
