"""Tests that incidents injected into a synthetic stream are detected, with no false positives on normal traffic."""

from functools import partial

import pytest

from linkpace.models.incidents import IncidentDetector
from tests.support import (
    NAN,
    Feed,
    assert_rows,
    make_links_df,
    make_log_df,
    make_nodes_df,
    make_reading,
    make_road,
)

BUSY_LINKS = ("AB", "BC", "CD", "DE", "ED")
RUSH_HOUR = {"BC": range(300, 900)}
RED_LIGHT_TIMES = [t for t in range(1200) if t % 60 >= 15]


def generate_traffic(
    slow_times: dict, missing_times: dict, end: int = 1200
) -> list[dict]:
    """Generate a new platoon reading per busy link and timestep, near the stop line on every link except ED."""
    return [
        make_reading(
            name=f"{link}{t}", link=link, t=t, x=100 if link == "ED" else 950, v=speed
        )
        for link in BUSY_LINKS
        for t in range(0, end, 5)
        for speed in [3 if t in slow_times.get(link, ()) else 18]
        if t not in missing_times.get(link, ())
    ]


@pytest.fixture
def detector(spark, tmp_path):
    sparse_readings = [
        make_reading(name=f"rare{t // 120}", link="EA", t=t)
        for t in range(0, 1200, 5)
        if t % 120 < 60
    ]
    log_df = make_log_df(spark, generate_traffic(RUSH_HOUR, {}) + sparse_readings)
    links_df = make_links_df(
        spark, [make_road(*link, length=1000) for link in (*BUSY_LINKS, "EA")]
    )
    start_detector = partial(
        IncidentDetector().watch,
        log=log_df,
        links=links_df,
        nodes=make_nodes_df(spark, "ABCDE", D=[15, 45]),
    )
    return Feed(spark, tmp_path, start_detector)


def summarize_incidents(incidents_df):
    return incidents_df.selectExpr(
        "link", "start_t", "end_t", "kind", "round(expected_speed)"
    )


def test_detects_slowdowns_but_ignores_rush_hour_red_light_queues_and_brief_dips(
    detector,
):
    readings = generate_traffic(
        RUSH_HOUR
        | {
            "AB": range(600, 900),
            "CD": RED_LIGHT_TIMES,
            "ED": RED_LIGHT_TIMES,
            "DE": range(60, 120),
        },
        {},
    )
    incidents_df = detector.send(
        *readings, make_reading(t=610, v=900), make_reading(t=NAN), None
    )
    assert_rows(
        summarize_incidents(incidents_df),
        [("AB", 600, 900, "slow", 18.0), ("ED", 0, 1200, "slow", 18.0)],
    )


def test_blockage_is_detected_incrementally_and_retracted_by_late_records(detector):
    readings = generate_traffic({}, {"AB": range(300, 600), "DE": range(300, 420)})
    assert_rows(
        summarize_incidents(detector.send(*[r for r in readings if r["t"] < 510])),
        [("AB", 300, 480, "blocked", 18.0)],
    )
    detector.send(*[r for r in readings if r["t"] >= 510])
    assert_rows(
        detector.repeat_last_batch().select("link", "start_t", "end_t", "severity"),
        [("AB", 300, 600, 1.0)],
    )
    assert detector.send(
        *[make_reading(t=t, v=18) for t in range(300, 600, 5)]
    ).isEmpty()


def test_ignores_low_traffic_link_feed_outage_and_end_of_stream(detector):
    readings = generate_traffic({}, dict.fromkeys(BUSY_LINKS, range(120, 420)), end=700)
    assert detector.send(*readings, make_reading(t=1190), make_reading(t=1e9)).isEmpty()


def test_ignores_short_gap_in_light_traffic(detector):
    sparse_readings = [
        record
        for record in generate_traffic({}, {"AB": range(300, 540)})
        if record["t"] % 20 == 0
    ]
    assert detector.send(*sparse_readings).isEmpty()
