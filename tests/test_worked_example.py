"""Check job outputs against hand-calculated rows for a small synthetic run.

Link AK0 leads to a signal at K0, which is green for the first 20 seconds of each 30-second cycle. Platoon p waits
there and then crosses the bridge K0Q0. Platoon q queues behind it and is on the bridge when the run ends. Platoon r
departs later and turns off to Z. One log row is deliberately invalid in several fields.
"""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from linkpace import schemas
from linkpace.plans.catalog import all_jobs
from linkpace.plans.common import LIVE_START
from tests.support import (
    make_arrow_table,
    assert_rows,
    make_reading,
    make_road,
    run_jobs_concurrently,
)

NODES = [
    ("A", 0, 0, None),
    ("K0", 500, 0, [20, 10]),
    ("Q0", 500, -500, None),
    ("Z", 1000, 0, None),
]
ROADS = [
    make_road("A", "K0", length=200, free_flow_speed=20, number_of_lanes=None),
    make_road(
        "K0", "Q0", length=400, free_flow_speed=40, jam_density=0.25, number_of_lanes=2
    ),
    make_road("K0", "Z", free_flow_speed=10),
    make_road("Z", "A", free_flow_speed=10),
]

# Maps (name, platoon size, destination) to a list of (time, link, position, speed) readings.
TRAJECTORIES = {
    ("p", 5, "Q0"): [
        (0, "at_origin", -1, -1),
        (5, "AK0", 50, 20),
        (10, "AK0", 150, 20),
        (15, "AK0", 190, 0),
        (20, "AK0", 190, 0),
        (25, "AK0", 190, 0),
        (30, "K0Q0", 100, 40),
        (35, "K0Q0", 300, 40),
        (40, "arrived", -1, -1),
    ],
    ("q", 2, "Q0"): [
        (10, "AK0", 80, 10),
        (15, "AK0", 170, 10),
        (20, "AK0", 180, 0),
        (65, "K0Q0", 50, 10),
    ],
    ("r", 1, "Z"): [(40, "AK0", 120, 8), (45, "K0Z", 10, 10), (50, "arrived", -1, -1)],
    (None, 0, "?"): [(-1, "ak0", 0, 5)],
}

FIRST, SECOND, LATE = (
    json.dumps(dict(zip(("name", "dn", "t", "link", "v"), fields))).encode()
    for fields in (
        ("a", 5, 100, "AK0", 10),
        ("b", 2, 95, "AK0", 16),
        ("a", 5, 80, "ZA", 4),
    )
)
# Each message is (offset, partition, seconds since LIVE_START, payload). The first payload is sent twice.
MESSAGES = [
    (3, 0, 0, FIRST),
    (4, 0, 1, SECOND),
    (8, 0, 2, LATE),
    (0, 1, 3, FIRST),
    (2, 1, 70, None),
]
DEMAND = [
    ("A", "Q0", (290, 320), 0.5),
    ("A", "Q0", (0, 30), 0.1),
    ("Z", "A", (0, 30), 0),
]
REQUESTS = [
    ("/stats", None, None),
    ("/stats", None, "02"),
    ("/stats/{link}", "AK0", None),
    ("/stats/{link}", "ak0", None),
    ("/window-stats", "ak0", None),
    ("/window-stats", None, "501"),
    ("/summary", "AK0", "x"),
    ("/health", None, None),
]

FILLED = {("AK0", 90): (3, 12, "observed"), ("ZA", 60): (1, 4, "observed")}
FILLED |= {
    ("AK0", window_start): (0, 12, "carried") for window_start in (120, 150, 180, 210)
}
FILLED |= {
    ("ZA", window_start): (0, 4, "carried") for window_start in (90, 120, 150, 180)
}

EXPECTED = {
    "link_delay_ranking": [
        ("AK0", 160, 1240, 98.0, 1),
        ("K0Q0", 60, 2100, 7.5, 2),
        ("K0Z", 5, 50, 0, 3),
        ("ZA", 0, 0, 0, 3),
    ],
    "slowest_links_per_window": [(0, 1, "AK0", 9, 68 / 9, 68 / 180)],
    "link_flow_density": [
        ("AK0", 0, 155 / 6000, 0.2, 1200 / 155, 155 / 1200),
        ("AK0", 30, 5 / 6000, 40 / 6000, 8, 5 / 1200),
        ("K0Q0", 30, 50 / 12000, 2000 / 12000, 40, 50 / 6000),
        ("K0Q0", 60, 10 / 12000, 100 / 12000, 10, 10 / 6000),
        ("K0Z", 30, 5 / 3000, 50 / 3000, 10, 5 / 600),
    ],
    "network_fundamental_diagram": [
        (0, 215 / 60, 25 / 60, 3290 / 60, 3, 1, 3290 / 215),
        (60, 10 / 60, 0, 100 / 60, 1, 1, 10),
    ],
    "fit_speed_density": [
        ("AK0", 6, 8 + 64 / 41, -2400 / 41, 64 / 9020),
        ("K0Q0", 3, -10, 4000, 1),
    ],
    "gap_filled_link_speeds": [
        (
            link,
            window_start,
            *FILLED.get((link, window_start), (0, free_flow_speed, "free_flow")),
        )
        for link, free_flow_speed in (
            ("AK0", 20),
            ("K0Q0", 40),
            ("K0Z", 10),
            ("ZA", 10),
        )
        for window_start in range(0, 3600, 30)
    ],
    "congestion_episodes": [
        ("AK0", 0, 60, 9, 68 / 9, 7.5),
        ("K0Q0", 60, 90, 1, 10, 10),
    ],
    "queue_lengths": [("AK0", 3, 40 / 3, 20, 20, 2)],
    "time_space_speed_grid": [
        ("AK0", 0, 0, 2, 15, 0),
        ("AK0", 0, 100, 7, 0, 4 / 7),
        ("K0Q0", 0, 100, 1, 40, 0),
        ("K0Q0", 0, 300, 1, 40, 0),
        ("K0Q0", 60, 0, 1, 10, 0),
        ("K0Z", 0, 0, 1, 10, 0),
    ],
    "map_speed_grid": [
        (0, 0, 0, 2, 1, 15),
        (0, 1, 0, 7, 1, 38 / 7),
        (0, 2, 0, 1, 1, 10),
        (0, 2, -1, 2, 1, 25),
        (0, 2, -2, 1, 1, 40),
    ],
    "signal_phase_stats": [
        ("AK0", "green", "K0", 4, 1, 9.5),
        ("AK0", "red", "K0", 3, 3, 0),
    ],
    "signal_split_failures": [("AK0", "K0", 2, 1, 0.5)],
    "junction_service_levels": [("K0", 0, 8, 12.25, "B")],
    "trip_summaries": [
        ("p", "A", "Q0", 5, 0, 5, "arrived", 35, 2, 120 / 7),
        ("q", "A", "Q0", 2, 10, 0, "unfinished", None, 2, 7.5),
        ("r", "A", "Z", 1, 40, 0, "arrived", 10, 2, 9),
    ],
    "run_outcome_report": [
        ("arrived", 2, 6, 185, 3090, 78, 78 / 185),
        ("unfinished", 1, 2, 40, 300, 27.5, 27.5 / 40),
    ],
    "od_travel_time_matrix": [
        ("A", "Q0", 2, 7, 1, 40, 40, 40),
        ("A", "Z", 1, 1, 1, 10, 10, 10),
    ],
    "demand_vs_departures": [
        ("A", "Q0", 0, 8, 2, 7),
        ("A", "Q0", 300, 10, 0, 0),
        ("A", "Z", 0, 0, 1, 1),
    ],
    "link_traversals": [
        ("p", 1, "AK0", 5, 25, 5, "K0Q0", 25),
        ("p", 2, "K0Q0", 30, 35, 2, None, None),
        ("q", 1, "AK0", 10, 20, 3, "K0Q0", 55),
        ("q", 2, "K0Q0", 65, 65, 1, None, None),
        ("r", 1, "AK0", 40, 40, 1, "K0Z", 5),
        ("r", 2, "K0Z", 45, 45, 1, None, None),
    ],
    "cumulative_link_counts": [
        ("AK0", 0, 3, 2, 3, 2, 1),
        ("AK0", 60, 0, 1, 3, 3, 0),
        ("K0Q0", 0, 1, 1, 1, 1, 0),
        ("K0Q0", 60, 1, 0, 2, 1, 1),
        ("K0Z", 0, 1, 1, 1, 1, 0),
    ],
    "travel_time_reliability": [("AK0", 3, 25, 55, 1.2, 5.5)],
    "route_shares": [("AK0>K0Q0", "A", "Q0", 1, 1, 30), ("AK0>K0Z", "A", "Z", 1, 1, 5)],
    "turning_movements": [
        (0, "AK0", "K0Q0", "K0", 2, 2 / 3),
        (0, "AK0", "K0Z", "K0", 1, 1 / 3),
    ],
    "selected_link_flows": [("AK0", 3, 2, 2, 0, 2 / 3)],
    "stop_episodes": [("p", 15, "AK0", 3, 15, True), ("q", 20, "AK0", 1, 5, True)],
    "leader_gaps": [("AK0", 3, 100 / 3, 10, 1)],
    "virtual_detector_counts": [
        ("AK0", 0, 2, 7, 19, 360 / 19),
        ("K0Q0", 0, 1, 5, 40, 40),
    ],
    "validate_log_against_network": [
        *[
            (rule, 17, 1)
            for rule in (
                "no_name",
                "bad_time",
                "bad_size",
                "unknown_node",
                "unknown_link",
            )
        ],
        *[(rule, 13, 0) for rule in ("off_link", "bad_speed")],
    ],
    "trajectory_breaks": [("q", 65, "K0Q0", 20, "AK0", True, False, False)],
    "stopped_vehicle_bias": [
        ("AK0", 9, 4, 68 / 9, 13.6, 1.8, 2),
        ("K0Q0", 3, 0, 30, 30, 1, 0),
        ("K0Z", 1, 0, 10, 10, 1, 0),
        ("ak0", 1, 0, 5, 5, 1, 0),
    ],
    "restore_stopped_traffic": [
        (60, "AK0", 0, 1, None, 0),
        (90, "AK0", 2, 2, 13, 6.5),
        (60, "ZA", 1, 0, 4, 4),
    ],
    "topic_partition_audit": [
        (0, 3, len(FIRST + SECOND + LATE), 3, 8, 3, 1, 0),
        (1, 2, len(FIRST), 0, 2, 1, 1, 1),
    ],
    "topic_throughput": [
        (1741593600, 4, len(2 * FIRST + SECOND + LATE), 2, 0.75),
        (1741593660, 1, 0, 1, 1),
    ],
    "message_lateness_profile": [
        (0, 0, 3, 2, 2 / 3),
        (0, 10, 3, 1, 1 / 3),
        *[(0, threshold, 3, 0, 0) for threshold in (30, 60, 300, 900)],
        *[(1, threshold, 1, 0, 0) for threshold in (0, 10, 30, 60, 300, 900)],
    ],
    "compare_runs": [
        ("AK0", 0, 5, 3, 13.6, 12, 12 / 13.6),
        ("K0Q0", 0, 3, 0, 30, None, None),
        ("K0Z", 0, 1, 0, 10, None, None),
        ("ak0", -300, 1, 0, 5, None, None),
        ("ZA", 0, 0, 1, None, 4, None),
    ],
    "vehicles_per_link_window": [(90, "AK0", 3, 2, 7), (60, "ZA", 1, 1, 5)],
    "answer_lookup_requests": [
        (0, 200, 4, 5),
        (1, 200, 2, 2),
        (2, 200, 2, 3),
        (3, 404, None, None),
        (4, 200, 0, 0),
        (5, 422, None, None),
        (6, 200, 3, 5),
    ],
    "lookup_request_outcomes": [
        ("/stats", 200, 2, 0, 6, 4),
        ("/stats/{link}", 200, 1, 0, 2, 2),
        ("/stats/{link}", 404, 1, 0, 0, 0),
        ("/window-stats", 200, 1, 1, 0, 0),
        ("/window-stats", 422, 1, 0, 0, 0),
        ("/summary", 200, 1, 0, 3, 3),
    ],
    "link_response_envelopes": [
        ("AK0", 2, [(95, "AK0", 1, 16, 16, 16), (100, "AK0", 2, 10, 10, 10)]),
        ("ZA", 1, [(80, "ZA", 1, 4, 4, 4)]),
    ],
    "serve_link_summary": [
        ("AK0", 12, 10, 16, 3, 1),
        ("ZA", 4, 4, 4, 1, 2),
        (None, None, None, None, 1, 3),
    ],
    "link_closure_detours": [("A", "Q0", 18, 600, None, None, "cut_off")],
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    log_rows = [
        make_reading(name=name, dn=dn, dest=dest, t=t, link=link, x=x, v=v)
        for (name, dn, dest), trajectory in TRAJECTORIES.items()
        for t, link, x, v in trajectory
    ]
    message_rows = [
        (*offset_and_partition, LIVE_START + timedelta(seconds=seconds), payload)
        for *offset_and_partition, seconds, payload in MESSAGES
    ]
    tables = {
        "trajectory_log": (schemas.POSITION_SCHEMA, log_rows),
        "position_messages": (schemas.MESSAGE_SCHEMA, message_rows),
        "road_nodes": (schemas.ROAD_NODE_SCHEMA, NODES),
        "road_links": (schemas.ROAD_LINK_SCHEMA, ROADS),
        "demand_slots": (schemas.DEMAND_SLOT_SCHEMA, DEMAND),
        "lookup_requests": (
            schemas.LOOKUP_REQUEST_SCHEMA,
            [
                (request_id, LIVE_START, *request)
                for request_id, request in enumerate(REQUESTS)
            ],
        ),
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return run_jobs_concurrently(spark, map(all_jobs().get, EXPECTED), str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(runs, name):
    assert_rows(runs[name].result(), EXPECTED[name])
