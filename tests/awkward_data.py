"""A small synthetic test dataset with many edge cases, ties and hot keys.

Every number is a multiple of 0.25, so floating-point sums are exact and ties hold regardless of summation order.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from linkpace import schemas
from tests.support import INF, NAN, make_arrow_table, make_road

_NODES = {
    "K0": None,
    "Q0": [20, 25],
    "A": [10, 15, 20],
    "B": [30],
    "C": [],
    "D": [10, 0],
    "E": [10, None],
    "É": [7, 9],
    "IN": None,
    "OUT": None,
    "ALONE": None,
}

_ROADS = [
    make_road("K0", "Q0", length=400, signal_group=1),
    make_road("Q0", "A", length=200, signal_group=2, number_of_lanes=None),
    make_road("Q0", "B", length=200, signal_group=5),
    make_road("A", "C", length=150, jam_density=0),
    make_road("B", "C", length=150, number_of_lanes=3),
    make_road("C", "D"),
    make_road("D", "C", free_flow_speed=0),
    make_road("D", "E", length=0),
    make_road("D", "K0", length=250),
    make_road("E", "É", signal_group=-1),
    make_road("É", "E"),
    make_road("A", "A"),
    make_road("A", "C", link="AC2", length=150),
    make_road("IN", "K0"),
    make_road("C", "OUT"),
    make_road("B", "NOWHERE"),
]

_EDGE_CASE_VALUES = {
    "name": [None, "", 'say "hi"\\', "ñ\n😀", "10", "9"],
    "dn": [None, 0, -1, 8],
    "orig": [None, "ELSEWHERE", "A"],
    "dest": [None, "", "É"],
    "t": [None, NAN, INF, -INF, -5.0, -95.0, 1800.0, 1802.5, 3600.0, 4000.0],
    "link": [None, "", "k0q0", " K0Q0", "at_origin", "abandoned", "arrived", "AC"],
    "x": [None, NAN, INF, -1.0, 0.0, 1000.0],
    "s": [None, NAN],
    "v": [None, NAN, INF, -1.0, 0.0, 250.0],
}

# Intentionally malformed message bodies.
_BAD_BODIES = [
    None,
    b"",
    b"hello",
    b'{"t": 5, "li',
    b'[{"t": 5}]',
    b"\xff\xfe",
    b"{}",
    b"7",
    b'{"t": 5} tail',
]


def write_edge_case_dataset(output_dir: Path) -> None:
    """Write the six input tables to `output_dir` as Parquet files."""
    rng = random.Random(7)
    nodes = [
        (name, rng.randint(-600, 600), rng.randint(-600, 600), plan)
        for name, plan in _NODES.items()
    ]
    tables = {
        "road_nodes": (schemas.ROAD_NODE_SCHEMA, nodes),
        "road_links": (schemas.ROAD_LINK_SCHEMA, _ROADS),
        "trajectory_log": (schemas.POSITION_SCHEMA, _generate_run(rng)),
        "position_messages": (schemas.MESSAGE_SCHEMA, _generate_messages(rng)),
        "demand_slots": (schemas.DEMAND_SLOT_SCHEMA, _generate_demand(rng)),
        "lookup_requests": (schemas.LOOKUP_REQUEST_SCHEMA, _generate_requests()),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


def _generate_run(rng: random.Random) -> list[dict]:
    """Generate shuffled readings with duplicates, skewed so that platoon 'hot' has about a third of the rows."""
    rows = _generate_trip(rng, "hot", 600)
    for i in range(60):
        rows += _generate_trip(rng, f"p{i}", rng.randint(1, 40))
    rows += rng.sample(rows, 100) + [
        row | {"x": 50.0, "link": "CD"} for row in rng.sample(rows, 40)
    ]
    rows = [
        {
            field: (
                rng.choice(_EDGE_CASE_VALUES[field]) if rng.random() < 0.03 else value
            )
            for field, value in row.items()
        }
        for row in rows
    ]
    rng.shuffle(rows)
    return rows


def _generate_trip(rng: random.Random, name: str, num_steps: int) -> list[dict]:
    current_road, x, t = rng.choice(_ROADS), 0.0, 5.0 * rng.randint(0, 70)
    trip = {
        "name": name,
        "dn": 5,
        "orig": rng.choice(["IN", "IN", "K0"]),
        "dest": "OUT",
        "s": -1.0,
    }
    rows = []
    for _ in range(num_steps):
        v = rng.choice([0.0, 0.0, 2.5, 5.0, 10.0, 20.0, 22.25])
        rows.append(trip | {"t": t, "link": current_road["link"], "x": x, "v": v})
        x = x + 5 * v
        t = t + rng.choice([5.0] * 12 + [10.0, 15.0, 20.0])
        if x > current_road["length"]:
            next_roads = [
                road
                for road in _ROADS
                if road["start_node"] == current_road["end_node"]
            ]
            current_road, x = (
                rng.choice(
                    next_roads if next_roads and rng.random() < 0.8 else _ROADS[:1]
                ),
                0.0,
            )
    if rng.random() < 0.7:
        rows.append(trip | {"t": t, "link": "arrived", "x": -1.0, "v": -1.0})
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    """Generate messages out of event-time order. None arrive between 08:03 and 08:06, so one batch is empty."""
    field_overrides = [{}] * 30 + [
        {"name": 8},
        {"dn": 5.0},
        {"v": "50"},
        {"link": True},
        {"extra": {"v": 1}},
    ]
    bodies = [
        json.dumps(row | rng.choice(field_overrides)).encode()
        for row in _generate_run(rng)
    ] + _BAD_BODIES * 3
    rng.shuffle(bodies)
    arrival_minutes = sorted(rng.choice([-1, 0, 2, 6, 8, 9, 14]) for _ in bodies)
    offsets, rows = {0: 0, 1: 2**32 - 70, 5: 17}, []
    for body, minute in zip(bodies, arrival_minutes):
        partition = rng.choice([0, 1, 1, 5])
        offsets[partition] += rng.choice([1] * 20 + [2, 33, 70_000])
        arrived_at = datetime(2025, 3, 10, 8, tzinfo=UTC) + timedelta(minutes=minute)
        rows.append((offsets[partition], partition, arrived_at, body))
    return rows


def _generate_demand(rng: random.Random) -> list[tuple]:
    nodes = [*_NODES, "IN", "OUT", "NOWHERE", "ELSEWHERE", None]
    intervals = [
        (0, 30),
        (290, 310),
        (300, 600),
        (-50, 10),
        (3590, 9000),
        (3600, 3700),
        (60, 60),
        (90, 30),
        (0, INF),
    ]
    times = [*intervals, (5, None), (NAN, 10), None]
    rates = [0.25, 0.5, 1.0, 2.0, 0.0, -1.0, NAN, None]
    return [
        (rng.choice(nodes), rng.choice(nodes), rng.choice(times), rng.choice(rates))
        for _ in range(600)
    ]


def _generate_requests() -> list[tuple]:
    requests = [
        (endpoint, link, limit)
        for endpoint in (
            "/stats",
            "/stats/{link}",
            "/window-stats",
            "/summary",
            "/health",
        )
        for link in (None, "", "K0Q0", "k0q0", "unknown")
        for limit in (
            None,
            "1",
            "007",
            "500",
            "501",
            "0",
            "",
            "-3",
            "+3",
            "3\n",
            "1.5",
            "٣",
            "9" * 30,
        )
    ]
    now = datetime(2025, 3, 10, 9, tzinfo=UTC)
    return [(request_id, now, *request) for request_id, request in enumerate(requests)]
