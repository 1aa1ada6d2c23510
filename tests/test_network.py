"""Compare graph jobs with single-machine reference implementations."""

import heapq
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from linkpace import schemas
from linkpace.network import components, jams, routing
from linkpace.network.propagation import advance, materialize_layered_edges
from linkpace.network.shortest_paths import (
    shortest_distances_with_link_usage,
    shortest_paths,
)
from linkpace.plans import network
from linkpace.plans import shared_sql as sql
from linkpace.plans.catalog import all_jobs
from linkpace.workspace import checkpoint
from tests.support import (
    assert_rows,
    connect_duckdb,
    frame,
    make_links_df,
    make_log_df,
    make_nodes_df,
    get_physical_plan,
    make_reading,
    make_road,
    run_jobs_concurrently,
)

ROADS_SQL = "SELECT link, start_node, end_node, length FROM road_links WHERE length > 0"
PLANNED_DEMAND_SQL = """
SELECT orig, dest, sum(demand * (times.t_end - times.t_start)) FROM demand_slots
WHERE orig != dest AND demand > 0 AND isfinite(demand + times.t_start + times.t_end) AND times.t_start < times.t_end
GROUP BY ALL"""


def find_shortest_paths(roads, source) -> dict[str, tuple[float, list[str]]]:
    """Run Dijkstra's algorithm on (link, start, end, cost) edges, breaking ties lexicographically by link list."""
    settled, queue = {}, [(0.0, [], source)]
    while queue:
        cost, path, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = cost, path
            for link, start, end, edge_cost in roads:
                if start == node:
                    heapq.heappush(queue, (cost + edge_cost, [*path, link], end))
    return defaultdict(lambda: (None, None), settled)


def find_areas_by_reachability(nodes, edges) -> list[tuple]:
    edges = [(start, end) for start, end in edges if start in nodes and end in nodes]
    reachable = {
        node: set(find_shortest_paths([("", *edge, 1) for edge in edges], node))
        for node in nodes
    }
    rows = []
    for node in nodes:
        component = {other for other in reachable[node] if node in reachable[other]}
        crossings = {(start in component, end in component) for start, end in edges}
        rows.append(
            (
                node,
                min(component),
                len(component),
                (False, True) in crossings,
                (True, False) in crossings,
            )
        )
    return rows


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    return run_jobs_concurrently(
        spark,
        [job for job in all_jobs().values() if job.__module__ == network.__name__],
        data_dir,
    )


@pytest.fixture
def fetch(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda query: connection.sql(query).fetchall()


def test_fastest_times(runs, fetch):
    speeds_sql = "(SELECT link, avg(v) AS observed FROM trajectory_log WHERE isfinite(v) AND v > 0 GROUP BY link)"
    observed_paths, free_flow_paths = (
        find_shortest_paths(
            fetch(
                f"""SELECT link, start_node, end_node, length / {speed_expr}
                    FROM road_links LEFT JOIN {speeds_sql} USING (link) WHERE length > 0 AND {speed_expr} > 0"""
            ),
            "K0",
        )
        for speed_expr in ("coalesce(observed, free_flow_speed)", "free_flow_speed")
    )
    expected = [
        (node, observed_paths[node][0], free_flow_paths[node][0])
        for (node,) in fetch("SELECT node FROM road_nodes")
    ]
    assert_rows(runs["fastest_times_from_node"].result(), expected)


def test_trip_detours(runs, fetch):
    roads, expected = fetch(ROADS_SQL), []
    trips = fetch(f"""WITH {sql.visits_cte("length > 0")}
            SELECT name, arg_min(start_node, visit_no), arg_max(end_node, visit_no), sum(length)
            FROM visits GROUP BY name""")
    paths = {
        source: find_shortest_paths(roads, source)
        for source in {trip[1] for trip in trips}
    }
    for name, source, target, driven in trips:
        shortest = paths[source][target][0]
        expected.append(
            (
                name,
                source,
                target,
                driven,
                shortest,
                driven / shortest if shortest else None,
            )
        )
    assert_rows(runs["trip_detours"].result(), expected)


def test_demand_assignment(runs, fetch):
    roads = fetch(ROADS_SQL)
    vehicles_by_link = defaultdict(float)
    pair_counts = Counter()
    for source, target, demand in fetch(PLANNED_DEMAND_SQL):
        for link in find_shortest_paths(roads, source)[target][1] or []:
            vehicles_by_link[link] += demand
            pair_counts[link] += 1
    observed = fetch("""SELECT link, coalesce(sum(dn), 0) FROM road_links LEFT JOIN (
               SELECT link, max(dn) AS dn FROM trajectory_log WHERE name IS NOT NULL GROUP BY link, name
           ) USING (link) GROUP BY link""")
    expected = [
        (link, vehicles_by_link[link], pair_counts[link], observed_count)
        for link, observed_count in observed
    ]
    assert_rows(runs["assign_demand_to_routes"].result(), expected)


def test_link_importance(runs, fetch):
    links = [link for (link,) in fetch("SELECT link FROM road_links")]
    transitions = Counter(
        fetch(
            f"WITH {sql.track_cte()} SELECT previous.link, link FROM track WHERE link != previous.link"
        )
    )
    out_degree, in_degree = (
        Counter(transition[i] for transition in transitions.elements()) for i in (0, 1)
    )
    scores = dict.fromkeys(links, 1 / len(links))
    for _ in range(20):
        dangling_mass = sum(
            score for link, score in scores.items() if not out_degree[link]
        )
        next_scores = dict.fromkeys(links, (0.15 + 0.85 * dangling_mass) / len(links))
        for (start, end), count in transitions.items():
            next_scores[end] += 0.85 * scores[start] * count / out_degree[start]
        scores = next_scores
    expected = [
        (link, scores[link], in_degree[link], out_degree[link]) for link in links
    ]
    assert_rows(runs["link_importance_rank"].result(), expected)


def test_strong_components(runs, fetch):
    nodes = {node for (node,) in fetch("SELECT node FROM road_nodes")}
    expected = find_areas_by_reachability(
        nodes, fetch("SELECT start_node, end_node FROM road_links")
    )
    assert_rows(runs["network_strong_components"].result(), expected)


def test_congestion_clusters(runs, fetch):
    congested = fetch(f"""WITH {sql.READINGS_CTE}
            SELECT {sql.bucket_sql(300)} AS start, link, start_node, end_node, length FROM readings
            GROUP BY ALL HAVING avg(v) < any_value(free_flow_speed) / 2""")
    expected = []
    for window, link, node, _, _ in congested:
        roads = [row[1:] for row in congested if row[0] == window]
        reachable = set(
            find_shortest_paths(
                roads
                + [(name, end, start, metres) for name, start, end, metres in roads],
                node,
            )
        )
        cluster = [row for row in roads if row[1] in reachable]
        expected.append(
            (
                window,
                link,
                min(cluster)[0],
                len(cluster),
                sum(row[3] for row in cluster),
            )
        )
    assert_rows(runs["congestion_clusters"].result(), expected)


def test_jam_tails_are_congested_and_upstream_of_bottleneck(runs, fetch):
    congested = fetch(f"""WITH {sql.READINGS_CTE}
            SELECT link, {sql.bucket_sql(60)} FROM readings WHERE x BETWEEN 0 AND length
            GROUP BY ALL HAVING avg(v) < any_value(free_flow_speed) / 2""")
    roads = {
        row[0]: row
        for row in fetch("SELECT link, start_node, end_node, length FROM road_links")
    }
    paths = {
        end: find_shortest_paths(roads.values(), end) for _, _, end, _ in roads.values()
    }
    fronts = runs["trace_jam_fronts"].result().collect()
    assert fronts and {(row.tail_link, row.window_start) for row in fronts} <= set(
        congested
    )
    for row in fronts:
        _, _, tail_end, tail_length = roads[row.tail_link]
        downstream_metres, _ = paths[tail_end][roads[row.bottleneck_link][2]]
        assert (
            row.extent_metres >= tail_length - row.tail_x + downstream_metres
            and row.window_start >= row.jam_start_t
        )


def test_shortest_paths_break_ties_lexicographically(spark, as_if_huge):
    rng = random.Random(5)
    names = dict(
        zip(
            [(x, y) for x in range(4) for y in range(4)],
            rng.sample("ABCDEFGHIJKLMNOP", 16),
        )
    )
    edges = [
        (names[a], names[b])
        for a in names
        for b in names
        if abs(a[0] - b[0]) + abs(a[1] - b[1]) == 1
    ]
    edges = rng.sample(edges, 38)
    pairs = [
        (source, target)
        for source in names.values()
        for target in [*names.values(), "unknown"]
    ]
    result_df = shortest_paths(
        frame(spark, "source string, target string", pairs),
        make_links_df(spark, [make_road(*edge) for edge in edges]),
        hub_count=3,
    )
    roads = [(start + end, start, end, 100.0) for start, end in edges]
    assert_rows(
        result_df,
        [
            (source, target, *find_shortest_paths(roads, source)[target])
            for source, target in pairs
        ],
    )


def test_long_chain_forms_one_connected_component(spark):
    edges = [(n // 300, n, n + 1) for n in range(599) if n != 299] + [(2, 900, 900)]
    rows = (
        components.connected_components(
            frame(spark, "chain int, tail int, head int", edges)
        )
        .distinct()
        .collect()
    )
    assert len(rows) == len({row.component for row in rows}) == 3


def test_chained_cycles_form_separate_strong_components(spark):
    edges = [
        edge
        for n in range(5)
        for edge in ((f"a{n}", f"b{n}"), (f"b{n}", f"a{n}"), (f"b{n}", f"a{n + 1}"))
    ]
    nodes = {node for edge in edges for node in edge}
    result_df = components.summarize_strong_components(
        make_nodes_df(spark, nodes),
        make_links_df(spark, [make_road(*edge) for edge in edges]),
    )
    assert_rows(result_df, find_areas_by_reachability(nodes, edges))


def test_jam_fronts_report_bottleneck_and_propagation_speed(spark):
    """Trace a queue growing upstream from D at 2 m/s along A-B-C-D, ignoring a one-minute red light on XY."""
    link_offsets = {"CD": 0, "BC": 360, "AB": 720}
    readings = [
        make_reading(link="XY", t=t, x=90, v=0 if t < 60 else 20)
        for t in range(0, 300, 5)
    ]
    for t in range(5, 480, 5):
        for link, offset in link_offsets.items():
            queue_length = min(2 * t - offset, 360)
            readings += [
                make_reading(link=link, t=t, x=360 - distance, v=1)
                for distance in range(queue_length, 0, -10)
            ]
    readings += [
        make_reading(link="CD", t=t, x=x, v=v)
        for t, x, v in ((None, 0, 0), (5, -50, 0), (5, 0, -1))
    ]
    links_df = make_links_df(
        spark,
        [make_road(*link, length=360) for link in link_offsets] + [make_road("X", "Y")],
    )
    fronts = sorted(
        jams.jam_fronts(make_log_df(spark, readings), links_df).collect(),
        key=lambda row: row.window_start,
    )
    assert {(row.bottleneck_link, row.jam_start_t) for row in fronts} == {("CD", 0)}
    assert [row.tail_link for row in fronts] == ["CD"] * 3 + ["BC"] * 3 + ["AB"] * 2
    assert [row.extent_metres for row in fronts] == [
        2 * (start + 55) for start in range(0, 480, 60)
    ]
    assert [row.spread_speed for row in fronts] == [None] + [2.0] * 7


def test_gridlocked_cycle_has_one_bottleneck(spark):
    onset_times = {"CA": 0, "BC": 10, "AB": 20}
    readings = [
        make_reading(link=link, t=t, x=0, v=0)
        for link, onset in onset_times.items()
        for t in range(onset, 240, 5)
    ]
    fronts_df = jams.jam_fronts(
        make_log_df(spark, readings),
        make_links_df(spark, [make_road(*link) for link in onset_times]),
    )
    assert_rows(
        fronts_df.select("bottleneck_link", "links", "extent_metres").distinct(),
        [("CA", 3, 300.0)],
    )


def test_closure_detours(runs, fetch):
    roads, expected = fetch(ROADS_SQL), []
    get_paths = cache(
        lambda source, closed_link: find_shortest_paths(
            [road for road in roads if road[0] != closed_link], source
        )
    )
    for source, target, vehicles in fetch(PLANNED_DEMAND_SQL):
        before, after = (
            get_paths(source, closed_link)[target][0] for closed_link in (None, "K0Q0")
        )
        detour_cost = (
            None
            if after is None
            else vehicles * (after - before) * (after - before >= 1e-6)
        )
        outcome = (
            "no_path"
            if before is None
            else (
                "cut_off"
                if after is None
                else "detour" if detour_cost else "unaffected"
            )
        )
        expected.append((source, target, vehicles, before, after, detour_cost, outcome))
    assert_rows(runs["link_closure_detours"].result(), expected)


def make_grid_roads(grid_size: int) -> list[dict]:
    """Build a square grid of two-way roads with equal lengths, so that many shortest paths tie."""
    pairs = [
        (f"{x},{y}", f"{x + 1},{y}")
        for x in range(grid_size - 1)
        for y in range(grid_size)
    ]
    pairs += [
        (f"{x},{y}", f"{x},{y + 1}")
        for x in range(grid_size)
        for y in range(grid_size - 1)
    ]
    return [make_road(*edge) for pair in pairs for edge in (pair, pair[::-1])]


def test_shortest_paths_for_long_trips_on_grid_without_hubs(spark):
    roads = [
        *make_grid_roads(12),
        make_road("far", "away"),
        make_road("lone", "island"),
    ]
    rng = random.Random(1)
    nodes = sorted({link["start_node"] for link in roads})
    pairs = {(rng.choice(nodes[::9]), rng.choice(nodes)) for _ in range(80)} | {
        ("0,0", "11,11"),
        ("far", "island"),
    }
    edges = [
        (link["link"], link["start_node"], link["end_node"], 100) for link in roads
    ]
    result_df = shortest_paths(
        frame(spark, "source string, target string", pairs), make_links_df(spark, roads)
    )
    assert_rows(
        result_df,
        [
            (source, target, *find_shortest_paths(edges, source)[target])
            for source, target in pairs
        ],
    )


def test_label_count_for_local_trips_scales_linearly_with_network_size(
    spark, monkeypatch
):
    label_counts = Counter()

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        label_counts[grid_size] += checkpointed_df.count()
        return checkpointed_df

    monkeypatch.setattr("linkpace.network.shortest_paths.checkpoint", checkpoint_spy)
    for grid_size in (20, 40):
        trips = [
            (f"{x},{y}", target)
            for x in range(grid_size - 1)
            for y in range(grid_size)
            for target in (f"{x + 1},{y}", "nowhere")
        ]
        result_df = shortest_paths(
            frame(spark, "source string, target string", trips),
            make_links_df(spark, make_grid_roads(grid_size)),
        )
        assert_rows(
            result_df.groupBy("metres").count(),
            [(100.0, len(trips) // 2), (None, len(trips) // 2)],
        )
    assert label_counts[40] < 5 * label_counts[20]


def count_shuffle_free_hops(labels_df) -> int:
    plan = get_physical_plan(labels_df)
    hops = plan.count("Arguments: inline(")
    assert hops
    return hops - len(
        re.findall(r"hashpartitioning\(.* node#\w+, \d+\), ENSURE_REQUIREMENTS", plan)
    )


@pytest.fixture
def unshuffled_hops(monkeypatch) -> list[int]:
    """Record, for each search checkpoint, the number of hops that did not shuffle their candidate labels."""
    counts = []

    def checkpoint_spy(labels_df):
        counts.append(count_shuffle_free_hops(labels_df))
        return checkpoint(labels_df)

    for module in ("propagation", "shortest_paths"):
        monkeypatch.setattr(f"linkpace.network.{module}.checkpoint", checkpoint_spy)
    return counts


def test_advance_shuffles_every_hop_regardless_of_input_partitioning(spark):
    edges = materialize_layered_edges(
        frame(
            spark, "layer int, tail long, head long", [(0, n, n + 1) for n in range(9)]
        )
    )
    sources_df = spark.range(2, numPartitions=1)
    labels_df = sources_df.selectExpr(
        "id AS source", "0 AS layer", "id AS node", "0 AS label", "true AS fresh"
    )
    for input_df in (labels_df, labels_df.repartition("source")):
        result_df = advance(input_df, edges, "label + 1", "true", hops=3)
        assert count_shuffle_free_hops(result_df) == 0
        assert_rows(
            result_df.select("source", "node", "label"),
            [(s, s + n, n) for s in range(2) for n in range(4)],
        )


def test_demand_assignment_shuffles_every_hop(spark, unshuffled_hops):
    links_df = make_links_df(
        spark,
        [
            make_road("A", "B"),
            make_road("B", "C"),
            make_road("C", "D"),
            make_road("A", "D", length=500),
        ],
    )
    demand_df = frame(
        spark, schemas.DEMAND_SLOT_SCHEMA, [("A", "D", {"t_start": 0, "t_end": 10}, 2)]
    )
    loads_df = routing.assign_demand(
        demand_df, links_df, make_log_df(spark, [make_reading()])
    )
    assert_rows(
        loads_df,
        [("AB", 20.0, 1, 5), ("BC", 20.0, 1, 0), ("CD", 20.0, 1, 0), ("AD", 0.0, 0, 0)],
    )
    assert set(unshuffled_hops) == {0}


def test_closure_detours_shuffle_every_hop_in_both_searches(spark, unshuffled_hops):
    links_df = make_links_df(
        spark,
        [
            make_road("A", "B"),
            make_road("B", "C"),
            make_road("C", "D"),
            make_road("A", "D", length=500),
        ],
    )
    demand_df = frame(
        spark,
        schemas.DEMAND_SLOT_SCHEMA,
        [("A", dest, {"t_start": 0, "t_end": 10}, 2) for dest in "BCD"],
    )
    expected = [
        ("A", "B", 20.0, 100.0, 100.0, 0.0, "unaffected"),
        ("A", "C", 20.0, 200.0, None, None, "cut_off"),
        ("A", "D", 20.0, 300.0, 500.0, 4000.0, "detour"),
    ]
    assert_rows(routing.compute_closure_detours(demand_df, links_df, "BC"), expected)
    assert set(unshuffled_hops) == {0}


def test_closure_label_size_does_not_grow_with_path_length(spark, monkeypatch):
    max_label_sizes = Counter()

    def checkpoint_spy(labels_df):
        checkpointed_df = checkpoint(labels_df)
        (label_size,) = checkpointed_df.selectExpr(
            "nvl(max(length(string(label))), 0)"
        ).first()
        max_label_sizes[hops] = max(max_label_sizes[hops], label_size)
        return checkpointed_df

    for module in ("propagation", "shortest_paths"):
        monkeypatch.setattr(f"linkpace.network.{module}.checkpoint", checkpoint_spy)
    for hops in (3, 9):
        links_df = make_links_df(
            spark, [make_road(str(n), str(n + 1)) for n in range(hops)]
        )
        demand_df = frame(
            spark,
            schemas.DEMAND_SLOT_SCHEMA,
            [("0", str(hops), {"t_start": 0, "t_end": 10}, 2)],
        )
        expected = [("0", str(hops), 20.0, 100.0 * hops, None, None, "cut_off")]
        assert_rows(
            routing.compute_closure_detours(demand_df, links_df, "01"), expected
        )
    assert 0 < max_label_sizes[9] <= max_label_sizes[3]


@pytest.mark.parametrize(
    "link", ["1,11,2", "3,03,1"], ids=["between_hubs", "side_road"]
)
def test_link_is_marked_used_only_when_on_every_shortest_path(spark, as_if_huge, link):
    roads = [
        (row["link"], row["start_node"], row["end_node"], 100)
        for row in make_grid_roads(4)
    ]
    remaining_roads, nodes, expected = (
        [row for row in roads if row[0] != link],
        {row[1] for row in roads},
        [],
    )
    for source in nodes:
        before, after = find_shortest_paths(roads, source), find_shortest_paths(
            remaining_roads, source
        )
        expected += [
            (source, target, before[target][0], before[target][0] < after[target][0])
            for target in nodes
        ]
        expected.append((source, "unknown", None, None))
    pairs_df = frame(
        spark, "source string, target string", [row[:2] for row in expected]
    )
    assert {row[3] for row in expected} == {True, False, None}
    assert_rows(
        shortest_distances_with_link_usage(
            pairs_df, make_links_df(spark, make_grid_roads(4)), link
        ),
        expected,
    )
