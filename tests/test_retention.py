"""Test raw record expiry and retraction, including failure recovery and idempotency, and trajectory compression."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from linkpace.maintenance.compression import simplify_trajectories
from linkpace.maintenance.retention import EditableStore
from linkpace.plans import shared_sql as sql
from linkpace.plans.common import LIVE_START
from linkpace.plans.maintenance import compress_trajectories
from linkpace.sources.tables import SlicedTable
from tests.support import (
    NAN,
    assert_rows,
    connect_duckdb,
    make_links_df,
    make_log_df,
    make_messages_df,
    make_reading,
    make_road,
)


def run_with_injected_failure(monkeypatch, method_name: str, action) -> None:
    def fail(*_, **__):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SlicedTable, method_name, fail)
        action()


@pytest.mark.parametrize("failing_step", ["rewrite", "retire_unused"])
def test_interrupted_or_repeated_expiry_counts_records_exactly_once(
    spark, tmp_path, monkeypatch, failing_step
):
    store = EditableStore(spark, tmp_path)
    records = [
        make_reading(t=0, v=2),
        make_reading(t=5, v=None),
        make_reading(t=1000, v=10),
        make_reading(t=NAN, v=6),
        None,
    ]
    store.add(make_messages_df(spark, records), "first")
    run_with_injected_failure(monkeypatch, failing_step, lambda: store.expire(1000))
    totals_df = store.lifetime_summary().selectExpr(
        "kept_records + expired_records", "average_speed"
    )
    assert_rows(totals_df, [(4, 6.0), (1, None)])
    store.add(make_messages_df(spark, [make_reading(t=10, v=30)]), "late")
    for _ in range(2):
        store.expire(1000)
        assert_rows(
            store.lifetime_summary(),
            [("AB", 2, 3, 1000.0, 12.0, 2.0, 30.0), (None, 1, 0, *[None] * 4)],
        )
    all_files_df = spark.read.parquet(*map(str, tmp_path.glob("raw_data/**/*.parquet")))
    assert_rows(all_files_df.select("v"), [(10,), (6,), (None,)])
    with pytest.raises(ValueError, match="expired"):
        store.retract(None, LIVE_START)


def test_retraction_deletes_records_and_updates_stats_idempotently(
    spark, tmp_path, monkeypatch
):
    store = EditableStore(spark, tmp_path)
    time_range = [LIVE_START + timedelta(seconds=n) for n in (1, 5)]
    records = [
        make_reading(v=4),
        make_reading(v=4),
        make_reading(v=NAN),
        make_reading(link="BC"),
        None,
        make_reading(t=5, v=8),
        make_reading(t=2000),
    ]
    store.add(make_messages_df(spark, records), "all")
    store.rebuild_statistics()
    run_with_injected_failure(
        monkeypatch, "rewrite", lambda: store.retract(*time_range)
    )
    store.retract(*time_range)
    assert_rows(
        store.window_stats.latest(),
        [(0, "AB", 2, 6.0, 4.0, 8.0), (1980, "AB", 1, 10.0, 10.0, 10.0)],
    )
    assert_rows(store.stats.latest().select("t", "vcount"), [(0, 1), (5, 1), (2000, 1)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "raw_data")).select("v", "version"),
        [(4, 2), (8, 2), (10, 1)],
    )
    files_before = sorted(tmp_path.rglob("*"))
    store.retract(*time_range)
    assert sorted(tmp_path.rglob("*")) == files_before


def max_interpolation_error(points, retained_points) -> float:
    times, positions = np.transpose(points)
    return np.abs(np.interp(times, *np.transpose(retained_points)) - positions).max()


def min_required_readings(points) -> int:
    min_counts = [1]
    for j in range(1, len(points)):
        valid_starts = [
            i
            for i in range(j)
            if max_interpolation_error(points[i : j + 1], [points[i], points[j]]) <= 10
        ]
        min_counts.append(1 + min(min_counts[i] for i in valid_starts))
    return min_counts[-1]


@pytest.mark.parametrize("data_set", ["tiny_dir", "awkward_dir"])
def test_compression_minimizes_readings_within_tolerance(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    retained_by_visit = defaultdict(list)
    optimal_count = 0
    for row in sorted(compress_trajectories(spark, data_dir).collect()):
        retained_by_visit[row.name, row.visit_no, row.link].append((row.t, row.x))
    retained_count = sum(map(len, retained_by_visit.values()))
    readings_sql = "SELECT name, visit_no, link, t, x FROM numbered ORDER BY ALL"
    query = f"WITH {sql.visits_cte('isfinite(x)', 'link, x')} {readings_sql}"
    for visit_key, rows in groupby(
        connect_duckdb(data_dir).sql(query).fetchall(), lambda row: row[:3]
    ):
        points = [row[3:] for row in rows]
        retained = retained_by_visit.pop(visit_key)
        assert {points[0], points[-1]} <= set(retained) <= set(
            points
        ) and max_interpolation_error(points, retained) <= 10.000001
        optimal_count += min_required_readings(points)
    assert not retained_by_visit and retained_count == pytest.approx(
        optimal_count, rel=0.01
    )


def test_long_visit_is_compressed_in_chunks(spark, as_if_huge):
    rng = random.Random(0)
    points = [(5.0 * n, 0.1 * n + rng.uniform(-4, 4)) for n in range(1000)]
    log_df = make_log_df(spark, [make_reading(t=t, x=x) for t, x in points])
    retained = sorted(
        simplify_trajectories(log_df, make_links_df(spark, [make_road("A", "B")]))
        .select("t", "x")
        .collect()
    )
    assert len(retained) == 8 and max_interpolation_error(points, retained) <= 10
