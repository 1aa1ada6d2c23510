"""Tests for live tables across micro-batches and restarts, with late and duplicate messages."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from linkpace.plans import live
from linkpace.plans.common import BATCH_CUTS
from linkpace.plans.shared_sql import RECORDS_CTE, bucket_sql
from linkpace.schemas import ARRIVAL_ORDER
from linkpace.session import overridden
from linkpace.sources.dataset import Dataset
from linkpace.sources.tables import VersionedTable
from linkpace.streaming import alerts, busiest, deduplication, platoons, windows
from linkpace.streaming.replay import replay_capture
from tests.support import (
    NAN,
    Feed,
    assert_rows,
    connect_duckdb,
    make_log_df,
    make_reading,
)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(Feed, spark, tmp_path)


@pytest.mark.parametrize(
    ("keep_table", "keep", "statement"),
    [
        (windows.keep_sliding_speeds, (), live.STREAM_SLIDING_LINK_SPEED_SQL),
        (deduplication.keep_distinct_summary, (), live.STREAM_DEDUPLICATED_SUMMARY_SQL),
        (
            platoons.keep_latest_positions,
            ARRIVAL_ORDER,
            live.STREAM_LATEST_POSITIONS_SQL,
        ),
        (platoons.keep_movement_sessions, (), live.STREAM_MOVEMENT_SESSIONS_SQL),
        (platoons.keep_link_handovers, (), live.STREAM_LINK_HANDOVERS_SQL),
    ],
    ids=["sliding", "distinct", "latest", "sessions", "handovers"],
)
def test_matches_sql_after_out_of_order_batches_and_retry(
    spark, awkward_dir, feed, keep_table, keep, statement
):
    feeder = feed(keep_table, keep)
    periods = replay_capture(
        Dataset(spark, awkward_dir).messages(),
        BATCH_CUTS,
        feeder.topic,
        feeder.start(0).query,
    )
    assert periods == [0, 2, 3]
    assert_rows(
        feeder.repeat_last_batch(),
        connect_duckdb(awkward_dir).sql(statement).fetchall(),
    )


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, feed, tmp_path):
    feeder = feed(windows.keep_closed_windows)
    assert feeder.send(make_reading(t=-95), make_reading(t=-31)).isEmpty()
    assert_rows(
        feeder.send(make_reading(t=5), make_reading(t=89.9995)).select("window_start"),
        [(-120,), (-60,)],
    )
    feeder.send(make_reading(t=29.9), make_reading(t=90))
    closed_df = feeder.send(make_reading(t=5), make_reading(t=NAN), make_reading(t=900))
    assert_rows(
        closed_df.select("window_start", "vcount"),
        [(-120, 1), (-60, 1), (0, 2), (60, 1), (90, 1)],
    )
    assert (
        feeder.repeat_last_batch().count()
        == feeder.send(make_reading(t=905)).count()
        == 5
    )
    assert_rows(
        VersionedTable(spark, tmp_path / "table/_open").read().select("window_start"),
        [(900,)],
    )


def test_windows_close_at_extreme_event_times(feed):
    feeder = feed(windows.keep_closed_windows)
    closed_df = feeder.send(
        make_reading(t=-3e15),
        make_reading(t=3e11),
        make_reading(t=3e15),
        make_reading(t=3e15 + 89),
    )
    assert_rows(closed_df.select("window_start"), [(-3 * 10**15,), (3 * 10**11,)])
    assert feeder.send(make_reading(t=1e300)).count() == 4


def test_closed_windows_drop_only_late_records(spark, small_dir):
    bounds = connect_duckdb(small_dir).sql(
        f"""WITH {RECORDS_CTE},
        kept AS (
            SELECT {bucket_sql(30)} AS start, link, max(t) OVER (ORDER BY arrived_at) - t >= 60 AS late,
                   max(t) OVER () AS last_t
            FROM records WHERE isfinite(t) AND isfinite(v))
        SELECT start, link, count(*) FILTER (NOT late), count(*) FROM kept WHERE start + 90 <= last_t GROUP BY ALL"""
    )
    rows = live.stream_closed_windows(spark, small_dir).collect()
    emitted = {(row.window_start, row.link): row.vcount for row in rows}
    assert len(emitted) == len(rows)
    assert all(
        min_count <= emitted.pop((start, link), 0) <= max_count
        for start, link, min_count, max_count in bounds.fetchall()
    )
    assert not emitted


def test_deduplicates_records_regardless_of_json_formatting(feed):
    feeder = feed(deduplication.keep_distinct_summary)
    feeder.send(b'{"link": "AB", "t": 0, "v": 10, "x": NaN}', None)
    summary_df = feeder.send(
        b'{"x": NaN, "v": 1e1, "t": -0.0, "link": "AB"}',
        b"",
        b'{"link": "AB", "t": 0, "v": 20}',
    )
    assert_rows(summary_df, [("AB", 15.0, 10.0, 20.0, 2), (None, None, None, None, 1)])


def test_late_message_does_not_overwrite_latest_position(feed):
    feeder = feed(platoons.keep_latest_positions, ARRIVAL_ORDER)
    feeder.send(make_reading(t=50, x=1), make_reading(t=50, x=None))
    assert_rows(
        feeder.send(make_reading(t=5, x=3)).select("t", "x", "first_t", "records"),
        [(50.0, None, 5.0, 3)],
    )


def test_late_record_merges_two_sessions(feed):
    feeder = feed(platoons.keep_movement_sessions)
    assert (
        feeder.send(
            make_reading(t=0), make_reading(t=30), make_reading(t=45.25)
        ).count()
        == 3
    )
    assert_rows(
        feeder.send(make_reading(t=15, v=40)),
        [("a", 0.0, 30.0, 3, 20.0), ("a", 45.25, 45.25, 1, 10.0)],
    )


def test_sessions_merge_across_compaction(feed, tmp_path):
    feeder = feed(partial(platoons.keep_movement_sessions, compact_every=2))
    feeder.send(make_reading(t=0), make_reading(t=30), make_reading(name="b", t=900))
    feeder.send(make_reading(t=15))
    assert (tmp_path / "table/batch_id=-1").exists()
    sessions_df = feeder.send(make_reading(t=45), make_reading(name="b", t=915))
    assert_rows(sessions_df, [("a", 0.0, 45.0, 4, 10.0), ("b", 900.0, 915.0, 2, 10.0)])


def test_handover_is_emitted_once_after_both_records_arrive(feed):
    feeder = feed(platoons.keep_link_handovers)
    assert feeder.send(make_reading(t=10, link="BC")).isEmpty()
    assert_rows(
        feeder.send(make_reading(t=5), make_reading(t=3000)), [("a", 10.0, "AB", "BC")]
    )
    assert feeder.send(make_reading(t=5), make_reading(t=10, link="BC")).count() == 1


def test_handover_batch_prunes_unrelated_time_partitions(feed, tmp_path):
    feeder = feed(platoons.keep_link_handovers)
    feeder.send(make_reading(t=295), make_reading(t=3000))
    # Corrupt this partition so the next batch fails if it reads it.
    next(tmp_path.glob("table/sightings/slice=10/*/*.parquet")).write_bytes(
        b"not Parquet"
    )
    assert_rows(feeder.send(make_reading(t=300, link="BC")), [("a", 300.0, "AB", "BC")])


def test_handovers_for_skewed_timestep_are_distributed_across_tasks(spark, as_if_huge):
    times = [0] * 3 + [5] * 200 + [10]
    observations_df = make_log_df(
        spark, [make_reading(t=t, link=str(n)) for n, t in enumerate(times)]
    ).select("name", "t", "link")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        handovers_df = platoons.find_link_handovers(
            observations_df, observations_df.limit(0)
        ).withColumn("task", spark_partition_id())
        rows = handovers_df.collect()
    assert len({row[:4] for row in rows}) == len(rows) == 800
    assert all(len({row.task for row in rows if row.t == t}) >= 4 for t in (5, 10))


def test_late_record_retracts_alert(spark, feed, tmp_path):
    feeder = feed(
        partial(
            alerts.keep_slowdown_alerts,
            log=make_log_df(spark, [make_reading(v=20), make_reading(v=0)]),
        )
    )
    slow_readings = (
        [make_reading(v=8)] * 3
        + [make_reading(t=30, v=8)] * 2
        + [make_reading(link="unknown", v=1)] * 3
    )
    assert_rows(feeder.send(*slow_readings), [(0, "AB", 3, 8.0, 20.0)])
    assert feeder.send(make_reading(v=16)).isEmpty()
    assert_rows(
        spark.read.parquet(str(tmp_path / "table")).select("batch_id", "raised"),
        [(0, True), (1, False)],
    )


def test_busiest_links_stay_within_error_bound_with_few_counters(spark, feed, tmp_path):
    rng = random.Random(3)
    num_counters = 20
    exact_counts = Counter()
    feeder = feed(
        partial(busiest.keep_busiest_links, min_share=0.05, counters=num_counters)
    )
    for busy_link in ("early", "early", "late"):
        links = (
            [busy_link] * 150
            + ["steady"] * 70
            + [f"rare{rng.randint(0, 60)}" for _ in range(300)]
        )
        exact_counts.update(links)
        feeder.send(None, *[make_reading(link=link) for link in links])
    rows = feeder.repeat_last_batch().collect()
    total = exact_counts.total()
    assert {row.link for row in rows} == {"early", "late", "steady"}
    assert all(
        0 <= exact_counts[row.link] - row.estimated_records <= total / num_counters
        for row in rows
    )
    assert {row.total_records for row in rows} == {total}
    assert VersionedTable(spark, tmp_path / "table").read().count() <= num_counters + 1
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == [
        "version=2",
        "version=3",
    ]


def test_busiest_links_stay_within_error_bound_on_captured_topic(spark, small_dir):
    statement = f"WITH {RECORDS_CTE} SELECT link, count(*) FROM records WHERE link IS NOT NULL GROUP BY link"
    exact_counts = dict(connect_duckdb(small_dir).sql(statement).fetchall())
    total = sum(exact_counts.values())
    estimates = {
        row.link: row.estimated_records
        for row in live.approx_busiest_links(spark, small_dir).collect()
    }
    assert {
        link for link, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    assert all(
        exact_counts[link] >= 0.001 * total
        and abs(exact_counts[link] - n) <= 0.0005 * total
        for link, n in estimates.items()
    )
