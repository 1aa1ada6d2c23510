"""Tests for the consumer's per-batch output, starting offsets, failure handling and recovery."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from linkpace.maintenance.backfill import rebuild_step_stats
from linkpace.serving.lookups import query_stats
from linkpace.sources.dataset import Dataset
from linkpace.sources.store import RAW_DATA, STATS, WINDOW_STATS, Store
from linkpace.sources.topics import EARLIEST, LATEST, CaptureTopic, FinishedCapture
from linkpace.streaming import recovery
from linkpace.streaming.consumer import Consumer
from linkpace.streaming.control import Schedule
from tests.support import (
    assert_rows,
    make_log_df,
    make_messages_df,
    get_physical_plan,
    make_reading,
)


@pytest.fixture
def consumer(spark, tmp_path):
    topic = CaptureTopic(spark, tmp_path / "topic")
    store = Store(spark, tmp_path / "store")
    return Consumer(
        topic, store, Schedule(str(tmp_path / "checkpoint")), start=EARLIEST
    )


def send(consumer: Consumer, *times_and_speeds: tuple) -> None:
    consumer.topic.publish(
        make_messages_df(
            consumer.store.spark, [make_reading(t=t, v=v) for t, v in times_and_speeds]
        )
    )


def test_each_batch_appends_only_updated_groups_and_includes_late_records(consumer):
    for batch in ([(5, 50), (5, 30)], [(25, 20), (3000, 40)], [(5, 10)]):
        send(consumer, *batch)
        consumer.run()
    steps_df, windows_df = (
        consumer.store.read_table(name, history=True) for name in (STATS, WINDOW_STATS)
    )
    assert_rows(
        steps_df.select("batch_id", "t", "vcount", "vspeed"),
        [
            (0, 5.0, 2, 40.0),
            (1, 25.0, 1, 20.0),
            (1, 3000.0, 1, 40.0),
            (2, 5.0, 3, 30.0),
        ],
    )
    assert_rows(
        windows_df.select("batch_id", "window_start", "vcount", "min_speed"),
        [(0, 0, 2, 30.0), (1, 0, 3, 20.0), (1, 3000, 1, 40.0), (2, 0, 4, 10.0)],
    )
    assert consumer.store.read_table(RAW_DATA).count() == 5


def test_latest_skips_existing_messages_but_restart_resumes_from_checkpoint(consumer):
    consumer = replace(consumer, start=LATEST)
    send(consumer, (5, 1))
    consumer.start_ingest().final()
    for speed in (2, 3):
        send(consumer, (5, speed))
        stored_df = consumer.start_ingest().final()
    assert_rows(stored_df.select("v"), [(2.0,), (3.0,)])


def test_crash_between_write_and_commit_creates_no_duplicates(consumer, tmp_path):
    send(consumer, (5, 10))
    consumer.run()
    send(consumer, (10, 20))
    recovery.crash_after_write(consumer)
    assert (tmp_path / "store/window_stats/batch_id=1").exists()
    assert not (tmp_path / "checkpoint/window_stats/commits/1").exists()
    send(consumer, (15, 30))
    consumer.run()
    assert_rows(
        consumer.store.window_stats.history().select("batch_id", "vcount"),
        [(0, 1), (1, 2), (2, 3)],
    )
    assert_rows(
        recovery.reconcile_windows(consumer.store),
        [(0, "AB", 3, 20.0, 10.0, 30.0, 3, 3)],
    )


def test_raw_batch_retry_is_idempotent(consumer, tmp_path):
    send(consumer, (5, 10))
    consumer.start_ingest().final()
    for commit_file in (tmp_path / "checkpoint/raw_data/commits").iterdir():
        commit_file.unlink()
    assert consumer.start_ingest().final().count() == 1


def test_sink_failure_stops_all_queries(spark, consumer, monkeypatch):
    def fail_append(rows, batch_id):
        raise OSError("made-up disk failure")

    monkeypatch.setattr(consumer.store.stats, "append", fail_append)
    send(consumer, (5, 10))
    with pytest.raises(StreamingQueryException, match="made-up disk failure"):
        replace(consumer, schedule=replace(consumer.schedule, every_seconds=0.2)).run()
    assert not spark.streams.active


def test_consumer_processes_new_messages_until_stopped(spark, consumer, capsys):
    schedule = replace(consumer.schedule, every_seconds=0.2)
    window_table = consumer.store.window_stats
    consumer = replace(consumer, schedule=schedule, window_seconds=60, console=True)
    stop_event = threading.Event()
    stdout = ""
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(consumer.run, stop_event)
        consumer.topic.publish(
            make_messages_df(
                spark,
                [make_reading(t=95, link="a link name too long for a default cell")],
            )
        )
        while time.monotonic() < deadline and not (
            "vcount" in stdout and window_table.last_batch_id() == 0
        ):
            time.sleep(0.2)
            stdout += capsys.readouterr().out
        stop_event.set()
        future.result()
    assert "a link name too long for a default cell" in stdout
    assert_rows(consumer.store.read_table(WINDOW_STATS).select("window_start"), [(60,)])
    assert not spark.streams.active


def test_rejects_new_checkpoint_for_non_empty_store(consumer, tmp_path):
    send(consumer, (5, 10))
    consumer.start_ingest().final()
    with pytest.raises(ValueError, match="no progress"):
        replace(consumer, schedule=Schedule(str(tmp_path / "other"))).run()


@pytest.mark.parametrize("consumed_before", [False, True])
def test_rejects_backfilled_store(spark, consumer, consumed_before):
    send(consumer, (0, 10))
    if consumed_before:
        consumer.run()
    rebuild_step_stats(make_log_df(spark, [make_reading()] * 100), consumer.store)
    consumer.store.stats.compact()
    send(consumer, (0, 10))
    with pytest.raises(ValueError, match="backfilled"):
        consumer.run()
    assert consumer.store.read_table(STATS).first().vcount == 100
    assert consumer.store.read_table(RAW_DATA).count() == consumed_before


def test_compaction_bounds_partitions_scanned_by_lookup(consumer, tmp_path):
    for speed in range(1, 8):
        send(consumer, (5 * (speed % 2), speed))
        replace(consumer, compact_every=2).run()
    result_df = query_stats(consumer.store, limit=1)
    assert_rows(result_df, [(0.0, "AB", 3, 4.0, 2.0, 6.0, 1)])
    assert {file.split("/")[-2] for file in result_df.inputFiles()} == {
        "batch_id=-3",
        "batch_id=6",
    }
    assert "hashpartitioning" not in get_physical_plan(result_df)
    assert len(list(tmp_path.glob("store/stats/batch_id=*"))) == 5
    assert sorted(
        row.batch_id for row in consumer.store.read_table(STATS, history=True).collect()
    ) == list(range(7))


def test_positive_and_negative_zero_group_into_one_timestep(consumer):
    send(consumer, (0.0, 10), (-0.0, 30))
    consumer.run()
    assert_rows(consumer.store.read_table(STATS), [(0.0, "AB", 2, 20.0, 10.0, 30.0)])


def test_finished_capture_rejects_latest_starting_offset(spark, tiny_dir, consumer):
    capture = FinishedCapture(Dataset(spark, tiny_dir).message_stream())
    with pytest.raises(ValueError, match="earliest"):
        replace(consumer, topic=capture, start=LATEST).run()
