"""Test the replay producer's ordering, pacing, stop and resume behaviour, and handling of unwritable topics."""

import json
import threading

import pytest

from linkpace.functions.codec import decode_positions
from linkpace.operators import ranking
from linkpace.plans import producing
from linkpace.sources.folders import Folder
from linkpace.sources.topics import (
    EARLIEST,
    FolderTopic,
    KafkaTopic,
    TopicUnavailableError,
    open_topic,
)
from linkpace.streaming.control import Schedule
from linkpace.streaming.replay import ReplayProgress, replay_log
from linkpace.streaming.windows import keep_closed_windows
from tests.support import (
    INF,
    NAN,
    assert_rows,
    connect_duckdb,
    make_log_df,
    make_reading,
)


class PauseRecorder(threading.Event):
    """Fake stop event that records pauses without waiting and signals a stop on pause `stop_at` (1-based)."""

    def __init__(self, stop_at: int | None = None):
        super().__init__()
        self.seconds, self.stop_at = [], stop_at

    def wait(self, timeout=None):
        self.seconds.append(timeout)
        return len(self.seconds) == self.stop_at


@pytest.fixture
def log(spark):
    moving_readings = [make_reading(t=t) for t in (20, 0, 15, 5, 0, NAN, None)]
    return make_log_df(spark, [*moving_readings, make_reading(t=10, v=0)])


def read_times_by_segment(topic_dir) -> list[list[float]]:
    return [
        [
            json.loads(line)["t"]
            for file in sorted(segment.glob("part-*"))
            for line in file.read_text().splitlines()
        ]
        for segment in sorted(topic_dir.iterdir())
    ]


def test_replay_publishes_in_order_and_pauses_for_empty_timesteps(spark, log, tmp_path):
    recorder = PauseRecorder()
    assert replay_log(
        log, FolderTopic(spark, tmp_path), pause_seconds=2, stop=recorder
    ).completed
    assert read_times_by_segment(tmp_path) == [[0, 0], [5], [15], [20]]
    assert recorder.seconds == [0, 2, 2, 2, 2]


def test_batched_timesteps_are_sorted_and_reported_individually(spark, log, tmp_path):
    replay = replay_log(
        log, FolderTopic(spark, tmp_path), pause_seconds=0, steps_per_release=4
    )
    assert read_times_by_segment(tmp_path) == [[0, 0, 5, 15], [20]]
    assert_rows(
        replay.report(),
        [(0.0, 1, 2), (5.0, 2, 1), (10.0, 3, 0), (15.0, 4, 1), (20.0, 5, 1)],
    )


def test_stopped_replay_leaves_complete_timesteps_and_no_staging_files(
    spark, log, tmp_path
):
    assert not replay_log(
        log, FolderTopic(spark, tmp_path), stop=PauseRecorder(stop_at=3)
    ).completed
    assert read_times_by_segment(tmp_path) == [[0, 0], [5]]


def test_resumed_replay_sends_no_duplicates_and_reports_every_timestep(
    spark, log, tmp_path, caplog
):
    log = log.union(make_log_df(spark, [make_reading(t=INF)]))
    topic = FolderTopic(spark, tmp_path / "topic")
    with caplog.at_level("INFO", "linkpace"):
        for stop_at_t in (15, None, None):
            progress = ReplayProgress(Folder(spark, tmp_path / "progress"))
            replay_log(
                log,
                topic,
                0,
                steps_per_release=2,
                progress=progress,
                stop_at_t=stop_at_t,
            )
    assert read_times_by_segment(tmp_path / "topic") == [[0, 0, 5], [15, 20], [INF]]
    steps = [
        (0.0, 1, 2),
        (5.0, 1, 1),
        (10.0, 1, 0),
        (15.0, 2, 1),
        (20.0, 2, 1),
        (INF, 2, 1),
    ]
    log_lines = [
        f"Simulation time {t}: {count} moving vehicles" for t, _, count in steps
    ]
    assert [
        record.message
        for record in caplog.records
        if record.name.startswith("linkpace")
    ] == log_lines
    assert_rows(
        progress.lines(),
        [
            (t, n + 1, session, log_lines[n], count)
            for n, (t, session, count) in enumerate(steps)
        ],
    )


def test_stop_and_resume_job_matches_uninterrupted_replay(spark, awkward_dir):
    baseline_rows = (
        connect_duckdb(awkward_dir).sql(producing.REPLAY_LOG_TO_TOPIC_SQL).fetchall()
    )
    expected = [
        (t, step_no, 1 if t < 1800 else 2, count, count)
        for t, step_no, count in baseline_rows
    ]
    assert_rows(
        producing.resume_replay_after_stop(spark, awkward_dir).drop("line"), expected
    )


def test_reading_backlog_in_small_micro_batches_drops_no_records(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(ranking, "_MIN_ROWS_PER_RANGE", 1)
    topic = FolderTopic(spark, tmp_path / "topic", {"maxBytesPerTrigger": "4000"})
    schedule = Schedule(f"{tmp_path}/c")
    replay_log(
        make_log_df(spark, [make_reading(t=t) for t in range(0, 1200, 5)]),
        topic,
        0,
        steps_per_release=13,
    )
    records_df = decode_positions(topic.read_stream(schedule.checkpoint, EARLIEST))
    stream = keep_closed_windows(records_df, str(tmp_path / "closed"), schedule)
    assert_rows(
        stream.final().select("window_start", "vcount"),
        [(start, 6) for start in range(0, 1110, 30)],
    )
    assert stream.query.lastProgress["batchId"] >= 4


def test_unwritable_topic_raises_without_writing(spark, log, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(TopicUnavailableError, match="file/topic"):
        replay_log(log, FolderTopic(spark, tmp_path / "file" / "topic"))
    assert [path.name for path in tmp_path.iterdir()] == ["file"]


def test_bulk_publishing_is_lossless(spark, awkward_dir):
    published = producing.publish_log_in_bulk(spark, awkward_dir).collect()
    expected = (
        connect_duckdb(awkward_dir)
        .sql("FROM trajectory_log WHERE v > 0 AND NOT isnan(v)")
        .fetchall()
    )
    assert_rows([row[1:] for row in published], expected)
    assert_rows([json.loads(row.value) for row in published], expected)


def test_open_topic_parses_and_validates_uris(spark):
    two_core_options = {"minPartitions": "2", "maxOffsetsPerTrigger": "4000000"}
    expected = KafkaTopic(spark, "a:9092,b:9092", "positions", two_core_options)
    assert open_topic(spark, "kafka://a:9092,b:9092/positions") == expected
    assert isinstance(open_topic(spark, "hdfs:///topics/positions"), FolderTopic)
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a:9092")
