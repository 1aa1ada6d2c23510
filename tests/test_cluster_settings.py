"""Tests for where state and intermediate results are stored when running on a cluster."""

import pytest

from linkpace import workspace
from linkpace.functions.codec import decode_positions
from linkpace.sources.store import Store
from linkpace.sources.topics import EARLIEST, CaptureTopic
from linkpace.streaming import control
from linkpace.streaming.consumer import start_window_stats_sink
from tests.support import assert_rows, make_messages_df, make_reading


def test_state_store_uses_rocksdb_and_keeps_initial_partition_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(control, "on_one_machine", lambda _: False)
    topic = CaptureTopic(spark, tmp_path / "topic")
    store = Store(spark, tmp_path / "store")
    original_conf = spark.conf.getAll
    for partitions, speed in ((3, 10), (5, 30)):
        schedule = control.Schedule(
            str(tmp_path / "checkpoint"), state_partitions=partitions
        )
        topic.publish(make_messages_df(spark, [make_reading(v=speed)]))
        sink = start_window_stats_sink(
            decode_positions(topic.read_stream(schedule.checkpoint, EARLIEST)),
            store,
            schedule,
        )
        stored_df = sink.final()
    state_metrics = sink.query.lastProgress["stateOperators"][0]
    assert (
        state_metrics["numShufflePartitions"] == 3
        and "rocksdbGetCount" in state_metrics["customMetrics"]
    )
    assert_rows(stored_df, [(0, "AB", 2, 20.0, 10.0, 30.0)])
    assert spark.conf.getAll == original_conf


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "on_one_machine", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.materialize(spark.range(1))
