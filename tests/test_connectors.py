"""Tests for the Kafka and MongoDB clients, using fake connectors."""

import pytest
from pyspark import cloudpickle

from linkpace.functions.codec import encode_positions
from linkpace.serving import lookups
from linkpace.sources.mongo import MongoStore
from linkpace.sources.store import RAW_DATA, STATS, Store
from linkpace.sources.topics import (
    EARLIEST,
    LATEST,
    CaptureTopic,
    KafkaTopic,
    TopicUnavailableError,
)
from linkpace.streaming.consumer import Consumer, start_mongo_sink
from linkpace.streaming.control import Schedule, supervise
from linkpace.streaming.replay import replay_log
from tests import stand_ins
from tests.support import assert_rows, make_log_df, make_messages_df, make_reading


@pytest.fixture
def connectors(spark, monkeypatch):
    cloudpickle.register_pickle_by_value(stand_ins)
    for client, fake_source in (
        (KafkaTopic, stand_ins.FileBroker),
        (MongoStore, stand_ins.FileDocumentStore),
    ):
        spark.dataSource.register(fake_source)
        monkeypatch.setattr(client, "connector", fake_source.name())


def test_replay_publishes_in_event_time_order(spark, connectors, tmp_path):
    topic = KafkaTopic(spark, str(tmp_path), "positions")
    replay = replay_log(
        make_log_df(spark, [make_reading(t=t) for t in (10, 0, 5, 0)]),
        topic,
        pause_seconds=0,
    )
    published_df = topic.read().selectExpr(
        "msg_offset", "double(get_json_object(string(value), '$.t'))"
    )
    assert_rows(published_df, enumerate([0.0, 0.0, 5.0, 10.0]))
    assert_rows(replay.report(), [(0.0, 1, 2), (5.0, 2, 1), (10.0, 3, 1)])


def test_consumer_respects_starting_offsets(spark, connectors, tmp_path):
    topic = KafkaTopic(spark, str(tmp_path), "positions")
    topic.publish(encode_positions(make_log_df(spark, [make_reading()])))
    for start, expected in ((EARLIEST, [make_reading()]), (LATEST, [])):
        store = Store(spark, tmp_path / start / "store")
        schedule = Schedule(str(tmp_path / start / "checkpoint"))
        assert_rows(
            Consumer(topic, store, schedule, start).start_ingest().final(), expected
        )


def test_missing_connector_raises_topic_unavailable(spark, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "connector", "not-installed")
    with pytest.raises(TopicUnavailableError, match="positions at broker:9092"):
        replay_log(
            make_log_df(spark, [make_reading()]),
            KafkaTopic(spark, "broker:9092", "positions"),
        )


def test_mongo_store_serves_lookups_and_writes_are_idempotent(
    spark, connectors, tmp_path
):
    topic = CaptureTopic(spark, tmp_path / "topic")
    store = Store(spark, tmp_path / "store")
    mongo = MongoStore(spark, str(tmp_path / "database"))
    for speed in (10, 30):
        topic.publish(make_messages_df(spark, [make_reading(v=speed)] * 2))
        Consumer(
            topic, store, Schedule(str(tmp_path / "checkpoint")), EARLIEST, mongo=mongo
        ).run()
    supervise(
        [
            start_mongo_sink(
                store.raw_stream(), RAW_DATA, mongo, Schedule(str(tmp_path / "again"))
            )
        ]
    )
    assert mongo.read_table(STATS, history=True).count() == 2
    assert_rows(
        lookups.query_window_stats(mongo, "AB"), [(0, "AB", 4, 20.0, 10.0, 30.0, 1)]
    )
    assert_rows(lookups.query_summary(mongo), [("AB", 20.0, 10.0, 30.0, 4, 1)])
