"""Jobs that publish the recorded log to a topic."""

from pyspark.sql import DataFrame, SparkSession

from linkpace.functions.codec import decode_positions
from linkpace.plans import shared_sql as sql
from linkpace.plans.common import OutputLayout
from linkpace.schemas import POSITION_FIELDS
from linkpace.serving.lookups import query_summary
from linkpace.sources.dataset import Dataset
from linkpace.sources.folders import Folder
from linkpace.sources.topics import EARLIEST
from linkpace.streaming.consumer import Consumer
from linkpace.streaming.replay import ReplayProgress, publish_positions, replay_log

# An unthrottled replay does not need per-timestep delivery, so publish 20 minutes of event time per batch.
_STEPS_PER_RELEASE = 240


def replay_log_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_seconds: float = 0.0,
    steps_per_release: int = _STEPS_PER_RELEASE,
) -> DataFrame:
    """Replay the log's moving-platoon records to a topic in event-time order.

    This producer simulates a live stream from a recorded run. Returns one row per timestep `t` with its `step_no`
    and `moving_count`, the number of messages on the topic for that timestep.
    """
    topic = OutputLayout(spark, output_dir).json_topic()
    return replay_log(
        Dataset(spark, data_dir).log(), topic, pause_seconds, steps_per_release
    ).report()


REPLAY_LOG_TO_TOPIC_SQL = f"""
SELECT t, row_number() OVER (ORDER BY t) AS step_no, count(*) FILTER ({sql.MOVING_FILTER}) AS moving_count
FROM trajectory_log WHERE NOT isnan(t) GROUP BY t"""


def resume_replay_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at_t: float = 1800.0,
) -> DataFrame:
    """Stop a replay before `stop_at_t` and resume it in a second session, without publishing any timestep twice.

    The second session uses only the log, the topic and the saved progress. Returns every saved progress entry with
    its timestep, session and `moving_count`, plus `topic_messages`, that timestep's final message count on the topic.
    """
    output = OutputLayout(spark, output_dir)
    log = Dataset(spark, data_dir).log()
    topic = output.json_topic()
    progress_dir = Folder(spark, output.path("progress"))
    replay_log(
        log,
        topic,
        0,
        _STEPS_PER_RELEASE,
        progress=ReplayProgress(progress_dir),
        stop_at_t=stop_at_t,
    )
    resumed_progress = ReplayProgress(progress_dir)
    topic_counts = replay_log(
        log, topic, 0, _STEPS_PER_RELEASE, progress=resumed_progress
    ).report()
    return resumed_progress.lines().join(
        topic_counts.selectExpr("t", "moving_count AS topic_messages"), "t"
    )


def publish_log_in_bulk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repopulate a topic with all of the log's moving-platoon records in a single write.

    Use this when ordering and rate do not matter. Returns every message read back from the topic, as the raw
    `value` and its nine decoded fields, which match the source log row.
    """
    topic = OutputLayout(spark, output_dir).json_topic()
    publish_positions(Dataset(spark, data_dir).log(), topic)
    return decode_positions(topic.read(), keep=("value",)).select(
        "value", *POSITION_FIELDS
    )


def replay_to_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: replay the log to a topic, ingest it into the raw store and query the link summary.

    Returns one row per link, fastest first. The result matches the summary computed directly from the log, which
    shows that the pipeline neither loses nor alters records.
    """
    output = OutputLayout(spark, output_dir)
    topic, store = output.json_topic(), output.store()
    replay_log(
        Dataset(spark, data_dir).log(),
        topic,
        pause_seconds=0,
        steps_per_release=_STEPS_PER_RELEASE,
    )
    Consumer(topic, store, output.until_done(), start=EARLIEST).start_ingest().final()
    return query_summary(store)


REPLAY_TO_SUMMARY_SQL = f"""
SELECT *, {sql.SPEED_RANK_EXPR} FROM (SELECT link, {sql.SUMMARY_AGGREGATES} FROM {sql.REPLAYED_SUBQUERY} GROUP BY link)"""
