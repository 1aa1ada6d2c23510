"""Jobs that run the consumer, or one of its sinks, on the captured messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkpace.functions.codec import decode_positions
from linkpace.operators.speed_stats import summarize_links
from linkpace.plans import shared_sql as sql
from linkpace.plans.common import BATCH_CUTS, LIVE_START, OutputLayout, batch_period
from linkpace.schemas import SPEED_FIELDS, WINDOW_SECONDS
from linkpace.sources.dataset import Dataset
from linkpace.sources.tables import ROWS_DROPPED, Changelog
from linkpace.sources.topics import EARLIEST, LATEST, FinishedCapture
from linkpace.streaming import consumer, recovery
from linkpace.streaming.consumer import Consumer
from linkpace.streaming.replay import replay_capture


def consume_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    console: bool = False,
) -> DataFrame:
    """Run the full consumer, writing `raw_data`, `stats` and `window_stats` from one stream.

    Returns one row per `store` and link with the stored row count, source record count, and min and max speed. In a
    consistent store, the last three match across the tables.
    """
    output = OutputLayout(spark, output_dir)
    capture = FinishedCapture(Dataset(spark, data_dir).message_stream())
    store = output.store()
    Consumer(capture, store, output.until_done(), start=EARLIEST, console=console).run()
    return recovery.reconcile_links(store)


CONSUME_POSITIONS_SQL = f"""
WITH {sql.RECORDS_CTE},
totals AS (
    SELECT link, count(*) AS records, min(v) AS min_speed, max(v) AS max_speed, count(*) AS raw_data,
           count(DISTINCT [t]) AS stats, count(DISTINCT [{sql.bucket_sql(30)}]) AS window_stats
    FROM records GROUP BY link)
SELECT store, link, row_count, records, min_speed, max_speed
FROM totals UNPIVOT (row_count FOR store IN (raw_data, stats, window_stats))"""


def ingest_raw_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one decoded record per message, valid or not, to `raw_data`.

    Nothing is dropped, so every other table can be rebuilt from this one. Returns the stored table, in which a
    malformed message is an all-null record.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream()
    return consumer.start_raw_sink(records, output.store(), output.until_done()).final()


INGEST_RAW_POSITIONS_SQL = f"WITH {sql.RECORDS_CTE} SELECT {sql.FIELDS} FROM records"


def stream_step_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running speed statistics per timestep and link.

    Each batch appends its updated groups to `stats`, and late records are never dropped. Returns the latest row
    per group, with the record count (`vcount`) and the mean, min and max speed.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream(SPEED_FIELDS)
    return consumer.start_step_stats_sink(
        records, output.store(), output.until_done()
    ).final()


STREAM_STEP_STATS_SQL = f"WITH {sql.RECORDS_CTE} SELECT t, link, {sql.SPEED_AGGREGATES} FROM records GROUP BY ALL"


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = WINDOW_SECONDS,
) -> DataFrame:
    """Maintain running speed statistics per link and window of `width` seconds.

    Windows smooth out the noise of single timesteps. Each batch appends its updated groups to
    `window_stats`, and late records are never dropped. Returns the latest row per group.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream(SPEED_FIELDS)
    return consumer.start_window_stats_sink(
        records, output.store(), output.until_done(), width
    ).final()


STREAM_WINDOW_STATS_SQL = f"""
WITH {sql.RECORDS_CTE} SELECT {sql.bucket_sql(30)} AS window_start, link, {sql.SPEED_AGGREGATES} FROM records GROUP BY ALL"""


def stream_complete_step_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTS,
) -> DataFrame:
    """Emit the complete step statistics after each batch, and print the first rows to the console.

    Intended for live monitoring. A new batch begins at each arrival time in `cuts`. Returns one row per
    `batch_no` with the size of the table emitted after that batch.
    """
    output = OutputLayout(spark, output_dir)
    topic = output.capture_topic()
    size_log = Changelog(
        spark, output.path("console_log"), consumer.CONSOLE_LOG_SCHEMA, []
    )
    records = decode_positions(topic.read_stream(output.checkpoint), SPEED_FIELDS)
    query = consumer.start_console_sink(records, output.continuously(), size_log)
    periods = replay_capture(Dataset(spark, data_dir).messages(), cuts, topic, query)
    return size_log.history().select(
        batch_period(periods).alias("batch_no"), *size_log.schema.names
    )


STREAM_COMPLETE_STEP_STATS_SQL = f"""
WITH {sql.RECORDS_CTE},
emitted AS (
    SELECT batches.batch_no, t, link, count(*) AS vcount
    FROM (SELECT DISTINCT batch_no FROM records) batches JOIN records ON records.batch_no <= batches.batch_no
    GROUP BY ALL)
SELECT batch_no, count(*) AS group_count, CAST(sum(vcount) AS BIGINT) AS records,
       max(vcount) AS largest_group, count(DISTINCT link) AS link_count
FROM emitted GROUP BY batch_no"""


def window_stats_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTS,
) -> DataFrame:
    """Return the full `window_stats` changelog, showing how late records updated earlier results.

    A new batch begins at each arrival time in `cuts`. Returns one cumulative row per `batch_no` and group
    updated in that batch.
    """
    output = OutputLayout(spark, output_dir)
    topic = output.capture_topic()
    store = output.store()
    records = decode_positions(topic.read_stream(output.checkpoint), SPEED_FIELDS)
    live_table = consumer.start_window_stats_sink(records, store, output.continuously())
    periods = replay_capture(
        Dataset(spark, data_dir).messages(), cuts, topic, live_table.query
    )
    changelog = store.window_stats
    return changelog.history().select(
        batch_period(periods).alias("batch_no"), *changelog.schema.names
    )


WINDOW_STATS_HISTORY_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT DISTINCT batch_no, {sql.bucket_sql(30)} AS window_start, link, count(*) OVER so_far AS vcount,
       avg(v) OVER so_far AS vspeed, min(v) OVER so_far AS min_speed, max(v) OVER so_far AS max_speed
FROM records WINDOW so_far AS (PARTITION BY {sql.bucket_sql(30)}, link ORDER BY batch_no)"""


def compact_stats_changelog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTS,
) -> DataFrame:
    """Stream the `stats` changelog in batches, then compact it so that readers skip stale rows.

    Returns one row per timestep and link with the latest statistics, the batch that produced them, and
    `rows_dropped`, the number of superseded rows.
    """
    output = OutputLayout(spark, output_dir)
    topic = output.capture_topic()
    store = output.store()
    records = decode_positions(topic.read_stream(output.checkpoint), SPEED_FIELDS)
    live_table = consumer.start_step_stats_sink(records, store, output.continuously())
    periods = replay_capture(
        Dataset(spark, data_dir).messages(), cuts, topic, live_table.query
    )
    last_batch_no = batch_period(periods).alias("last_batch_no")
    return store.stats.compact().select(
        *store.stats.schema.names, last_batch_no, ROWS_DROPPED
    )


COMPACT_STATS_CHANGELOG_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT t, link, {sql.SPEED_AGGREGATES}, max(batch_no) AS last_batch_no, count(DISTINCT batch_no) - 1 AS rows_dropped
FROM records GROUP BY t, link"""


def resume_consumer_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crash_at: datetime = BATCH_CUTS[1],
) -> DataFrame:
    """Test failure recovery: crash the consumer, publish more messages, restart it, and reconcile its tables.

    The crash occurs after a write but before its progress is committed. Returns each window's statistics with
    `raw_records` and `step_records`, which equal `vcount` if no records were lost or duplicated.
    """
    output = OutputLayout(spark, output_dir)
    messages = Dataset(spark, data_dir).messages()
    topic = output.capture_topic()
    job = Consumer(topic, output.store(), output.until_done(), start=EARLIEST)
    topic.publish(messages.filter(col("arrived_at") < crash_at))
    recovery.crash_after_write(job)
    topic.publish(messages.filter(col("arrived_at") >= crash_at))
    job.run()
    return recovery.reconcile_windows(job.store)


RESUME_CONSUMER_AFTER_STOP_SQL = f"""
SELECT *, vcount AS raw_records, vcount AS step_records FROM ({STREAM_WINDOW_STATS_SQL})"""


def consume_from_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    attach_at: datetime = LIVE_START,
    start: str = LATEST,
) -> DataFrame:
    """Subscribe a new consumer to a non-empty topic, and summarise the records it ingests.

    The topic initially contains the messages from before `attach_at`, such as those of an aborted run. If `start`
    is 'latest' they are skipped, and the subsequent restart skips no further messages. Returns one row per link.
    """
    output = OutputLayout(spark, output_dir)
    messages = Dataset(spark, data_dir).messages()
    topic = output.capture_topic()
    job = Consumer(topic, output.store(), output.until_done(), start)
    topic.publish(messages.filter(col("arrived_at") < attach_at))
    job.start_ingest().final()
    topic.publish(messages.filter(col("arrived_at") >= attach_at))
    return summarize_links(job.start_ingest().final())


CONSUME_FROM_LATEST_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT link, {sql.SUMMARY_AGGREGATES} FROM records WHERE arrived_at >= TIMESTAMPTZ '{LIVE_START}' GROUP BY link"""
