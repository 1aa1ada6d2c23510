"""Streaming jobs that maintain a live table and return it once the message stream has been consumed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkpace.functions.codec import decode_positions
from linkpace.plans import shared_sql as sql
from linkpace.plans.common import BATCH_CUTS, OutputLayout
from linkpace.schemas import ARRIVAL_ORDER, SPEED_FIELDS
from linkpace.sources.dataset import Dataset
from linkpace.streaming import alerts, busiest, deduplication, platoons, windows
from linkpace.streaming.replay import replay_capture


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTS,
) -> DataFrame:
    """Emit each 30-second window once, when it is finalized, for consumers that cannot handle updates.

    Records 60 seconds late or more may be dropped to keep the state bounded. Each arrival time in `cuts` starts a
    new micro-batch. Returns the emitted windows per link.
    """
    output = OutputLayout(spark, output_dir)
    topic = output.capture_topic()
    records = decode_positions(topic.read_stream(output.checkpoint), SPEED_FIELDS)
    live_table = windows.keep_closed_windows(
        records, output.path("closed_windows"), output.continuously()
    )
    replay_capture(Dataset(spark, data_dir).messages(), cuts, topic, live_table.query)
    return live_table.read()


def stream_sliding_link_speed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the mean speed per link over a two-minute window that slides every 30 seconds of event time.

    Returns one row per window and link with the record count, mean speed and speed range.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream(SPEED_FIELDS)
    return windows.keep_sliding_speeds(
        records, output.path("sliding_speeds"), output.until_done()
    ).final()


STREAM_SLIDING_LINK_SPEED_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT {sql.bucket_sql(30)} - back AS window_start, link,
       count(*) AS vcount, avg(v) AS vspeed, max(v) - min(v) AS speed_range
FROM (SELECT *, unnest([0, 30, 60, 90]) AS back FROM records)
WHERE link IS NOT NULL AND isfinite(t) AND isfinite(v) GROUP BY ALL"""


def stream_deduplicated_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the link summary over deduplicated records.

    Records are deduplicated on all nine fields, across micro-batches and restarts. Returns one row per link.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream()
    return deduplication.keep_distinct_summary(
        records, output.path("summary"), output.until_done()
    ).final()


STREAM_DEDUPLICATED_SUMMARY_SQL = f"""
WITH {sql.RECORDS_CTE} SELECT link, {sql.SUMMARY_AGGREGATES} FROM (SELECT DISTINCT {sql.FIELDS} FROM records) GROUP BY link"""


def stream_latest_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each platoon's latest position. A late message never overwrites a newer position.

    Returns one row per platoon: its latest record by `t`, its earliest `t` and its record count.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream(keep=ARRIVAL_ORDER)
    return platoons.keep_latest_positions(
        records, output.path("latest_positions"), output.until_done()
    ).final()


STREAM_LATEST_POSITIONS_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT {sql.FIELDS}, min(t) OVER (PARTITION BY name) AS first_t, count(*) OVER (PARTITION BY name) AS records
FROM records WHERE name IS NOT NULL AND isfinite(t)
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY t DESC, arrived_at DESC, msg_partition DESC, msg_offset DESC) = 1"""


def stream_movement_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each platoon's records by movement. Stopped platoons send no messages, so gaps indicate stops.

    A gap of more than 15 seconds ends a session, unless a late record fills it. Returns one row per session with
    its start time, end time, record count and mean speed.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream(("name", "t", "v"))
    return platoons.keep_movement_sessions(
        records, output.path("sessions"), output.until_done()
    ).final()


STREAM_MOVEMENT_SESSIONS_SQL = f"""
WITH {sql.RECORDS_CTE},
steps AS (
    SELECT name, t, v, t - lag(t) OVER (PARTITION BY name ORDER BY t) AS silence
    FROM records WHERE name IS NOT NULL AND isfinite(t) AND isfinite(v) AND v > 0),
numbered AS (SELECT *, count(*) FILTER (silence > 15) OVER (PARTITION BY name ORDER BY t) AS spell FROM steps)
SELECT name, min(t) AS start_t, max(t) AS end_t, count(*) AS records, avg(v) AS mean_speed
FROM numbered GROUP BY name, spell"""


def stream_slowdown_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a link's live mean speed drops below half of its baseline from the recorded run.

    Returns the alerts still active at the end of the stream, one per 30-second window and link with at least three
    records. A late record can retract an alert.
    """
    output = OutputLayout(spark, output_dir)
    data = Dataset(spark, data_dir)
    records = data.record_stream(SPEED_FIELDS)
    return alerts.keep_slowdown_alerts(
        records, data.log(), output.path("alerts"), output.until_done()
    ).final()


STREAM_SLOWDOWN_ALERTS_SQL = f"""
WITH {sql.RECORDS_CTE},
usual AS (SELECT link, avg(v) AS usual_speed FROM trajectory_log WHERE isfinite(v) AND v > 0 GROUP BY link)
SELECT {sql.bucket_sql(30)} AS window_start, link, count(*) AS vcount, avg(v) AS vspeed, usual_speed
FROM records JOIN usual USING (link) WHERE isfinite(t) AND isfinite(v) AND v > 0
GROUP BY window_start, link, usual_speed HAVING vcount >= 3 AND vspeed < usual_speed / 2"""


def stream_link_handovers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a handover event whenever a platoon changes link between consecutive timesteps.

    The two messages may arrive out of order and arbitrarily far apart. Returns each handover once, with the event
    time of the later record.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream(("name", "t", "link"))
    return platoons.keep_link_handovers(
        records, output.root, output.until_done()
    ).final()


STREAM_LINK_HANDOVERS_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT DISTINCT later.name, later.t, earlier.link AS from_link, later.link AS to_link
FROM records earlier JOIN records later ON later.name = earlier.name AND later.t = earlier.t + 5
WHERE isfinite(later.t) AND later.link != earlier.link"""


def approx_busiest_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the stream's heavy-hitter links, with state bounded independently of network size.

    Returns every link with at least 0.2% of the records and none with under 0.1%. The error of each estimated count
    is at most 0.05% of `total_records`.
    """
    output = OutputLayout(spark, output_dir)
    records = Dataset(spark, data_dir).record_stream(("link",))
    return busiest.keep_busiest_links(
        records, output.path("link_counters"), output.until_done()
    ).final()
