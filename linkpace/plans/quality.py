"""Data quality jobs for the captured topic and the trajectory log."""

from pyspark.sql import DataFrame, SparkSession

from linkpace.plans import shared_sql as sql
from linkpace.plans.common import OutputLayout
from linkpace.quality import feed_bias, log_audit, topic_audit
from linkpace.quality.quarantine import ValidatedMessages
from linkpace.schemas import ARRIVAL_ORDER, RUN_SECONDS, SPEED_FIELDS
from linkpace.sources.dataset import Dataset


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split messages into valid records and quarantined messages, which retain their raw payload.

    Returns one row per quarantined message with its size and the first failed check as `reason`: 'empty',
    'malformed', 'bad_time', 'no_link' or 'bad_speed'.
    """
    validated_messages = ValidatedMessages(
        spark, OutputLayout(spark, output_dir).path("screened")
    )
    validated_messages.write(Dataset(spark, data_dir).messages())
    return validated_messages.quarantined().selectExpr(
        "msg_partition",
        "msg_offset",
        "reason",
        "bigint(coalesce(octet_length(value), 0)) AS byte_count",
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
            WHEN t IS NULL OR NOT isfinite(t) THEN 'bad_time' WHEN link IS NULL THEN 'no_link'
            WHEN v IS NULL OR NOT isfinite(v) THEN 'bad_speed' END AS reason,
       coalesce(octet_length(value), 0) AS byte_count
FROM records WHERE reason IS NOT NULL"""


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing and duplicate messages.

    Returns one row per partition with its message and byte counts, offset range, missing offset and gap counts,
    and the number of messages that duplicate an earlier payload.
    """
    return topic_audit.audit_partitions(Dataset(spark, data_dir).messages())


TOPIC_PARTITION_AUDIT_SQL = """
WITH placed AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS skipped,
           row_number() OVER (PARTITION BY value ORDER BY arrived_at, msg_partition, msg_offset) AS copy_no
    FROM position_messages)
SELECT msg_partition, count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS total_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       CAST(coalesce(sum(skipped), 0) AS BIGINT) AS missing_offsets, count(*) FILTER (skipped > 0) AS gap_count,
       count(*) FILTER (copy_no > 1 AND octet_length(value) > 0) AS resent
FROM placed GROUP BY msg_partition"""


def topic_throughput(spark: SparkSession, data_dir: str, width: int = 60) -> DataFrame:
    """Measure topic throughput by broker time, to size consumers and detect stalls or partition skew.

    Returns one row per non-empty window of `width` seconds, starting at `epoch_start` (Unix time), with message
    and byte counts, the number of active partitions, and the busiest partition's share of messages.
    """
    return topic_audit.compute_throughput(Dataset(spark, data_dir).messages(), width)


TOPIC_THROUGHPUT_SQL = f"""
SELECT {sql.bucket_sql(60, "epoch(arrived_at)")} AS epoch_start, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS total_bytes,
       count(DISTINCT msg_partition) AS active_partitions,
       list_max(map_values(histogram(msg_partition))) / count(*) AS busiest_share
FROM position_messages GROUP BY epoch_start"""


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order arrivals, to help choose an allowed lateness threshold.

    A record's lateness is how far its `t` lags the maximum event time seen so far in its partition. Returns one
    row per partition and threshold (`bound`) with the count and share of records that would be dropped.
    """
    return topic_audit.profile_lateness(Dataset(spark, data_dir).messages())


MESSAGE_LATENESS_PROFILE_SQL = f"""
WITH {sql.RECORDS_CTE},
lagging AS (
    SELECT msg_partition, max(t) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - t AS lateness
    FROM records WHERE isfinite(t))
SELECT msg_partition, bound, count(*) AS records, count(*) FILTER (lateness > bound) AS late_records,
       late_records / count(*) AS late_share
FROM (SELECT *, unnest([0, 10, 30, 60, 300, 900]) AS bound FROM lagging) GROUP BY msg_partition, bound"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in message payloads to detect schema drift.

    Returns one row per top-level field and type, with its message count and whether the field is in the
    consumer's schema.
    """
    return topic_audit.profile_field_types(Dataset(spark, data_dir).messages())


def validate_log_against_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the log against the road network before it is replayed.

    Invalid rows are stored with the rules they violate. Returns one row per rule with the number of rows tested
    and failed.
    """
    dataset = Dataset(spark, data_dir)
    log, links = dataset.log(), dataset.links()
    invalid_rows = (
        OutputLayout(spark, output_dir)
        .table("failing_rows")
        .replace(log_audit.find_invalid_rows(log, links, dataset.nodes()))
    )
    return log_audit.count_rule_violations(log, links, invalid_rows)


VALIDATE_LOG_AGAINST_NETWORK_SQL = """
WITH checked AS (
    SELECT name IS NULL AS no_name, t IS NULL OR t < 0 OR NOT isfinite(t) AS bad_time,
           dn IS NULL OR dn < 1 AS bad_size, origin.node IS NULL OR destination.node IS NULL AS unknown_node,
           link IS NULL OR length IS NULL AND link NOT IN ('at_origin', 'arrived', 'abandoned') AS unknown_link,
           if(length IS NULL, NULL, log.x IS NULL OR isnan(log.x) OR log.x < 0 OR log.x > length) AS off_link,
           if(length IS NULL, NULL, v IS NULL OR isnan(v) OR v < 0 OR v > 2 * free_flow_speed) AS bad_speed
    FROM trajectory_log log LEFT JOIN road_links USING (link)
    LEFT JOIN road_nodes origin ON origin.node = orig LEFT JOIN road_nodes destination ON destination.node = dest)
SELECT rule, count(broken) AS rows_tested, count(*) FILTER (broken) AS rows_failed
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(*))) GROUP BY rule"""


def trajectory_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time gaps, backward movement and jumps between unconnected links in platoon trajectories.

    These discontinuities distort travel times and routes. Returns one row per flagged reading, with the previous
    reading and a flag for each type of discontinuity.
    """
    dataset = Dataset(spark, data_dir)
    return log_audit.find_track_discontinuities(dataset.log(), dataset.links())


TRAJECTORY_BREAKS_SQL = f"""
WITH {sql.track_cte("isfinite(x)", "link, x")}
SELECT name, t, link, previous.t AS previous_t, previous.link AS previous_link, t - previous.t > 5 AS time_gap,
       link = previous.link AND x < previous.x AS backwards,
       link != previous.link AND start_node != previous.end_node AS jump
FROM track WHERE time_gap OR backwards OR jump"""


def stopped_vehicle_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much excluding stopped platoons from the feed overstates each link's speed.

    Returns one row per link with its mean speed including and excluding stopped platoons, their ratio, and
    `hidden_steps`, the number of timesteps at which it was fully jammed and therefore missing from the feed.
    """
    return feed_bias.compute_stop_exclusion_bias(Dataset(spark, data_dir).log())


STOPPED_VEHICLE_BIAS_SQL = """
SELECT link, count(*) AS records, count(*) FILTER (v = 0) AS stopped_records, avg(v) AS true_speed,
       avg(v) FILTER (v > 0) AS moving_speed, moving_speed / true_speed AS overstatement,
       count(DISTINCT t) - count(DISTINCT t) FILTER (v > 0) AS hidden_steps
FROM trajectory_log WHERE link IS NOT NULL AND isfinite(t) AND isfinite(v) AND v >= 0 GROUP BY link"""


def restore_stopped_traffic(
    spark: SparkSession, data_dir: str, run_seconds: int = RUN_SECONDS
) -> DataFrame:
    """Adjust the feed's 30-second speeds for stopped platoons, so jammed roads do not appear fast or go missing.

    Gaps between a platoon's consecutive records are imputed as stops, so a lost message also counts as a stop.
    Returns one row per window and road: sent and imputed record counts, and mean speed before and after imputation.
    """
    dataset = Dataset(spark, data_dir)
    return feed_bias.compute_stop_adjusted_speeds(
        dataset.records(("name", *SPEED_FIELDS), ARRIVAL_ORDER),
        dataset.links(),
        run_seconds,
    )


RESTORE_STOPPED_TRAFFIC_SQL = f"""
WITH {sql.RECORDS_CTE},
sent AS (
    SELECT name, t, link, v FROM records SEMI JOIN road_links USING (link)
    WHERE name IS NOT NULL AND isfinite(v) AND v > 0 AND t >= 0 AND t < 3600
    QUALIFY row_number() OVER (PARTITION BY name, t ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC) = 1),
steps AS (
    SELECT link, t AS next_t, since + unnest(range(5, CAST(t - since AS BIGINT) + 1, 5)) AS t
    FROM (SELECT *, lag(t) OVER (PARTITION BY name ORDER BY t) AS since FROM sent)),
readings AS (SELECT t, link, v FROM sent UNION ALL SELECT t, link, 0 FROM steps WHERE t <= next_t - 5)
SELECT {sql.bucket_sql(30)} AS window_start, link, count(*) FILTER (v > 0) AS sent_records,
       count(*) FILTER (v = 0) AS restored_records, avg(v) FILTER (v > 0) AS sent_speed, avg(v) AS corrected_speed
FROM readings GROUP BY ALL"""


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live run on the topic with the recorded run.

    Returns one row per link and five-minute window present in either run, with each run's moving record count and
    mean speed, and the ratio of live to recorded speed.
    """
    dataset = Dataset(spark, data_dir)
    return feed_bias.run_comparison(dataset.log(), dataset.records(SPEED_FIELDS))


COMPARE_RUNS_SQL = f"""
WITH {sql.RECORDS_CTE},
speeds AS (
    SELECT link, t, v, v AS recorded, NULL AS live FROM trajectory_log
    UNION ALL SELECT link, t, v, NULL, v FROM records)
SELECT link, {sql.bucket_sql(300)} AS window_start, count(recorded) AS recorded_count, count(live) AS live_count,
       avg(recorded) AS recorded_speed, avg(live) AS live_speed, avg(live) / avg(recorded) AS speed_ratio
FROM speeds WHERE link IS NOT NULL AND isfinite(t) AND isfinite(v) AND v > 0 GROUP BY link, window_start"""


def vehicles_per_link_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct platoons and their vehicles, since the stored statistics count only observations.

    Returns one row per 30-second window and link with its record, distinct platoon and vehicle counts.
    """
    records = Dataset(spark, data_dir).records(("name", "dn", "t", "link"))
    return feed_bias.count_vehicles(records)


VEHICLES_PER_LINK_WINDOW_SQL = f"""
WITH {sql.RECORDS_CTE},
seen AS (
    SELECT {sql.bucket_sql(30)} AS window_start, link, name, dn,
           row_number() OVER (PARTITION BY window_start, link, name ORDER BY dn DESC NULLS LAST) AS place
    FROM records WHERE link IS NOT NULL AND isfinite(t))
SELECT window_start, link, count(*) AS records, count(DISTINCT name) AS platoons,
       CAST(coalesce(sum(dn) FILTER (place = 1 AND name IS NOT NULL), 0) AS BIGINT) AS vehicles
FROM seen GROUP BY window_start, link"""
