"""Jobs that query, encode and aggregate position records without persisting the results."""

from pyspark.sql import DataFrame, SparkSession

from linkpace.functions.codec import encode_positions, decode_payload
from linkpace.functions.numeric import time_bucket
from linkpace.operators import positions, speed_stats
from linkpace.plans import shared_sql as sql
from linkpace.plans.common import BRIDGE_LINK
from linkpace.schemas import WINDOW_SECONDS
from linkpace.serving.lookups import for_link
from linkpace.sources.dataset import Dataset


def preview_log(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the log, to check its layout before a replay.

    Rows are ordered by time and then by every other field, so the preview is deterministic.
    """
    return positions.preview(Dataset(spark, data_dir).log(), rows)


PREVIEW_LOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t, name, link, x, v, s, dn, orig, dest) AS INT) AS position, {sql.FIELDS}
FROM trajectory_log QUALIFY position <= 5"""


def snapshot_at_timestep(
    spark: SparkSession, data_dir: str, t: float = 1800.0
) -> DataFrame:
    """Return a snapshot of all platoon positions at one timestep.

    Contains every log row at exactly `t`, including stopped and waiting platoons, with a `moving` flag.
    """
    return positions.snapshot_at(Dataset(spark, data_dir).log(), t)


SNAPSHOT_AT_TIMESTEP_SQL = f"SELECT *, coalesce({sql.MOVING_FILTER}, false) AS moving FROM trajectory_log WHERE t = 1800"


def log_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log sorted by time."""
    return positions.sort_by_time(Dataset(spark, data_dir).log())


LOG_IN_TIME_ORDER_SQL = "SELECT * FROM trajectory_log ORDER BY t"


def moving_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to moving platoons."""
    return positions.filter_moving(Dataset(spark, data_dir).log())


MOVING_POSITIONS_SQL = f"SELECT * FROM trajectory_log WHERE {sql.MOVING_FILTER}"


def positions_on_link(
    spark: SparkSession, data_dir: str, link: str = BRIDGE_LINK
) -> DataFrame:
    """Filter the log to a single link."""
    return for_link(Dataset(spark, data_dir).log(), link)


POSITIONS_ON_LINK_SQL = f"SELECT * FROM trajectory_log WHERE link = '{BRIDGE_LINK}'"


def positions_with_window(
    spark: SparkSession, data_dir: str, width: int = WINDOW_SECONDS
) -> DataFrame:
    """Add the tumbling window start time to each log row."""
    return Dataset(spark, data_dir).log().select("*", time_bucket(width))


POSITIONS_WITH_WINDOW_SQL = (
    f"SELECT *, {sql.bucket_sql(30)} AS window_start FROM trajectory_log"
)


def log_timesteps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's distinct timesteps, numbered in ascending order."""
    return positions.timesteps(Dataset(spark, data_dir).log())


LOG_TIMESTEPS_SQL = """
SELECT t, row_number() OVER (ORDER BY t) AS step_no FROM trajectory_log WHERE NOT isnan(t) GROUP BY t"""


def moving_per_timestep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the moving records that a replay would send at each timestep."""
    return positions.moving_counts(Dataset(spark, data_dir).log())


MOVING_PER_TIMESTEP_SQL = f"""
SELECT t, count(*) FILTER ({sql.MOVING_FILTER}) AS moving_count FROM trajectory_log WHERE NOT isnan(t) GROUP BY t"""


def encoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each log row as a JSON message."""
    return encode_positions(Dataset(spark, data_dir).log())


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each captured message payload as text, or null if it is not valid UTF-8."""
    return (
        Dataset(spark, data_dir)
        .messages()
        .select("msg_partition", "msg_offset", decode_payload().alias("text"))
    )


MESSAGE_TEXTS_SQL = "SELECT msg_partition, msg_offset, try(decode(value)) AS text FROM position_messages"


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each captured message into a position record with its partition and offset."""
    return Dataset(spark, data_dir).records(keep=("msg_partition", "msg_offset"))


DECODED_MESSAGES_SQL = f"WITH {sql.RECORDS_CTE} SELECT {sql.FIELDS}, msg_partition, msg_offset FROM records"


def log_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed statistics per timestep and link for moving platoons in the log."""
    return speed_stats.step_stats(moving_positions(spark, data_dir))


LOG_STEP_STATS_SQL = f"SELECT t, link, {sql.SPEED_AGGREGATES} FROM trajectory_log WHERE {sql.MOVING_FILTER} GROUP BY ALL"


def log_window_stats(
    spark: SparkSession, data_dir: str, width: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute speed statistics per window and link for moving platoons in the log."""
    return speed_stats.window_stats(moving_positions(spark, data_dir), width)


LOG_WINDOW_STATS_SQL = f"""
SELECT {sql.bucket_sql(30)} AS window_start, link, {sql.SPEED_AGGREGATES} FROM trajectory_log WHERE {sql.MOVING_FILTER} GROUP BY ALL"""


def log_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed statistics per link for moving platoons in the log."""
    return speed_stats.summarize_links(moving_positions(spark, data_dir))


LOG_LINK_SUMMARY_SQL = f"SELECT link, {sql.SUMMARY_AGGREGATES} FROM trajectory_log WHERE {sql.MOVING_FILTER} GROUP BY link"


def fastest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and rank the log's link summary by average speed, fastest first."""
    return speed_stats.rank_by_speed(log_link_summary(spark, data_dir))


FASTEST_LINKS_SQL = f"SELECT *, {sql.SPEED_RANK_EXPR} FROM ({LOG_LINK_SUMMARY_SQL})"
