"""Jobs that build or update a stored table and return its persisted contents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from linkpace.functions.numeric import time_bucket
from linkpace.maintenance import backfill, compression, merging, probes
from linkpace.maintenance.archive import LogArchive
from linkpace.maintenance.retention import EditableStore, arrived_between
from linkpace.operators.positions import filter_replayable
from linkpace.plans import shared_sql as sql
from linkpace.plans.common import BATCH_CUTS, LIVE_START, OutputLayout
from linkpace.schemas import SPEED_FIELDS, WINDOW_KEY, WINDOW_SECONDS
from linkpace.sources.dataset import Dataset
from linkpace.streaming.recovery import reconcile_windows
from linkpace.workspace import materialize


def archive_log_by_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slice_seconds: int = 300,
) -> DataFrame:
    """Archive the full log sorted by time and partitioned by time slice, so readers can prune partitions.

    Returns every archived row with its `slice_start` and `time_rank`; both are null unless `t` is finite. A rerun
    overwrites the archive.
    """
    archive = LogArchive(spark, OutputLayout(spark, output_dir).path("archive"))
    return archive.write(Dataset(spark, data_dir).log(), slice_seconds)


ARCHIVE_LOG_BY_TIME_SQL = f"""
SELECT *, {sql.bucket_sql(300)} AS slice_start,
       CASE WHEN isfinite(t) THEN rank() OVER (PARTITION BY isfinite(t) ORDER BY t) END AS time_rank
FROM trajectory_log"""


def backfill_step_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the store's per-timestep statistics directly from the log, without a replay.

    Returns the stored `stats` table, which matches the result of streaming the log. A rerun overwrites the rows.
    """
    return backfill.rebuild_step_stats(
        Dataset(spark, data_dir).log(), OutputLayout(spark, output_dir).store()
    )


BACKFILL_STEP_STATS_SQL = (
    f"SELECT t, link, {sql.SPEED_AGGREGATES} FROM {sql.REPLAYED_SUBQUERY} GROUP BY ALL"
)


def backfill_window_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the store's 30-second window statistics directly from the log, without a replay.

    Returns the stored `window_stats` table, which matches the result of streaming the log. A rerun overwrites the rows.
    """
    return backfill.rebuild_window_stats(
        Dataset(spark, data_dir).log(), OutputLayout(spark, output_dir).store()
    )


BACKFILL_WINDOW_STATS_SQL = f"""
SELECT {sql.bucket_sql(30)} AS window_start, link, {sql.SPEED_AGGREGATES} FROM {sql.REPLAYED_SUBQUERY} GROUP BY ALL"""


def backfill_window_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute 30-second, 5-minute and hourly rollups so dashboards can change granularity without a scan.

    Returns one row per `width`, window and link with `scope` 'link', and one per width and window with scope
    'network'. Means are computed over individual records at every level.
    """
    table = OutputLayout(spark, output_dir).table("window_rollups")
    return backfill.rebuild_rollups(Dataset(spark, data_dir).log(), table)


BACKFILL_WINDOW_ROLLUPS_SQL = f"""
SELECT width, if(grouping(link) = 0, 'link', 'network') AS scope,
       CAST(floor(t / width) * width AS BIGINT) AS window_start, link, {sql.SPEED_AGGREGATES}
FROM (SELECT *, unnest([30, 300, 3600]) AS width FROM {sql.REPLAYED_SUBQUERY} WHERE isfinite(t))
GROUP BY width, window_start, ROLLUP (link)"""


def merge_second_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the recorded run's window statistics, then merge the live run into them.

    The merge is idempotent and does not reread the log. Returns every stored group with its `action`: 'kept',
    'updated' or 'inserted'.
    """
    data = Dataset(spark, data_dir)
    path = OutputLayout(spark, output_dir).path("merged_window_stats")
    merging.merge_run(filter_replayable(data.log()), "recorded", path)
    return merging.merge_run(data.records(SPEED_FIELDS), "live", path)


MERGE_SECOND_RUN_SQL = f"""
WITH {sql.RECORDS_CTE},
runs AS (SELECT t, link, v, false AS live FROM {sql.REPLAYED_SUBQUERY} UNION ALL SELECT t, link, v, true FROM records)
SELECT {sql.bucket_sql(30)} AS window_start, link, {sql.SPEED_AGGREGATES},
       CASE WHEN NOT bool_or(live) THEN 'kept' WHEN bool_and(live) THEN 'inserted' ELSE 'updated' END AS action
FROM runs GROUP BY window_start, link"""


def upsert_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime = LIVE_START,
) -> DataFrame:
    """Upsert positions keyed by platoon and timestep, keeping the latest message by arrival order.

    Messages are loaded in two batches split at `cut`; each load is idempotent. Returns the table, with the message
    count per key in `versions`.
    """
    messages = Dataset(spark, data_dir).messages()
    path = OutputLayout(spark, output_dir).path("positions")
    merging.upsert_messages(
        messages.filter(col("arrived_at") < cut), f"before {cut}", path
    )
    return merging.upsert_messages(
        messages.filter(col("arrived_at") >= cut), f"from {cut}", path
    )


UPSERT_POSITIONS_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT {sql.FIELDS}, count(*) OVER (PARTITION BY name, t) AS versions
FROM records WHERE name IS NOT NULL AND isfinite(t)
QUALIFY row_number() OVER (PARTITION BY name, t ORDER BY arrived_at, msg_partition, msg_offset) = versions"""


def retract_false_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime | None = None,
    end: datetime = LIVE_START,
) -> DataFrame:
    """Store all messages, then delete those from an aborted producer run and recompute the affected statistics.

    Deletes messages that arrived in [`start`, `end`), with no lower bound if `start` is None. Returns one row per
    window and link stored before the deletion: `removed_records`, the recomputed metrics, and the record counts
    remaining in `raw_data` and `stats`, which both equal `vcount`.
    """
    store = EditableStore(spark, OutputLayout(spark, output_dir).path("store"))
    store.add(Dataset(spark, data_dir).messages(), "all messages")
    store.rebuild_statistics()
    grouped_records = store.records.read().groupBy(time_bucket(WINDOW_SECONDS), "link")
    removed_counts = materialize(
        grouped_records.agg(
            count_if(arrived_between(start, end)).alias("removed_records")
        )
    )
    store.retract(start, end)
    combined_stats = removed_counts.unionByName(
        reconcile_windows(store), allowMissingColumns=True
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in combined_stats.columns
        if name not in WINDOW_KEY
    ]
    return (
        combined_stats.groupBy(*WINDOW_KEY)
        .agg(*agg_exprs)
        .fillna(0, ["vcount", "raw_records", "step_records"])
    )


RETRACT_FALSE_START_SQL = f"""
WITH {sql.RECORDS_CTE},
marked AS (SELECT *, arrived_at >= TIMESTAMPTZ '2025-03-10 08:00:00+00' AS stays FROM records)
SELECT {sql.bucket_sql(30)} AS window_start, link, count(*) FILTER (NOT stays) AS removed_records,
       count(*) FILTER (stays) AS vcount, avg(v) FILTER (stays) AS vspeed, min(v) FILTER (stays) AS min_speed,
       max(v) FILTER (stays) AS max_speed, vcount AS raw_records, vcount AS step_records
FROM marked GROUP BY window_start, link"""


def expire_raw_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime = BATCH_CUTS[1],
    first_cutoff_t: float = 1500.0,
    second_cutoff_t: float = 2400.0,
) -> DataFrame:
    """Expire old raw records to bound storage, while preserving their contribution to the link summary.

    Messages are loaded in two batches split at `cut`; after each load, records older than its cutoff expire. Returns
    one row per link: retained and expired record counts, the oldest retained time, and speed statistics over all records.
    """
    store = EditableStore(spark, OutputLayout(spark, output_dir).path("store"))
    messages = Dataset(spark, data_dir).messages()
    store.add(messages.filter(col("arrived_at") < cut), f"before {cut}")
    store.expire(first_cutoff_t)
    store.add(messages.filter(col("arrived_at") >= cut), f"from {cut}")
    store.expire(second_cutoff_t)
    return store.lifetime_summary()


EXPIRE_RAW_RECORDS_SQL = f"""
WITH {sql.RECORDS_CTE},
marked AS (SELECT *, coalesce(isfinite(t) AND t < 2400, false) AS expired FROM records)
SELECT link, count(*) FILTER (NOT expired) AS kept_records, count(*) FILTER (expired) AS expired_records,
       min(t) FILTER (isfinite(t) AND NOT expired) AS oldest_t,
       avg(v) AS average_speed, min(v) AS min_speed, max(v) AS max_speed
FROM marked GROUP BY link"""


def compress_trajectories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance_metres: float = 10.0,
) -> DataFrame:
    """Compress the log for long-term storage by dropping readings that can be interpolated.

    Each dropped reading is within `tolerance_metres` of the linear interpolation, over time, between the adjacent
    retained readings. Returns the stored readings, each with the `visit_no` of its link traversal.
    """
    data = Dataset(spark, data_dir)
    table = OutputLayout(spark, output_dir).table("compressed_log")
    return table.replace(
        compression.simplify_trajectories(data.log(), data.links(), tolerance_metres)
    )


def sample_probe_platoons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Store the full trajectories of a deterministic sample of platoons to simulate a probe fleet.

    Sampling depends only on the platoon name and `seed`. Returns one row per sampled platoon with its row count
    and its first and last time.
    """
    sample = probes.sample_probes(Dataset(spark, data_dir).log(), share, seed)
    return probes.probe_coverage(
        OutputLayout(spark, output_dir).table("probe_log").replace(sample)
    )
