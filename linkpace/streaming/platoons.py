"""Streaming tables keyed by platoon. Messages may arrive out of order and arbitrarily late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from linkpace.functions.numeric import (
    TIME_PARTITION_COLUMN,
    bucket_start,
    is_finite_positive,
    time_partition,
)
from linkpace.operators.positions import filter_valid_platoon_records
from linkpace.operators.sequences import OrderedGroups
from linkpace.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    lookup_join,
    replicate_for_salts,
    with_salt,
)
from linkpace.operators.time_spans import build_time_range_filter
from linkpace.schemas import ARRIVAL_ORDER, POSITION_FIELDS, STEP_SECONDS
from linkpace.sources.folders import Folder
from linkpace.sources.tables import BATCH_ID, Changelog
from linkpace.streaming.control import (
    COMPACT_EVERY,
    LiveTable,
    Schedule,
    start_updating,
)
from linkpace.workspace import checkpoint

_SESSION_SCHEMA = (
    "name string, start_t double, end_t double, records bigint, speed_sum double"
)
_NOT_DELETED_FILTER = "records IS NOT NULL"
_HANDOVER_SCHEMA = "name string, t double, from_link string, to_link string"
_SIGHTING_SLICE_SECONDS = 300


def get_latest_positions(records: DataFrame) -> DataFrame:
    """Return each platoon's latest record by `t`, with its `first_t` and `records` count.

    Ties go to the last record to arrive, so the input must include the message arrival columns.
    """
    value_fields = [field for field in POSITION_FIELDS if field not in ("name", "t")]
    return (
        filter_valid_platoon_records(records)
        .groupBy("name")
        .agg(
            F.max(struct("t", *ARRIVAL_ORDER, *value_fields)).alias("latest"),
            expr("min(t) AS first_t"),
            expr("count(*) AS records"),
        )
        .select("*", "latest.*")
        .select(*POSITION_FIELDS, "first_t", "records")
    )


def keep_latest_positions(
    records: DataFrame, path: str, schedule: Schedule
) -> LiveTable:
    """Start a query that upserts the latest position of every platoon in each micro-batch."""
    latest_df = get_latest_positions(records)
    return start_updating(
        latest_df,
        Changelog(records.sparkSession, path, latest_df.schema, ["name"]),
        schedule,
    )


def build_partial_sessions(records: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate moving records by platoon and `gap`-second bucket. Each group falls within one session."""
    aggregates = [
        "min(t) AS start_t",
        "max(t) AS end_t",
        "count(*) AS records",
        "sum(v) AS speed_sum",
    ]
    return (
        filter_valid_platoon_records(records)
        .filter(is_finite_positive("v"))
        .groupBy("name", coalesce(bucket_start("t", gap), col("t")).alias("slice"))
        .agg(*map(expr, aggregates))
        .drop("slice")
    )


def compute_session_updates(
    stored_df: DataFrame, partial_df: DataFrame, gap: int
) -> DataFrame:
    """Return the upserts and tombstones that merge a batch's partial sessions into the stored sessions.

    Sessions are keyed by `name` and `start_t`. A session merged into an earlier one is emitted as a tombstone
    (null `records`), which deletes its key. Unchanged sessions are omitted.
    """
    combined_df = partial_df.withColumn("stored", lit(False)).unionByName(
        stored_df.withColumn("stored", lit(True))
    )
    sessionized_df = (
        OrderedGroups.of(combined_df, ["name"], ["start_t", "stored"])
        .running("reach", "max", "end_t")
        .previous(reach_before="reach")
        .running(
            "session_start",
            "max",
            f"if(start_t - reach_before <= {gap}, NULL, start_t)",
        )
        .rows
    )
    upsert_fields = "session_start, records, speed_sum, NOT stored"
    tombstone_fields = (
        "if(stored AND start_t > session_start, start_t, NULL), NULL, NULL, true"
    )
    stack_expr = f"stack(2, {upsert_fields}, {tombstone_fields}) AS (start_t, records, speed_sum, changed)"
    return (
        sessionized_df.selectExpr("name", "end_t", stack_expr)
        .filter("start_t IS NOT NULL")
        .groupBy("name", "start_t")
        .agg(
            expr("max(end_t) AS end_t"),
            expr("sum(records) AS records"),
            expr("sum(speed_sum) AS speed_sum"),
            expr("any(changed) AS changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def keep_movement_sessions(
    records: DataFrame,
    path: str,
    schedule: Schedule,
    gap: int = 15,
    compact_every: int = COMPACT_EVERY,
) -> LiveTable:
    """Maintain each platoon's movement sessions: runs of records at most `gap` seconds apart.

    Spark's session windows need a watermark to emit changes, which would drop a late record that bridges
    two old sessions. Instead, the stored sessions serve as the state and each batch is merged into them.
    """
    table = Changelog(
        records.sparkSession,
        path,
        _SESSION_SCHEMA,
        ["name", "start_t"],
        sort_by=["end_t"],
    )

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        partial_df = checkpoint(build_partial_sessions(batch_df, gap))
        time_filter = build_time_range_filter(
            partial_df, "start_t", "end_t", margin=2 * gap
        )

        # A key's `end_t` never decreases, so if one version passes the time filter, all newer versions do too.
        def filter_merge_candidates(sessions_df: DataFrame) -> DataFrame:
            return lookup_join(
                sessions_df.filter(time_filter),
                partial_df.select("name").distinct(),
                ["name"],
                "left_semi",
            )

        return compute_session_updates(
            table.latest(filter_merge_candidates).filter(_NOT_DELETED_FILTER),
            partial_df,
            gap,
        )

    return start_updating(
        records, table, schedule, merge_batch, compact_every
    ).viewed_as(
        lambda sessions_df: sessions_df.filter(_NOT_DELETED_FILTER).selectExpr(
            "name", "start_t", "end_t", "records", "speed_sum / records AS mean_speed"
        )
    )


def find_link_handovers(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Pair a platoon's sightings (name, t, link) one step apart on different links, where at least one is new."""
    join_keys = ["name", "t"]
    combined_df = new_df.unionByName(stored_df)
    hot_keys = find_hot_keys(combined_df, join_keys)

    def join_consecutive_steps(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
        from_df = earlier_df.selectExpr(
            "name", f"t + {STEP_SECONDS} AS t", "link AS from_link"
        )
        to_df = later_df.selectExpr("name", "t", "link AS to_link")
        if hot_keys is None:
            return from_df.join(to_df, join_keys)
        # Salt each side's hot keys by link, and replicate the other side across those salts.
        shifted_hot_keys = hot_keys.withColumn("t", col("t") + STEP_SECONDS)
        from_df = with_salt(
            from_df, shifted_hot_keys, join_keys, "hash(from_link)"
        ).withColumnRenamed(SALT_COLUMN, "_from_piece")
        to_df = replicate_for_salts(
            to_df, shifted_hot_keys, join_keys
        ).withColumnRenamed(SALT_COLUMN, "_from_piece")
        to_df = with_salt(to_df, hot_keys, join_keys, "hash(to_link)")
        return replicate_for_salts(from_df, hot_keys, join_keys).join(
            to_df, [*join_keys, "_from_piece", SALT_COLUMN]
        )

    pairs_df = join_consecutive_steps(new_df, combined_df).unionByName(
        join_consecutive_steps(stored_df, new_df)
    )
    return pairs_df.filter("from_link != to_link").select(
        *join_keys, "from_link", "to_link"
    )


class _SightingStore:
    """Deduplicated sightings, partitioned as `slice=<k>/batch_id=<n>` so that reads can be pruned by time."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def around(self, df: DataFrame, before_batch_id: int) -> DataFrame:
        """Read earlier batches' sightings within one step of the times in `df`. May include extra rows."""
        bounds_df = df.selectExpr(
            f"explode(array(t - {STEP_SECONDS + 1}, t + {STEP_SECONDS})) AS t"
        )
        partitions = (
            bounds_df.select(time_partition("t", _SIGHTING_SLICE_SECONDS))
            .distinct()
            .collect()
        )
        paths = [
            (partition_dir / f"{BATCH_ID}={batch_id}").path
            for partition_dir in (
                self.folder / f"{TIME_PARTITION_COLUMN}={partition}"
                for (partition,) in partitions
            )
            for batch_id in partition_dir.numbered(BATCH_ID)
            if batch_id < before_batch_id
        ]
        return self.folder.spark.read.schema(df.schema).parquet(*paths)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's new sightings. Idempotent: a retry publishes only the missing partitions."""
        with self.folder.staging() as staging_dir:
            partitioned_df = df.select(
                "*", time_partition("t", _SIGHTING_SLICE_SECONDS)
            )
            partitioned_df.write.mode("append").partitionBy(
                TIME_PARTITION_COLUMN
            ).parquet(staging_dir.path)
            for partition in staging_dir.numbered(TIME_PARTITION_COLUMN):
                (
                    partition_dir := self.folder
                    / f"{TIME_PARTITION_COLUMN}={partition}"
                ).create()
                if not (
                    target_dir := partition_dir / f"{BATCH_ID}={batch_id}"
                ).exists():
                    (staging_dir / f"{TIME_PARTITION_COLUMN}={partition}").publish_as(
                        target_dir
                    )


def keep_link_handovers(records: DataFrame, path: str, schedule: Schedule) -> LiveTable:
    """Append each link handover once, in the batch where the second of its two sightings arrives.

    The deduplicated sightings under `path` are the only state. Each batch reads only the time partitions it needs.
    """
    spark = records.sparkSession
    columns = ["name", "t", "link"]
    sighting_store = _SightingStore(Folder(spark, f"{path}/sightings"))
    handover_table = Changelog(
        spark,
        f"{path}/handovers",
        _HANDOVER_SCHEMA,
        ["name", "t", "from_link", "to_link"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = checkpoint(batch_df.distinct())
        stored_df = sighting_store.around(distinct_df, batch_id)
        new_df = checkpoint(distinct_df.join(stored_df, columns, "left_anti"))
        sighting_store.add(new_df, batch_id)
        handover_table.append(find_link_handovers(new_df, stored_df), batch_id)

    sightings_df = (
        filter_valid_platoon_records(records)
        .filter("link IS NOT NULL")
        .select(*columns)
    )
    query = schedule.start(
        sightings_df,
        "append",
        process_batch,
        output_exists=handover_table.last_batch_id() >= 0,
    )
    return LiveTable(query, lambda: handover_table.history().drop(BATCH_ID))
