"""Streaming deduplication that counts each record once, however often or late its duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from linkpace.functions.measures import (
    merge_partial_aggregates,
    finalize_speed_aggregates,
    partial_speed_aggregates,
)
from linkpace.operators.speed_stats import to_summary_columns
from linkpace.sources.tables import VersionedTable
from linkpace.streaming.control import (
    LiveTable,
    Schedule,
    start_incremental_aggregation,
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first occurs. Requires update mode.

    A streaming `dropDuplicates` shuffles all duplicates of a row to one task. An aggregation combines them before
    the shuffle instead; a row is new if its first and latest batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def keep_distinct_summary(
    records: DataFrame, path: str, schedule: Schedule
) -> LiveTable:
    """Maintain a per-link summary of deduplicated records by merging in the partial aggregates of each batch."""
    live_totals = start_incremental_aggregation(
        deduplicate_stream(records),
        VersionedTable(records.sparkSession, path),
        schedule,
        summarize=lambda batch_df: batch_df.groupBy("link").agg(
            *partial_speed_aggregates()
        ),
        combine=lambda partials_df: partials_df.groupBy("link").agg(
            *merge_partial_aggregates()
        ),
    )
    return live_totals.viewed_as(
        lambda totals_df: to_summary_columns(
            totals_df.select("link", *finalize_speed_aggregates())
        )
    )
