"""Alternatives to the consumer's speed windows: finalized tumbling windows with bounded state, and sliding windows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit

from linkpace.functions.measures import (
    merge_partial_aggregates,
    finalize_speed_aggregates,
    partial_speed_aggregates,
)
from linkpace.functions.numeric import is_finite, time_bucket
from linkpace.schemas import WINDOW_KEY, WINDOW_SECONDS, WINDOW_STATS_SCHEMA
from linkpace.sources.tables import Changelog, VersionedTable
from linkpace.streaming.control import LiveTable, Schedule, start_updating
from linkpace.workspace import checkpoint


def keep_closed_windows(
    records: DataFrame,
    path: str,
    schedule: Schedule,
    width: int = WINDOW_SECONDS,
    max_lateness: int = 60,
) -> LiveTable:
    """Append each window once, when event time is `max_lateness` seconds past its end, and evict its state.

    Late records are included unless their window has already been emitted. Spark's watermark needs a timestamp,
    which cannot represent every event time, so open-window aggregates live in a small state table under `_open`.
    An event time that overflows a bigint has no window, but still closes earlier windows.
    """
    output_table = Changelog(
        records.sparkSession, path, WINDOW_STATS_SCHEMA, WINDOW_KEY
    )
    state_table = VersionedTable(records.sparkSession, f"{path}/_open")
    closing_t = col("window_start") + width + max_lateness

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = state_table.notes()
        max_event_time = metadata.get("reached_t", -math.inf)
        if metadata.get("batch_id") != batch_id:
            partial_df = checkpoint(
                batch_df.groupBy(time_bucket(width), "link").agg(
                    *partial_speed_aggregates(), F.max("t").alias("t")
                )
            )
            combined_df = (
                partial_df.drop("t").unionByName(state_table.read())
                if metadata
                else partial_df
            )
            totals_df = (
                combined_df.filter(closing_t > max_event_time)
                .groupBy(*WINDOW_KEY)
                .agg(*merge_partial_aggregates())
            )
            max_event_time = partial_df.agg(
                greatest(F.max("t"), lit(max_event_time))
            ).first()[0]
            state_table.replace(totals_df, batch_id=batch_id, reached_t=max_event_time)
        output_table.append(
            state_table.read()
            .filter(closing_t <= max_event_time)
            .select(*WINDOW_KEY, *finalize_speed_aggregates()),
            batch_id,
        )

    query = schedule.start(
        records.filter(is_finite("t", "v")),
        "append",
        process_batch,
        output_exists=bool(state_table.notes()),
    )
    return LiveTable(
        query, lambda: output_table.history().select(*output_table.schema.names)
    )


def compute_sliding_speeds(
    records: DataFrame, width: int = 120, slide: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute speed count, mean and range per link over `width`-second windows sliding every `slide` seconds."""
    if width < slide or width % slide:
        raise ValueError("width must be a multiple of slide")
    window_starts = expr(
        f"explode(sequence(window_start - {width - slide}, window_start, {slide}))"
    )
    return (
        records.filter(is_finite("t", "v") & isnotnull("link"))
        .select(time_bucket(slide), "link", "v")
        .select(window_starts.alias("window_start"), "link", "v")
        .groupBy(*WINDOW_KEY)
        .agg(
            expr("count(*) AS vcount"),
            expr("avg(v) AS vspeed"),
            expr("max(v) - min(v) AS speed_range"),
        )
    )


def keep_sliding_speeds(
    records: DataFrame,
    path: str,
    schedule: Schedule,
    width: int = 120,
    slide: int = WINDOW_SECONDS,
) -> LiveTable:
    """Upsert the sliding windows updated by each batch. Records are included however late they arrive."""
    speeds_df = compute_sliding_speeds(records, width, slide)
    return start_updating(
        speeds_df,
        Changelog(records.sparkSession, path, speeds_df.schema, WINDOW_KEY),
        schedule,
    )
