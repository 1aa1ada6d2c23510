"""Consume the position topic into the `raw_data`, `stats` and `window_stats` tables.

Only the `raw_data` query reads the topic. The statistics queries stream from `raw_data`, so each message is
fetched and parsed once, and all tables cover the same messages regardless of the starting offset.
There is no watermark, so late records are never dropped.
"""

import threading
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkpace.functions.codec import decode_positions
from linkpace.functions.numeric import ascending_nulls_last
from linkpace.operators.speed_stats import step_stats, window_stats
from linkpace.schemas import STEP_KEY, WINDOW_SECONDS
from linkpace.sources.mongo import MongoStore, with_document_id
from linkpace.sources.store import RAW_DATA, STATS, WINDOW_STATS, Store
from linkpace.sources.tables import Changelog
from linkpace.sources.topics import LATEST, MessageSource
from linkpace.streaming.control import (
    COMPACT_EVERY,
    LiveTable,
    Schedule,
    start_appending,
    start_updating,
    supervise,
)

CONSOLE_ROWS = 20

# Size metrics logged for the console sink's result table after each batch.
CONSOLE_LOG_SCHEMA = (
    "group_count bigint, records bigint, largest_group bigint, link_count bigint"
)


def start_raw_sink(records: DataFrame, store: Store, schedule: Schedule) -> LiveTable:
    """Append every record of a stream to `raw_data`."""
    return start_appending(records, store.raw_data, schedule.for_output(RAW_DATA))


def start_step_stats_sink(
    records: DataFrame,
    store: Store,
    schedule: Schedule,
    compact_every: int = COMPACT_EVERY,
) -> LiveTable:
    """Append to `stats` the running aggregates of each timestep and link that a batch updates."""
    return start_updating(
        step_stats(records),
        store.stats,
        schedule.for_output(STATS),
        compact_every=compact_every,
    )


def start_window_stats_sink(
    records: DataFrame,
    store: Store,
    schedule: Schedule,
    window_seconds: int = WINDOW_SECONDS,
    compact_every: int = COMPACT_EVERY,
) -> LiveTable:
    """Append to `window_stats` the running aggregates of each window and link that a batch updates."""
    windows_df = window_stats(records, window_seconds)
    return start_updating(
        windows_df,
        store.window_stats,
        schedule.for_output(WINDOW_STATS),
        compact_every=compact_every,
    )


def start_console_sink(
    records: DataFrame, schedule: Schedule, log: Changelog | None = None
) -> StreamingQuery:
    """Compute the step statistics in complete mode and print the first rows after every batch.

    Spark's console sink would collect the whole table to the driver to print a few rows; here only the
    printed rows leave the executors. If `log` is given, each result table's size metrics are appended to it.
    """

    def show(stats_df: DataFrame) -> None:
        stats_df.orderBy(*ascending_nulls_last(*STEP_KEY)).show(
            CONSOLE_ROWS, truncate=False
        )

    def write_batch(stats_df: DataFrame, batch_id: int) -> None:
        if log is None:
            show(stats_df)
            return
        stats_df.persist()
        try:
            log.append(_summarize_table_size(stats_df), batch_id)
            show(stats_df)
        finally:
            stats_df.unpersist()

    has_logged_batches = log is not None and log.last_batch_id() >= 0
    return schedule.for_output("console").start(
        step_stats(records), "complete", write_batch, output_exists=has_logged_batches
    )


def _summarize_table_size(stats_df: DataFrame) -> DataFrame:
    return stats_df.selectExpr(
        "count(*) AS group_count",
        "sum(vcount) AS records",
        "max(vcount) AS largest_group",
        "count(DISTINCT link) AS link_count",
    )


def start_mongo_sink(
    stream: DataFrame, collection: str, mongo: MongoStore, schedule: Schedule
) -> StreamingQuery:
    """Replicate the stream of a stored table to a MongoDB collection."""
    documents = with_document_id(stream)
    return schedule.for_output(f"mongo_{collection}").start(
        documents, "append", lambda batch_df, _: mongo.write(collection, batch_df)
    )


@dataclass(frozen=True)
class Consumer:
    """Keeps a store up to date from a topic. A restart resumes from the checkpoints."""

    topic: MessageSource
    store: Store
    schedule: Schedule
    start: str = LATEST
    window_seconds: int = WINDOW_SECONDS
    console: bool = False
    mongo: MongoStore | None = None
    compact_every: int = COMPACT_EVERY

    def run(self, stop: threading.Event | None = None) -> None:
        """Consume until all queries terminate or `stop` is set. If any sink fails, the whole job fails.

        A store whose statistics were backfilled is rejected before anything is written.
        """
        for table in self.store.statistics.values():
            table.check_streamable()
        stages = (self._ingesting(), self._aggregating(), self._copying())
        if self.schedule.every_seconds is None:
            # An `availableNow` query processes only the input present at its start, so the stages run sequentially.
            for stage in stages:
                supervise(stage, stop)
        else:
            supervise(chain(*stages), stop)

    def start_ingest(self) -> LiveTable:
        """Start only the ingestion stage, from the topic to `raw_data`."""
        messages = self.topic.read_stream(self.schedule.checkpoint, self.start)
        return start_raw_sink(decode_positions(messages), self.store, self.schedule)

    def _ingesting(self) -> Iterator[StreamingQuery]:
        yield self.start_ingest().query

    def _aggregating(self) -> Iterator[StreamingQuery]:
        records = self.store.raw_stream()
        yield start_step_stats_sink(
            records, self.store, self.schedule, self.compact_every
        ).query
        yield start_window_stats_sink(
            records, self.store, self.schedule, self.window_seconds, self.compact_every
        ).query
        if self.console:
            yield start_console_sink(records, self.schedule)

    def _copying(self) -> Iterator[StreamingQuery]:
        if self.mongo is None:
            return
        yield start_mongo_sink(
            self.store.raw_stream(), RAW_DATA, self.mongo, self.schedule
        )
        for name, table in self.store.statistics.items():
            yield start_mongo_sink(
                table.history_stream(), name, self.mongo, self.schedule
            )
