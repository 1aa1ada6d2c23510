"""Start and monitor checkpointed streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkpace.session import (
    SHUFFLE_PARTITIONS,
    get_core_count,
    on_one_machine,
    overridden,
)
from linkpace.sources.folders import Folder
from linkpace.sources.tables import Changelog, VersionedTable, discard_retried_batch

# Number of batches between changelog compactions. Limits how many folders a read of the current rows opens.
COMPACT_EVERY = 100

_POLL_SECONDS = 0.1

# The statistics have no watermark, so their state outgrows the heap on a long-running stream.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted disk, Hadoop writes its own checksums and spawns a process for each file it creates or renames.
_CHECKPOINT_ON_MOUNTED_DISK = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_STARTING = threading.Lock()

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger settings of a streaming query.

    Without `every_seconds`, the query processes the available input and terminates. With it, the query keeps
    running and triggers a micro-batch at that interval; 0 means as soon as there is input.

    `state_partitions` is the number of state store partitions. It defaults to the session's shuffle partitions,
    capped at the core count on a single machine. The first run fixes it for the lifetime of the checkpoint.
    """

    checkpoint: str
    every_seconds: float | None = None
    state_partitions: int | None = None

    def for_output(self, name: str) -> Schedule:
        """Return a copy of this schedule with a separate checkpoint subfolder for the output `name`."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self,
        stream: DataFrame,
        output_mode: str,
        sink: str | BatchWriter,
        output_exists: bool = False,
    ) -> StreamingQuery:
        """Start writing `stream` to `sink`, which is a Parquet table path or a `foreachBatch` function.

        Raise ValueError if the output exists but the checkpoint is new. Batch ids restart with every new
        checkpoint, so the output would treat the new batches as retries and skip them.
        """
        spark = stream.sparkSession
        if output_exists and not (Folder(spark, self.checkpoint) / "offsets").exists():
            raise ValueError(
                f"the output already holds rows, but {self.checkpoint} has no progress for them"
            )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.every_seconds * 1000)} milliseconds"
            )
        # A query copies the session config when it starts, so the overrides can be reverted immediately afterwards.
        with _STARTING, overridden(spark, self._settings(spark)):
            return (
                writer.foreachBatch(sink).start()
                if callable(sink)
                else writer.start(sink, format="parquet")
            )

    def _settings(self, spark: SparkSession) -> dict[str, object]:
        """Return config overrides for the query's environment. Explicit session settings take priority over defaults."""
        is_single_machine = on_one_machine(spark)
        defaults = {} if is_single_machine else dict(_STATE_ON_DISK)
        if Folder(spark, self.checkpoint).is_mounted():
            defaults |= _CHECKPOINT_ON_MOUNTED_DISK
        settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
        default_partitions = (
            min(shuffle_partitions, get_core_count(spark))
            if is_single_machine
            else shuffle_partitions
        )
        return settings | {
            SHUFFLE_PARTITIONS: self.state_partitions or default_partitions
        }


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self, stop: threading.Event | None = None) -> DataFrame:
        """Wait until the query terminates or `stop` is set, and return the table."""
        supervise([self.query], stop)
        return self.read()

    def viewed_as(self, transform: Callable[[DataFrame], DataFrame]) -> LiveTable:
        """Return a LiveTable for the same query that applies `transform` to every read."""
        return LiveTable(self.query, lambda: transform(self.read()))


def start_appending(stream: DataFrame, table: Folder, schedule: Schedule) -> LiveTable:
    """Append every row of `stream` exactly once to a Parquet table."""
    query = schedule.start(stream, "append", table.path, output_exists=table.exists())
    return LiveTable(query, lambda: table.read_parquet(stream.schema))


def start_updating(
    stream: DataFrame,
    table: Changelog,
    schedule: Schedule,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    compact_every: int = COMPACT_EVERY,
) -> LiveTable:
    """Apply `transform` to the rows that each micro-batch updated and append the result to a changelog."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            discard_retried_batch(batch_df)
        else:
            append_and_compact(table, transform(batch_df), batch_id, compact_every)

    table.check_streamable()
    return LiveTable(
        schedule.start(
            stream, "update", write_batch, output_exists=table.last_batch_id() >= 0
        ),
        table.latest,
    )


def append_and_compact(
    table: Changelog, rows: DataFrame, batch_id: int, every: int = COMPACT_EVERY
) -> None:
    """Append a micro-batch and compact once per `every` batches, so that reads stay fast as batches accumulate."""
    table.check_streamable()
    table.append(rows, batch_id)
    if (batch_id + 1) % every == 0:
        table.compact(while_read=True)


def start_incremental_aggregation(
    stream: DataFrame,
    table: VersionedTable,
    schedule: Schedule,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Incrementally maintain a mergeable summary of the whole stream in `table`.

    `summarize` aggregates a micro-batch into summary rows, and `combine` merges those with the stored ones into the
    next version. Each version records its batch id, so a retried batch is not double-counted. Only one previous
    version is retained, for in-flight reads.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = table.notes()
        summary_df = summarize(batch_df)
        if metadata.get("batch_id") == batch_id:
            discard_retried_batch(batch_df)
        else:
            table.replace(
                combine(
                    summary_df.unionByName(table.read()) if metadata else summary_df
                ),
                spare=1,
                batch_id=batch_id,
            )

    def read_summary() -> DataFrame:
        return (
            table.read()
            if table.notes()
            else summarize(stream.sparkSession.createDataFrame([], stream.schema))
        )

    return LiveTable(
        schedule.start(
            stream, "update", merge_batch, output_exists=bool(table.notes())
        ),
        read_summary,
    )


def supervise(
    queries: Iterable[StreamingQuery], stop: threading.Event | None = None
) -> None:
    """Wait until all `queries` terminate or `stop` is set. If one fails, stop the others and raise.

    `queries` may be a generator that starts them, so that a startup failure also stops the earlier ones.
    """
    with ExitStack() as stack:
        active_queries = []
        for query in queries:
            stack.callback(query.stop)
            active_queries.append(query)
        while active_queries and not (stop and stop.is_set()):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
