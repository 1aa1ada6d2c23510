"""Topics for position messages, backed by Kafka or by a folder."""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import ClassVar, NamedTuple, Protocol

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from linkpace import schemas
from linkpace.session import get_core_count, get_shuffle_partitions
from linkpace.sources.folders import Folder, get_batch_limit_options
from linkpace.workspace import get_shared_folder

LATEST = "latest"
EARLIEST = "earliest"

# The column that groups messages into releases, which are batches that are sent together.
RELEASE = "release"

_SEGMENT = "segment"

_BATCH_MESSAGES_PER_TASK = 2_000_000


class TopicUnavailableError(RuntimeError):
    """Raised when the topic is not writable. No messages were sent."""


class Release(NamedTuple):
    """A batch of staged messages that is ready to be published to a topic."""

    number: int
    send: Callable[[], None]


class MessageSource(Protocol):
    """A source of messages that a consumer can subscribe to."""

    def read_stream(self, checkpoint: str, start: str = LATEST) -> DataFrame:
        """Read the messages as a stream. `start` applies only if `checkpoint` has no saved progress."""


class Topic(MessageSource, Protocol):
    """An append-only sequence of unkeyed messages, each with a `value`."""

    def check_writable(self) -> None:
        """Raise TopicUnavailableError if publishing would fail. Sends no messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish all `messages` in a single batch."""

    def staged(self, messages: DataFrame) -> AbstractContextManager[list[Release]]:
        """Partition `messages` by `release` in one pass and stage them to be sent one release at a time."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""


@dataclass(frozen=True)
class FinishedCapture:
    """A bounded stream of captured messages, read in place."""

    stream: DataFrame

    def read_stream(self, checkpoint: str, start: str = LATEST) -> DataFrame:
        if start != EARLIEST:
            raise ValueError(
                f"a finished capture has nothing after its end; start at {EARLIEST!r}"
            )
        return self.stream


def _validate_start(start: str) -> str:
    if start not in (LATEST, EARLIEST):
        raise ValueError(f"start must be {LATEST!r} or {EARLIEST!r}, not {start!r}")
    return start


@contextmanager
def _wrap_write_errors(topic: str) -> Iterator[None]:
    try:
        yield
    except (OSError, Py4JError, PySparkException) as error:
        raise TopicUnavailableError(f"cannot write to topic {topic}") from error


class FolderTopic:
    """A topic stored as JSON Lines files. Each write is published atomically as the next `segment=<n>` subfolder.

    `options` are passed to the stream reader; for example, `maxBytesPerTrigger` limits the micro-batch size.
    """

    file_format = "text"
    schema = "value string"

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.options = dict(options or {})

    def check_writable(self) -> None:
        with _wrap_write_errors(self.folder.path), self.folder.staging() as staging_dir:
            staging_dir.write_text("probe", "")

    def publish(self, messages: DataFrame) -> None:
        with self.folder.staging() as staging_dir:
            messages.write.format(self.file_format).mode("append").save(
                staging_dir.path
            )
            self._append(staging_dir, self._next_segment())

    @contextmanager
    def staged(self, messages: DataFrame) -> Iterator[list[Release]]:
        with self.folder.staging() as staging_dir:
            messages.write.format(self.file_format).mode("append").partitionBy(
                RELEASE
            ).save(staging_dir.path)
            segment_ids = count(self._next_segment())

            def send(release_id: int) -> None:
                self._append(staging_dir / f"{RELEASE}={release_id}", next(segment_ids))

            yield [
                Release(release_id, partial(send, release_id))
                for release_id in staging_dir.numbered(RELEASE)
            ]

    def read(self) -> DataFrame:
        paths = [self.folder.path] if self.folder.exists() else []
        return (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .load(paths)
            .drop(_SEGMENT)
        )

    def read_stream(self, checkpoint: str, start: str = LATEST) -> DataFrame:
        self.folder.create()
        start_segment = self._first_segment(
            Folder(self.spark, checkpoint), _validate_start(start)
        )
        reader = self.spark.readStream.format(self.file_format).options(**self.options)
        stream = reader.schema(f"{self.schema}, {_SEGMENT} bigint").load(
            self.folder.path
        )
        return self._as_messages(stream.filter(f"{_SEGMENT} >= {start_segment}"))

    @staticmethod
    def _as_messages(df: DataFrame) -> DataFrame:
        """Convert text lines to the message schema. Lines have no offset, so the segment id is used instead."""
        return df.selectExpr(
            f"{_SEGMENT} AS msg_offset",
            "0L AS msg_partition",
            "current_timestamp() AS arrived_at",
            "value",
        )

    def _append(self, staging_dir: Folder, segment_id: int) -> None:
        """Publish a segment. File modification times must strictly increase, as streams read a backlog in that order."""
        previous_mtimes = [
            file.modified_at()
            for file in self._segment(segment_id - 1).part_files()[-1:]
        ]
        for mtime_ms, file in enumerate(
            staging_dir.part_files(),
            max([time.time_ns() // 10**6, *previous_mtimes]) + 1,
        ):
            file.set_modified_at(mtime_ms)
        staging_dir.publish_as(self._segment(segment_id))

    def _first_segment(self, checkpoint: Folder, start: str) -> int:
        """Return the consumer's starting segment. It is saved in the checkpoint, so a restart skips no new messages."""
        marker_dir = checkpoint / "topic_start"
        if not marker_dir.numbered(_SEGMENT):
            (
                marker_dir
                / f"{_SEGMENT}={self._next_segment() if start == LATEST else 0}"
            ).create()
        return marker_dir.numbered(_SEGMENT)[0]

    def _next_segment(self) -> int:
        return max(self.folder.numbered(_SEGMENT), default=-1) + 1

    def _segment(self, segment_id: int) -> Folder:
        return self.folder / f"{_SEGMENT}={segment_id:09d}"


class CaptureTopic(FolderTopic):
    """A Parquet folder topic that preserves arbitrary bytes and each message's partition, offset and arrival time."""

    file_format = "parquet"
    schema = schemas.MESSAGE_SCHEMA

    @staticmethod
    def _as_messages(df: DataFrame) -> DataFrame:
        return df.drop(_SEGMENT)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires the spark-sql-kafka connector.

    Spark's Kafka writes are at-least-once, so a retried task may send duplicate messages.
    """

    connector: ClassVar[str] = "kafka"

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def check_writable(self) -> None:
        with _wrap_write_errors(f"{self.name} at {self.bootstrap_servers}"):
            self.read().isEmpty()

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select("value").write.format(self.connector)
        writer.options(**self._options(topic=self.name)).save(mode="append")

    @contextmanager
    def staged(self, messages: DataFrame) -> Iterator[list[Release]]:
        with Folder(self.spark, get_shared_folder(self.spark)).staging() as staging_dir:
            messages.write.mode("append").partitionBy(RELEASE).parquet(staging_dir.path)
            schema = messages.select("value").schema

            def send(release_id: int) -> None:
                self.publish(
                    (staging_dir / f"{RELEASE}={release_id}").read_parquet(schema)
                )

            yield [
                Release(release_id, partial(send, release_id))
                for release_id in staging_dir.numbered(RELEASE)
            ]

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.connector)
        return self._as_messages(
            reader.options(**self._options(subscribe=self.name)).load()
        )

    def read_stream(self, checkpoint: str, start: str = LATEST) -> DataFrame:
        options = self._options(
            subscribe=self.name, startingOffsets=_validate_start(start)
        )
        return self._as_messages(
            self.spark.readStream.format(self.connector).options(**options).load()
        )

    def _options(self, **options: str) -> dict[str, str]:
        return {
            **self.options,
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **options,
        }

    @staticmethod
    def _as_messages(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "offset AS msg_offset",
            "bigint(partition) AS msg_partition",
            "timestamp AS arrived_at",
            "value",
        )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a Kafka topic for `kafka://<servers>/<name>`, or a folder topic for any other path.

    The micro-batch size is limited, and a high-volume Kafka partition is split across several tasks.
    """
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location, get_batch_limit_options(spark))
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://<servers>/<name>, not {location!r}")
    options = {
        "minPartitions": str(get_core_count(spark)),
        "maxOffsetsPerTrigger": str(
            get_shuffle_partitions(spark) * _BATCH_MESSAGES_PER_TASK
        ),
    }
    return KafkaTopic(spark, servers, name, options)
