"""Defaults and helpers shared by several jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from linkpace.sources.store import Store
from linkpace.sources.tables import BATCH_ID, VersionedTable
from linkpace.sources.topics import CaptureTopic, FolderTopic
from linkpace.streaming.control import Schedule
from linkpace.workspace import new_scratch_path

# Default link for jobs that analyse a single link.
BRIDGE_LINK = "K0Q0"

# Broker timestamps in the captured topic: the actual start of the live run and the later batch boundaries.
LIVE_START = datetime(2025, 3, 10, 8, 0, tzinfo=UTC)
BATCH_CUTS = tuple(LIVE_START.replace(minute=minute) for minute in (3, 6, 9))


class OutputLayout:
    """The layout of a job's output directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.root = output_dir or new_scratch_path(spark, "output")
        self.checkpoint = self.path("checkpoint")

    def path(self, name: str) -> str:
        """Return the path of the output called `name`."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> VersionedTable:
        """Return a versioned table that each run overwrites."""
        return VersionedTable(self.spark, self.path(name))

    def store(self) -> Store:
        """Return the store containing the consumer's tables."""
        return Store(self.spark, self.path("store"))

    def until_done(self) -> Schedule:
        """Return a schedule that processes all available input and then stops."""
        return Schedule(self.checkpoint)

    def continuously(self) -> Schedule:
        """Return a schedule that processes input as it arrives, until stopped."""
        return Schedule(self.checkpoint, every_seconds=0)

    def json_topic(self) -> FolderTopic:
        """Return a new, empty topic for encoded records."""
        return FolderTopic(self.spark, self._unused("topic"))

    def capture_topic(self) -> CaptureTopic:
        """Return a new, empty topic for captured messages."""
        return CaptureTopic(self.spark, self._unused("topic"))

    def _unused(self, name: str) -> str:
        if self.table(name).folder.exists():
            raise FileExistsError(
                f"{self.path(name)} holds an earlier run; choose a new output folder"
            )
        return self.path(name)


def batch_period(periods: Sequence[int]) -> Column:
    """Map a stored row's batch ID to its arrival period, using the `periods` returned by `replay_capture`."""
    return lit(list(periods)).cast("array<int>")[col(BATCH_ID).cast("int")]
