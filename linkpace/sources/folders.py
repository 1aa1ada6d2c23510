"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkpace.session import get_shuffle_partitions

_BATCH_BYTES_PER_TASK = 256 * 2**20


def get_batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that split a backlog into micro-batches sized to the cluster."""
    return {
        "maxBytesPerTrigger": str(get_shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK)
    }


class Folder:
    """A path on HDFS, cloud storage or local disk, with file system operations that Spark's writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether this path is on a locally mounted file system rather than HDFS or cloud storage."""
        return self._file_system.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, fetched in bulk to avoid a JVM round trip per entry."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def numbered(self, partition_column: str) -> list[int]:
        """Return the integer values of the `<partition_column>=<value>` subdirectories in ascending order."""
        prefix = f"{partition_column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def part_files(self) -> list[Folder]:
        """Return the Spark part files in this directory, ordered by task index."""
        part_names = (name for name in self.names() if name.startswith("part-"))
        return [
            self / name
            for name in sorted(part_names, key=lambda name: len(name.split("-")[1]))
        ]

    def modified_at(self) -> int:
        """Return this file's modification time in milliseconds since the epoch."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def set_modified_at(self, timestamp_ms: int) -> None:
        """Set this file's modification time, which determines its processing order in file streams."""
        self._file_system.setTimes(self._hadoop_path, timestamp_ms, -1)

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read this directory as Parquet, returning an empty DataFrame if nothing has been written yet."""
        return self.spark.read.schema(schema).parquet(
            *([self.path] if self.exists() else [])
        )

    def stream_parquet(self, schema: StructType | str, **options: bool) -> DataFrame:
        """Read existing and newly added Parquet files in this directory as a stream."""
        reader = self.spark.readStream.schema(schema).options(
            **get_batch_limit_options(self.spark), **options
        )
        return reader.parquet(self.path)

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this directory, failing if it already exists."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new staging subdirectory that readers ignore, and delete whatever remains of it on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        staging_dir.create()
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def publish_as(self, target: Folder) -> None:
        """Rename this directory to `target` so that its files become visible to readers atomically."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"cannot publish {target.path}; is another job writing there?"
            )

    def remove(self) -> None:
        """Recursively delete a directory created by this application."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._file_system.deleteOnExit(self._hadoop_path)
