"""Parquet tables whose writes can be retried after a failure without losing or duplicating rows.

Every write goes to a hidden staging folder and is then renamed into place, and published files are immutable. Like
Spark's streaming checkpoints, this needs a file system with atomic renames and a single writer per table.

Superseded data is removed from the table, so any Parquet reader can open its folder. It is deleted only if this
application wrote it. Data from an earlier run is archived under `_superseded`, which readers skip.
"""

import json
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, regexp_extract
from pyspark.sql.types import LongType, StructField, StructType

from linkpace.functions.numeric import (
    TIME_PARTITION_COLUMN,
    ascending_nulls_last,
    time_partition,
)
from linkpace.operators.limits import MAX_LIMIT
from linkpace.sources.folders import Folder
from linkpace.workspace import materialize

BATCH_ID = "batch_id"
ROWS_DROPPED = "rows_dropped"

_NOTES_FILE = "_notes.json"
_SUPERSEDED = "_superseded"
_HISTORY = "_history"
_SLICE_SECONDS = 900

# A base snapshot row's original batch id, stored under another name to avoid clashing with the partition column.
_WRITTEN_IN = "written_in"


def with_batch_id(schema: StructType) -> StructType:
    """Return `schema` with the `batch_id` column that stored changelog rows have."""
    return StructType([*schema, StructField(BATCH_ID, LongType())])


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `batch_id` per key. `aggregates` are computed over all of a key's rows."""
    # A key has one row per batch, so each column can be selected independently in a hash aggregate.
    latest_values = {
        name: max_by(name, BATCH_ID) for name in rows.columns if name not in keys
    }
    return rows.groupBy(*keys).agg(
        *[column.alias(name) for name, column in (latest_values | aggregates).items()]
    )


def discard_retried_batch(batch_df: DataFrame) -> None:
    """Write an already stored micro-batch to the noop sink. It must still run for the stream's state to be saved."""
    batch_df.write.format("noop").mode("append").save()


class VersionedTable:
    """A table that is fully replaced on each write. The highest `version=<n>` folder is the current version."""

    _prefix = "version="

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def versions(self) -> list[int]:
        """Return the version numbers in the table's folder, in ascending order."""
        names = self.folder.names()
        return sorted(
            int(name.removeprefix(self._prefix))
            for name in names
            if name.startswith(self._prefix)
        )

    def version(self) -> int:
        """Return the current version number, starting at 1, or 0 if there is none."""
        return max(self.versions(), default=0)

    def version_folder(self, version: int) -> Folder:
        """Return the folder that stores a version."""
        return self.folder / f"{self._prefix}{version}"

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the metadata of a version, by default the current one; empty if there is no version."""
        version = self.version() if version is None else version
        return (
            json.loads(self.version_folder(version).read_text(_NOTES_FILE))
            if version
            else {}
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the current one."""
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        schema = StructType.fromJson(self.notes(version)["schema"])
        return self.version_folder(version).read_parquet(schema).select(*schema.names)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        spare: int = 0,
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as stored. See `retire_earlier` for `spare`."""
        version = self.publish(rows, partition_by, **metadata)
        self.retire_earlier(spare)
        return (
            self.version_folder(version).read_parquet(rows.schema).select(*rows.columns)
        )

    def publish(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> int:
        """Write `rows` as the next version and return its number. Earlier versions stay in place."""
        version = self.version() + 1
        metadata |= {
            "schema": rows.schema.jsonValue(),
            "application": self._application(),
        }
        with self.folder.staging() as staging_dir:
            rows.write.mode("append").partitionBy(*partition_by).parquet(
                staging_dir.path
            )
            staging_dir.write_text(_NOTES_FILE, json.dumps(metadata))
            staging_dir.publish_as(self.version_folder(version))
        return version

    def retire_earlier(self, spare: int = 0) -> None:
        """Remove earlier versions from the table, retaining the latest `spare` of them for in-flight reads."""
        for version in self.versions()[: -1 - spare]:
            self.retire(version)

    def retire(self, version: int, partition: str = "") -> None:
        """Delete or archive a version or one of its partitions. Skip folders without metadata, which are not ours."""
        version_dir = self.version_folder(version)
        if not (version_dir / _NOTES_FILE).exists():
            return
        if self.notes(version).get("application") == self._application():
            (version_dir / partition).remove()
        else:
            (archive_dir := self.folder / _SUPERSEDED).create()
            (version_dir / partition).publish_as(
                archive_dir / f"{self._prefix}{version}.{partition}".rstrip(".")
            )

    def _application(self) -> str:
        return self.folder.spark.sparkContext.applicationId


class SlicedTable:
    """A table partitioned by time. An update reads and rewrites only the affected partitions (slices).

    Those partitions are published together as the next version, whose metadata lists the loads merged so far and
    the earlier versions that hold the other partitions. `time_column` must be part of the merge key.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str):
        self.versions = VersionedTable(spark, path)
        self._slice = time_partition(time_column, _SLICE_SECONDS)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current table, or only the given `partitions`."""
        metadata, version_map = self._current()
        if not metadata:
            raise FileNotFoundError(
                f"nothing has been merged into {self.versions.folder.path}"
            )
        selected = [
            partition
            for partition in version_map
            if partitions is None or partition in partitions
        ]
        paths = [
            (
                self.versions.version_folder(version_map[partition])
                / f"{TIME_PARTITION_COLUMN}={partition}"
            ).path
            for partition in selected
        ]
        reader = self.versions.folder.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        )
        return reader.parquet(*paths).drop(TIME_PARTITION_COLUMN)

    def slices_of(self, rows: DataFrame) -> set[int]:
        """Return the time partitions that `rows` belong to."""
        return {
            partition for (partition,) in rows.select(self._slice).distinct().collect()
        }

    def merge(
        self, load_id: str, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge `rows` with the stored rows of their partitions using `merge_fn`, and return the full stored table.

        `merge_fn` receives the union of both with an `is_new` flag. An already merged `load_id` is a no-op.
        """
        metadata, version_map = self._current()
        merged_load_ids = metadata.get("loads", [])
        affected_partitions = set()
        if load_id not in merged_load_ids:
            combined_df = rows.withColumn("is_new", lit(True))
            if version_map:
                combined_df = materialize(combined_df)
                affected_partitions = self.slices_of(combined_df)
                combined_df = combined_df.unionByName(
                    self.read(affected_partitions).select(
                        *rows.columns, lit(False).alias("is_new")
                    )
                )
            self.rewrite(
                affected_partitions,
                merge_fn(combined_df),
                loads=[*merged_load_ids, load_id],
            )
        return self.read()

    def rewrite(
        self, partitions: Collection[int], rows: DataFrame, **metadata: Any
    ) -> None:
        """Atomically overwrite `partitions` with `rows` and add `metadata` to the table's metadata."""
        previous_metadata, version_map = self._current()
        unchanged = [
            (partition, version)
            for partition, version in version_map.items()
            if partition not in partitions
        ]
        self.versions.publish(
            rows.select("*", self._slice),
            [TIME_PARTITION_COLUMN],
            **(previous_metadata | metadata | {"earlier": unchanged}),
        )
        self.retire_unused()

    def retire_unused(self) -> None:
        """Remove the partitions that later versions have replaced or emptied."""
        _, version_map = self._current()
        for version in self.versions.versions()[:-1]:
            if version not in version_map.values():
                self.versions.retire(version)
            for partition in self.versions.version_folder(version).numbered(
                TIME_PARTITION_COLUMN
            ):
                if version_map.get(partition) != version:
                    self.versions.retire(
                        version, f"{TIME_PARTITION_COLUMN}={partition}"
                    )

    def _current(self) -> tuple[dict[str, Any], dict[int, int]]:
        """Return the latest metadata and a map from each partition to the version that holds it."""
        version = self.versions.version()
        metadata = self.versions.notes(version)
        latest_partitions = self.versions.version_folder(version).numbered(
            TIME_PARTITION_COLUMN
        )
        return metadata, dict(metadata.get("earlier", [])) | dict.fromkeys(
            latest_partitions, version
        )


class _ChangelogBase(VersionedTable):
    """The base snapshot of a changelog. Other readers see its versions as batches with negative ids."""

    _prefix = f"{BATCH_ID}=-"


class Changelog:
    """A keyed table to which each micro-batch appends the rows it changed, as `batch_id=<n>`.

    A key's current row is the one with the highest batch id. Compaction and backfills write a base snapshot with a
    negative id, which supersedes all batches so far; those move to `_history`. Each file is sorted by the `sort_by`
    expressions, so that filters on those columns can use Parquet statistics to skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = tuple(keys)
        self.sort_by = tuple(sort_by)
        self.base = _ChangelogBase(spark, path)

    def last_batch_id(self) -> int:
        """Return the id of the latest appended batch, or -1 if there is none."""
        _, last_covered_id, batch_ids = self._extent()
        return max(batch_ids, default=last_covered_id)

    def holds(self, batch_id: int) -> bool:
        """Return whether this batch has already been appended."""
        return any(
            _get_batch_folder(parent_dir, batch_id).exists()
            for parent_dir in (self.folder, self.folder / _HISTORY)
        )

    def check_streamable(self) -> None:
        """Raise ValueError if the table was backfilled: a stream's running totals would silently overwrite it."""
        if self.base.notes().get("replaced"):
            raise ValueError(
                f"{self.folder.path} was backfilled, so no stream can add to it; choose a new store"
            )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch with one row per key. Suitable for `foreachBatch`."""
        if self.holds(batch_id):
            discard_retried_batch(rows)
            return
        with self.folder.staging() as staging_dir:
            self._sorted(rows).write.mode("append").parquet(staging_dir.path)
            staging_dir.publish_as(_get_batch_folder(self.folder, batch_id))

    def history(self) -> DataFrame:
        """Return every appended row with its `batch_id`, including superseded rows."""
        schema = with_batch_id(self.schema)
        recent_df = self.folder.read_parquet(schema).filter(col(BATCH_ID) >= 0)
        return recent_df.unionByName((self.folder / _HISTORY).read_parquet(schema))

    def history_stream(self) -> DataFrame:
        """Stream the appended rows at least once. A batch that moves to `_history` may be read twice."""
        self.folder.create()
        batch_glob = self.folder / f"{{{BATCH_ID}=[0-9]*,{_HISTORY}/*}}"
        rows = batch_glob.stream_parquet(
            self.schema, recursiveFileLookup=True, ignoreMissingFiles=True
        )
        batch_id = regexp_extract(
            "_metadata.file_path", f"{BATCH_ID}=([0-9]+)/[^/]+$", 1
        )
        return rows.withColumn(BATCH_ID, batch_id.cast("long"))

    def latest(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        first: int | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to the `first` keys in ascending order.

        `prefilter` filters the stored rows before the shuffle. Whenever it keeps a row, it must keep the
        newer rows of that key too.
        """
        base_version, _, batch_ids = self._extent()
        rows = self._rows(base_version, batch_ids)
        num_folders = len(batch_ids) + bool(base_version)
        if prefilter:
            rows = prefilter(rows)
        elif (
            first
            and first <= MAX_LIMIT
            and (
                key_upper_bound := self.base.notes(base_version).get("first_keys_reach")
            )
            is not None
        ):
            rows = rows.filter(col(self.keys[0]) <= key_upper_bound)

        def limit_to_first_keys(df: DataFrame, rows_per_key: int) -> DataFrame:
            return (
                df
                if first is None
                else df.orderBy(*ascending_nulls_last(*self.keys)).limit(
                    first * rows_per_key
                )
            )

        # A key has at most one row per folder, so the rows of the first keys can be found without a shuffle.
        latest_df = (
            get_latest_rows(limit_to_first_keys(rows, num_folders), self.keys)
            if num_folders > 1
            else rows
        )
        return limit_to_first_keys(latest_df, 1).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the current contents with `rows`, which must have one row per key."""
        last_batch_id = self.last_batch_id()
        metadata_columns = [f"{last_batch_id}L AS {BATCH_ID}", f"0L AS {ROWS_DROPPED}"]
        self._rebase(
            rows.selectExpr(*self.schema.names, *metadata_columns),
            through=last_batch_id,
            replaced=True,
        )
        self._tidy(spare=0)

    def compact(self, while_read: bool = False) -> DataFrame:
        """Compact all batches into the base snapshot, so that readers scan one row per key, and return it.

        Each row keeps its `batch_id`, and `rows_dropped` counts the older rows that it superseded. With
        `while_read`, the input files stay in place until the next compaction, so that in-flight reads can finish.
        """
        base_version, _, batch_ids = self._extent()
        if batch_ids:
            superseded_count = expr(f"sum({ROWS_DROPPED} + 1) - 1")
            compacted_df = get_latest_rows(
                self._rows(base_version, batch_ids),
                self.keys,
                rows_dropped=superseded_count,
            )
            # Later batches never delete keys, so the current upper bound stays valid for lookups of the first keys.
            first_keys = self.latest(first=MAX_LIMIT).select(self.keys[0]).collect()
            key_upper_bound = (
                first_keys[-1][0] if len(first_keys) == MAX_LIMIT else None
            )
            replaced = self.base.notes(base_version).get("replaced", False)
            base_version = self._rebase(
                compacted_df,
                through=batch_ids[-1],
                replaced=replaced,
                first_keys_reach=key_upper_bound,
            )
        self._tidy(spare=int(while_read))
        return self._rows(base_version, [])

    def _rebase(self, rows: DataFrame, **metadata: Any) -> int:
        return self.base.publish(
            self._sorted(rows).withColumnRenamed(BATCH_ID, _WRITTEN_IN), **metadata
        )

    def _tidy(self, spare: int) -> None:
        """Remove all but `spare` earlier snapshots, and move batches covered by all remaining ones to `_history`."""
        self.base.retire_earlier(spare)
        base_versions = self.base.versions()
        last_covered_id = (
            self.base.notes(base_versions[0])["through"]
            if len(base_versions) > spare
            else -1
        )
        for batch_id in self.folder.numbered(BATCH_ID):
            if 0 <= batch_id <= last_covered_id:
                (self.folder / _HISTORY).create()
                _get_batch_folder(self.folder, batch_id).publish_as(
                    _get_batch_folder(self.folder / _HISTORY, batch_id)
                )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return (
            rows.sortWithinPartitions(*map(expr, self.sort_by))
            if self.sort_by
            else rows
        )

    def _extent(self) -> tuple[int, int, list[int]]:
        """Return the base snapshot version (or 0), the last batch id it covers (or -1), and the later batch ids."""
        base_version = self.base.version()
        last_covered_id = self.base.notes(base_version).get("through", -1)
        return (
            base_version,
            last_covered_id,
            [
                batch_id
                for batch_id in self.folder.numbered(BATCH_ID)
                if batch_id > last_covered_id
            ],
        )

    def _rows(self, base_version: int, batch_ids: Sequence[int]) -> DataFrame:
        """Read a base snapshot and the given batches without listing any other folder."""
        reader = self.folder.spark.read.schema(with_batch_id(self.schema))
        if batch_ids:
            reader = reader.option("basePath", self.folder.path)
        batches_df = reader.parquet(
            *[_get_batch_folder(self.folder, batch_id).path for batch_id in batch_ids]
        )
        batches_df = batches_df.withColumn(ROWS_DROPPED, expr("0L"))
        if not base_version:
            return batches_df
        base_df = self.base.read(base_version).withColumnRenamed(_WRITTEN_IN, BATCH_ID)
        return base_df.unionByName(batches_df) if batch_ids else base_df


def _get_batch_folder(parent_dir: Folder, batch_id: int) -> Folder:
    return parent_dir / f"{BATCH_ID}={batch_id}"
