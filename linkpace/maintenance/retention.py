"""Delete records from a store, either to expire old data or to retract data sent in error."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from linkpace.functions.codec import decode_positions
from linkpace.functions.measures import (
    merge_partial_aggregates,
    finalize_speed_aggregates,
    partial_speed_aggregates,
)
from linkpace.functions.numeric import is_finite
from linkpace.operators.speed_stats import step_stats, window_stats
from linkpace.schemas import POSITION_FIELDS
from linkpace.sources.store import RAW_DATA, Store
from linkpace.sources.tables import SlicedTable, VersionedTable

# Metadata key on `raw_data` that points to the matching version of the expired totals.
_TOTALS_VERSION = "expired_totals"


class EditableStore(Store):
    """An incrementally loaded store whose raw records keep their arrival time and are partitioned by event time.

    A delete rewrites only the affected partitions and commits them as its last step. An interrupted delete
    therefore leaves the records in place and can be completed by retrying.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.records = SlicedTable(spark, self.raw_data.path, "t")
        self.expired = VersionedTable(spark, (self.folder / "expired_totals").path)

    def read_table(self, name: str, history: bool = False) -> DataFrame:
        return (
            self.records.read().select(*POSITION_FIELDS)
            if name == RAW_DATA
            else super().read_table(name, history)
        )

    def add(self, messages: DataFrame, load_id: str) -> None:
        """Decode `messages` and append the records to `raw_data`, unless `load_id` has already been applied."""
        self.records.merge(
            load_id,
            decode_positions(messages, keep=("arrived_at",)),
            lambda df: df.drop("is_new"),
        )

    def rebuild_statistics(self) -> None:
        """Recompute `stats` and `window_stats` from the stored records."""
        self.stats.replace(step_stats(self.records.read()))
        self.window_stats.replace(window_stats(self.records.read()))

    def retract(self, start: datetime | None, end: datetime) -> None:
        """Delete the records that arrived in [`start`, `end`) and recompute the affected groups.

        Minimum and maximum speeds must be recomputed from all of a group's records, so this cannot run once any
        records have expired.
        """
        if self._totals_version():
            raise ValueError(
                "records have expired from this store, so its statistics can no longer be recomputed"
            )
        is_retracted = arrived_between(start, end)
        partitions = self.records.slices_of(self.records.read().filter(is_retracted))
        if partitions:
            partition_records = self.records.read(partitions)
            for table, compute_stats in (
                (self.stats, step_stats),
                (self.window_stats, window_stats),
            ):
                # Struct equality is null-safe for fields, so groups with a null key also match.
                affected_keys = compute_stats(
                    partition_records.filter(is_retracted)
                ).select(struct(*table.keys).alias("affected"))
                is_affected = struct(*table.keys) == col("affected")
                recomputed = compute_stats(
                    partition_records.filter(~is_retracted)
                ).join(affected_keys, is_affected, "left_semi")
                table.replace(
                    table.latest()
                    .join(affected_keys, is_affected, "left_anti")
                    .unionByName(recomputed)
                )
            self.records.rewrite(partitions, partition_records.filter(~is_retracted))
        self.records.retire_unused()

    def expire(self, cutoff_t: float) -> None:
        """Delete the records with a finite `t` below `cutoff_t`, retaining only their per-link totals."""
        is_expired = (is_finite("t") & (col("t") < cutoff_t)).eqNullSafe(True)
        partitions = self.records.slices_of(self.records.read().filter(is_expired))
        if partitions:
            partition_records = self.records.read(partitions)
            totals = self._with_expired(
                partition_records.filter(is_expired)
                .groupBy("link")
                .agg(*partial_speed_aggregates())
            )
            version = self.expired.publish(
                totals.groupBy("link").agg(*merge_partial_aggregates())
            )
            self.records.rewrite(
                partitions,
                partition_records.filter(~is_expired),
                **{_TOTALS_VERSION: version}
            )
            self.expired.retire_earlier()
        self.records.retire_unused()

    def lifetime_summary(self) -> DataFrame:
        """Return each link's retained and expired record counts, oldest retained time and all-time speed statistics."""
        retained = self.records.read().groupBy("link")
        retained = retained.agg(
            *partial_speed_aggregates(),
            count("*").alias("kept"),
            F.min(when(is_finite("t"), col("t"))).alias("t")
        )
        retained_aggs = [
            expr("nvl(sum(kept), 0) AS kept_records"),
            expr("min(t) AS oldest_t"),
        ]
        return (
            self._with_expired(retained)
            .groupBy("link")
            .agg(*merge_partial_aggregates(), *retained_aggs)
            .select("link", "kept_records", "oldest_t", *finalize_speed_aggregates())
            .withColumns(
                {
                    "expired_records": expr("vcount - kept_records"),
                    "average_speed": col("vspeed"),
                }
            )
            .select(
                "link",
                "kept_records",
                "expired_records",
                "oldest_t",
                "average_speed",
                "min_speed",
                "max_speed",
            )
        )

    def _totals_version(self) -> int | None:
        return self.records.versions.notes().get(_TOTALS_VERSION)

    def _with_expired(self, totals: DataFrame) -> DataFrame:
        version = self._totals_version()
        return (
            totals.unionByName(self.expired.read(version), allowMissingColumns=True)
            if version
            else totals
        )


def arrived_between(start: datetime | None, end: datetime) -> Column:
    """Return a predicate for `arrived_at` in [`start`, `end`), with no lower bound if `start` is None."""
    before_end = col("arrived_at") < end
    return before_end if start is None else before_end & (col("arrived_at") >= start)
