"""A time-partitioned log archive, so that snapshots and partial replays read only the partitions they need."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkpace.functions.numeric import bucket_start, is_finite
from linkpace.operators.positions import snapshot_at
from linkpace.operators.ranking import repartition_by_rank, rank_distinct_values
from linkpace.schemas import POSITION_FIELDS
from linkpace.sources.tables import VersionedTable


class LogArchive:
    """A log table partitioned by `slice_start`, with a separate partition for rows without a finite time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def write(self, log: DataFrame, slice_seconds: int = 300) -> DataFrame:
        """Overwrite the archive with all rows of `log`, in files sorted by `t`, and return the stored table.

        `time_rank` is 1 plus the number of rows with a smaller finite `t`.
        """
        with_sort_key = log.withColumn(
            "time", when(is_finite("t"), col("t")).otherwise(math.inf)
        )
        sorted_log = (
            repartition_by_rank(
                with_sort_key, "time", rank_distinct_values(with_sort_key, "time")
            )
            .select(
                *POSITION_FIELDS,
                bucket_start("t", slice_seconds).alias("slice_start"),
                when(is_finite("t"), col("rank")).alias("time_rank"),
            )
            .sortWithinPartitions("slice_start", "t")
        )
        return self.table.replace(
            sorted_log, partition_by=["slice_start"], slice_seconds=slice_seconds
        )

    def between(self, first_t: float, last_t: float) -> DataFrame:
        """Return the log rows from `first_t` to `last_t` inclusive. Both bounds must be finite."""
        slice_seconds = self.table.notes()["slice_seconds"]
        partition_filter = col("slice_start").between(
            math.floor(first_t) // slice_seconds * slice_seconds, math.floor(last_t)
        )
        return (
            self.table.read()
            .filter(partition_filter & col("t").between(first_t, last_t))
            .select(*POSITION_FIELDS)
        )

    def snapshot(self, t: float) -> DataFrame:
        """Return each platoon's position at time `t`, which must be finite."""
        return snapshot_at(self.between(t, t), t)
