"""Intermediate tables materialized to the cluster's shared storage between operator phases."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from linkpace.operators.skew import lookup_join
from linkpace.session import overridden
from linkpace.sources.folders import Folder
from linkpace.workspace import materialize, get_shared_folder

Materializer = Callable[..., DataFrame]

# Maximum row count for broadcasting a narrow table, checked against an actual count.
BROADCAST_ROWS = 300_000

# Shuffle files are unused once a phase is written, so clean them up without waiting for garbage collection.
_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary Parquet tables, which are deleted on exit."""
    with Folder(spark, get_shared_folder(spark)).staging() as staging_dir:
        table_ids = count()

        def materialize_temp(df: DataFrame, **parquet_options: str) -> DataFrame:
            table_dir = staging_dir / f"table-{next(table_ids)}"
            with overridden(spark, _PHASE_SETTINGS):
                df.write.options(**parquet_options).parquet(table_dir.path)
            return table_dir.read_parquet(df.schema)

        yield materialize_temp
    _trigger_driver_gc(spark)


def _trigger_driver_gc(spark: SparkSession) -> None:
    """Trigger garbage collection in the driver JVM, which Spark itself only does every 30 minutes.

    An operator executes dozens of query plans. Until they are garbage collected, their broadcasts remain on every
    executor and the driver heap grows to its limit even though little of it is in use.
    """
    spark._jvm.System.gc()


def keep(rows: DataFrame) -> DataFrame:
    """Materialize an operator's results as a table that persists until the application ends."""
    with overridden(rows.sparkSession, _PHASE_SETTINGS):
        return materialize(rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a narrow, materialized table for broadcast if small, else sort-merge join. Assumes no hot join keys."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint("merge")


def join_materialized(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table with one narrow row per key. Broadcast it if small, otherwise salt hot keys."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    return lookup_join(fact_df, lookup_df, keys, how)
