"""Reconciliation checks for a store's tables, and fault injection to verify consistency after a crash."""

from copy import copy
from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from linkpace.functions.numeric import is_finite, time_bucket
from linkpace.schemas import WINDOW_KEY, WINDOW_SECONDS
from linkpace.sources.store import RAW_DATA, STATS, WINDOW_STATS, TableReader
from linkpace.sources.tables import Changelog
from linkpace.streaming.consumer import Consumer


class _CrashingChangelog(Changelog):
    """A changelog that writes a batch to `table`, then raises before Spark can commit the batch."""

    def __init__(self, table: Changelog):
        super().__init__(
            table.folder.spark,
            table.folder.path,
            table.schema,
            table.keys,
            table.sort_by,
        )
        self.crashed = False

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(df, batch_id)
        self.crashed = True
        raise RuntimeError(
            f"recovery drill: deliberate crash after writing batch {batch_id}"
        )


def crash_after_write(consumer: Consumer) -> None:
    """Run `consumer` and inject a failure after `window_stats` is written but before the batch is committed."""
    store = copy(consumer.store)
    store.window_stats = crashing_table = _CrashingChangelog(store.window_stats)
    try:
        replace(consumer, store=store).run()
    except StreamingQueryException:
        if not crashing_table.crashed:
            raise


def reconcile_windows(
    store: TableReader, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each window's statistics with the corresponding record counts from the other two tables.

    In a consistent store, `raw_records` and `step_records` both equal `vcount`.
    """
    raw_df = store.read_table(RAW_DATA).select(
        time_bucket(window_seconds), "link", expr("1L AS raw_records")
    )
    steps_df = store.read_table(STATS).select(
        time_bucket(window_seconds), "link", expr("vcount AS step_records")
    )
    windows_df = store.read_table(WINDOW_STATS)
    measures = [
        F.max(name).alias(name) for name in windows_df.columns if name not in WINDOW_KEY
    ]
    counts = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("raw_records", "step_records")
    ]
    combined_df = windows_df.unionByName(raw_df, allowMissingColumns=True).unionByName(
        steps_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*WINDOW_KEY).agg(*measures, *counts)


def reconcile_links(store: TableReader) -> DataFrame:
    """Summarize each table by link. Record counts and min/max speeds match across tables in a consistent store."""
    speed_aggregates = [
        expr("min(min_speed) AS min_speed"),
        expr("max(max_speed) AS max_speed"),
    ]
    return (
        _union_tables(store)
        .groupBy("store", "link")
        .agg(*_size_aggregates(), *speed_aggregates)
    )


def get_table_status(store: TableReader) -> DataFrame:
    """Return each table's size and latest event time, showing how far a running consumer's statistics lag."""
    max_event_time = F.max(when(is_finite("t"), col("t"))).alias("newest_t")
    return (
        _union_tables(store)
        .groupBy("store")
        .agg(*_size_aggregates(), max_event_time)
        .orderBy("store")
    )


def _size_aggregates() -> list[Column]:
    return [expr("count(*) AS row_count"), expr("sum(vcount) AS records")]


def _union_tables(store: TableReader) -> DataFrame:
    """Union the current rows of all three tables under a common schema. Each raw record has a `vcount` of 1."""
    measures = ("vcount", "min_speed", "max_speed")
    projections = {
        RAW_DATA: ("t", "1L", "v", "v"),
        STATS: ("t", *measures),
        WINDOW_STATS: ("window_start", *measures),
    }
    table_dfs = [
        store.read_table(name).selectExpr(f"'{name}'", "link", *exprs)
        for name, exprs in projections.items()
    ]
    return reduce(
        DataFrame.union, [df.toDF("store", "link", "t", *measures) for df in table_dfs]
    )
