"""The three tables written by the consumer and read by lookup queries."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from linkpace import schemas
from linkpace.sources.folders import Folder
from linkpace.sources.tables import Changelog

RAW_DATA = "raw_data"
STATS = "stats"
WINDOW_STATS = "window_stats"

TABLE_SCHEMAS = {
    RAW_DATA: schemas.POSITION_SCHEMA,
    STATS: schemas.STEP_STATS_SCHEMA,
    WINDOW_STATS: schemas.WINDOW_STATS_SCHEMA,
}
TABLE_KEYS = {STATS: schemas.STEP_KEY, WINDOW_STATS: schemas.WINDOW_KEY}

# Statistics are clustered by period and then link, so lookups by time or by link can skip most of each file.
_PERIOD_SECONDS = 3600

RowFilter = Callable[[DataFrame], DataFrame]


class TableReader(Protocol):
    """Read interface for storage backends that serve lookup queries."""

    def read_table(self, table: str, history: bool = False) -> DataFrame:
        """Read a table. For statistics, return the latest row per key, or all versions with `history`."""

    def first_groups(
        self, table: str, row_filter: RowFilter | None, limit: int
    ) -> DataFrame:
        """Return the latest rows for at least the first `limit` keys (in key order) matching `row_filter`."""


class Store:
    """Stores `raw_data`, `stats` and `window_stats` as Parquet tables under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.raw_data = self.folder / RAW_DATA
        self.stats = self._changelog(STATS)
        self.window_stats = self._changelog(WINDOW_STATS)

    def read_table(self, table: str, history: bool = False) -> DataFrame:
        """Read a table. For statistics, return the latest row per key, or all versions with `history`."""
        if table == RAW_DATA:
            return self.raw_data.read_parquet(schemas.POSITION_SCHEMA)
        return (
            self.statistics[table].history()
            if history
            else self.statistics[table].latest()
        )

    def first_groups(
        self, table: str, row_filter: RowFilter | None, limit: int
    ) -> DataFrame:
        """Return the latest rows for the first `limit` keys (in key order) matching `row_filter`."""
        return self.statistics[table].latest(row_filter, limit)

    @property
    def statistics(self) -> dict[str, Changelog]:
        """Both statistics tables, keyed by table name."""
        return {STATS: self.stats, WINDOW_STATS: self.window_stats}

    def raw_stream(self) -> DataFrame:
        """Read `raw_data` as a stream, picking up records as the upstream query appends them."""
        return self.raw_data.stream_parquet(schemas.POSITION_SCHEMA)

    def load_raw(self, records: DataFrame) -> None:
        """Bulk load `records` into the `raw_data` table of a new store with a single batch write."""
        if self.raw_data.exists():
            raise FileExistsError(
                f"{self.raw_data.path} already holds records; choose a new store"
            )
        records.select(*schemas.POSITION_FIELDS).write.parquet(self.raw_data.path)

    def _changelog(self, table: str) -> Changelog:
        cluster_by = [f"rint({TABLE_KEYS[table][0]} / {_PERIOD_SECONDS})", "link"]
        path = (self.folder / table).path
        return Changelog(
            self.spark, path, TABLE_SCHEMAS[table], TABLE_KEYS[table], cluster_by
        )
