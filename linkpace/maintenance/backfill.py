"""Backfill statistics directly from a recorded log, without replaying it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkpace.operators.positions import filter_replayable
from linkpace.operators.speed_stats import (
    ROLLUP_WIDTHS,
    step_stats,
    compute_window_rollups,
    window_stats,
)
from linkpace.schemas import WINDOW_SECONDS
from linkpace.sources.store import Store
from linkpace.sources.tables import VersionedTable


def rebuild_step_stats(log: DataFrame, store: Store) -> DataFrame:
    """Overwrite `stats` with the result a replay of `log` would produce, and return the stored table."""
    store.stats.replace(step_stats(filter_replayable(log)))
    return store.stats.latest()


def rebuild_window_stats(
    log: DataFrame, store: Store, width: int = WINDOW_SECONDS
) -> DataFrame:
    """Overwrite `window_stats` with the result a replay of `log` would produce, and return the stored table."""
    store.window_stats.replace(window_stats(filter_replayable(log), width))
    return store.window_stats.latest()


def rebuild_rollups(
    log: DataFrame, table: VersionedTable, widths: Sequence[int] = ROLLUP_WIDTHS
) -> DataFrame:
    """Overwrite `table` with the window rollups of the moving platoons in `log`, and return the stored table."""
    return table.replace(compute_window_rollups(filter_replayable(log), widths))
