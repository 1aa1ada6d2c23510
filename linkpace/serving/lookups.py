"""Individual lookup queries.

Statistics queries return the first rows ordered by time and link, numbered by `position`. By default they read
the latest row per key; with `history` they read every stored version, oldest first.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from linkpace.operators.limits import (
    DEFAULT_LIMIT,
    validate_limit,
    top_n,
    top_n_per_group,
)
from linkpace.operators.speed_stats import rank_by_speed, summarize_links
from linkpace.sources.store import (
    RAW_DATA,
    STATS,
    TABLE_KEYS,
    WINDOW_STATS,
    TableReader,
)
from linkpace.sources.tables import BATCH_ID, ROWS_DROPPED


class LinkNotFoundError(LookupError):
    """Raised when the store has no statistics for a link."""

    def __init__(self, link: str | None):
        super().__init__(f"link {link!r} has no stored statistics")
        self.link = link


def for_link(rows: DataFrame, link: str | None) -> DataFrame:
    """Filter to an exact, case- and whitespace-sensitive match on `link`. None matches no rows."""
    return rows.filter(col("link") == link)


def filter_by_link(rows: DataFrame, link: str | None = None) -> DataFrame:
    """Filter by `link`, or return all rows if it is None. An empty string is treated as a filter value."""
    return rows if link is None else for_link(rows, link)


def drop_internal_columns(rows: DataFrame) -> DataFrame:
    """Drop the storage metadata columns."""
    return rows.drop("_id", BATCH_ID, ROWS_DROPPED)


def query_stats(
    store: TableReader, limit: int = DEFAULT_LIMIT, history: bool = False
) -> DataFrame:
    """Return the first `limit` rows of per-timestep statistics across all links."""
    return _query_first_groups(store, STATS, None, limit, history)


def query_link_stats(
    store: TableReader, link: str, limit: int = DEFAULT_LIMIT, history: bool = False
) -> DataFrame:
    """Return a link's first `limit` rows of per-timestep statistics. Raise LinkNotFoundError if it has none."""
    link_stats = _query_first_groups(store, STATS, link, limit, history)
    if for_link(store.read_table(STATS, history), link).isEmpty():
        raise LinkNotFoundError(link)
    return link_stats


def query_window_stats(
    store: TableReader,
    link: str | None = None,
    limit: int = DEFAULT_LIMIT,
    history: bool = False,
) -> DataFrame:
    """Return the first `limit` rows of window statistics, optionally for one link. An unknown link returns no rows."""
    return _query_first_groups(store, WINDOW_STATS, link, limit, history)


def query_summary(store: TableReader) -> DataFrame:
    """Return per-link speed statistics aggregated over all raw records, fastest first."""
    return rank_by_speed(summarize_links(store.read_table(RAW_DATA)))


def build_result_envelope(result: DataFrame, link: str | None = None) -> DataFrame:
    """Wrap a row-limited query result in a single row: the requested `link` (if any), `count` and `data`."""
    envelope = result.agg(
        *_envelope_aggregates(
            [column for column in result.columns if column != "position"]
        )
    )
    return envelope if link is None else envelope.select(lit(link).alias("link"), "*")


def build_link_envelopes(stats: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Build the `query_link_stats` result envelope for every link in `stats` at once."""
    top_rows = top_n_per_group(stats.filter("link IS NOT NULL"), ["link"], ["t"], limit)
    return top_rows.groupBy("link").agg(*_envelope_aggregates(stats.columns))


def _query_first_groups(
    store: TableReader, table: str, link: str | None, limit: int, history: bool
) -> DataFrame:
    if history:
        versions = filter_by_link(store.read_table(table, history), link)
        return drop_internal_columns(
            top_n(versions, [*TABLE_KEYS[table], BATCH_ID], limit)
        )
    row_filter = None if link is None else partial(for_link, link=link)
    return drop_internal_columns(
        top_n(
            store.first_groups(table, row_filter, validate_limit(limit)),
            TABLE_KEYS[table],
            limit,
        )
    )


def _envelope_aggregates(columns: Sequence[str]) -> list[Column]:
    numbered_row = struct("position", struct(*columns).alias("row"))
    return [
        expr("count(*) AS count"),
        sort_array(collect_list(numbered_row)).getField("row").alias("data"),
    ]
