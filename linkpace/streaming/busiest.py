"""Track the most frequent links (heavy hitters) in a stream with a fixed number of counters.

Uses the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). With k counters, a count
is never overestimated, and is underestimated by at most N / (k + 1) after N records, regardless of their order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc, expr

from linkpace.sources.tables import VersionedTable
from linkpace.streaming.control import (
    LiveTable,
    Schedule,
    start_incremental_aggregation,
)
from linkpace.workspace import checkpoint


def count_links(records: DataFrame) -> DataFrame:
    """Return an exact `counter` per link, plus a grand total row with a null link."""
    return (
        records.filter("link IS NOT NULL")
        .rollup("link")
        .agg(expr("count(*) AS counter"))
    )


def merge_counters(summaries: DataFrame, counters: int) -> DataFrame:
    """Merge summaries, then decrement all link counters by the smallest amount that leaves at most `counters` links."""
    merged_df = checkpoint(
        summaries.groupBy("link").agg(expr("sum(counter) AS counter"))
    )
    # The grand total is at least as large as any counter, so it is always one of the top rows.
    top_df = merged_df.orderBy(desc("counter"), asc_nulls_first("link")).limit(
        counters + 2
    )
    row_count, min_counter = top_df.selectExpr("count(*)", "min(counter)").first()
    decrement = min_counter if row_count == counters + 2 else 0
    decremented_counter = expr(f"counter - if(link IS NULL, 0, {decrement})")
    return top_df.withColumn("counter", decremented_counter).filter("counter > 0")


def frequent_links(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the links whose estimated count is at least `min_share` of all records."""
    total = summary.filter("link IS NULL").select("counter").scalar()
    return (
        summary.filter("link IS NOT NULL")
        .select(
            "link", expr("counter AS estimated_records"), total.alias("total_records")
        )
        .filter(col("estimated_records") >= col("total_records") * min_share)
    )


def keep_busiest_links(
    records: DataFrame,
    path: str,
    schedule: Schedule,
    min_share: float = 0.00125,
    counters: int = 2000,
) -> LiveTable:
    """Maintain a Misra-Gries summary of a stream and report its most frequent links.

    Every reported link has at least `min_share` of the records, and every link with a share of at least
    `min_share` + 1 / `counters` is reported.
    """
    table = VersionedTable(records.sparkSession, path)
    summary = start_incremental_aggregation(
        records,
        table,
        schedule,
        count_links,
        partial(merge_counters, counters=counters),
    )
    return summary.viewed_as(partial(frequent_links, min_share=min_share))
