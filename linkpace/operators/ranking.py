"""Row numbers, ranks, global ordering and percentiles without sorting a whole table or group in one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from linkpace.operators.sequences import OrderedGroups
from linkpace.operators.skew import lookup_join
from linkpace.session import get_shuffle_partitions
from linkpace.workspace import materialize

# Minimum range partition size, to avoid tiny tasks and small files.
_MIN_ROWS_PER_RANGE = 20_000


def with_weighted_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], **weights: str
) -> DataFrame:
    """Add a column for each `name="weight"`, equal to 1 plus the total weight of the preceding rows in `order`.

    Rows are range-partitioned and numbered within each partition. Only the partition totals are collected, to
    compute offsets. The numbered rows are materialized because range boundaries are sampled. The result is a plain
    scan of that table, so it can be reused without materializing it again.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    preceding = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {name: expr(f"sum({weight})") for name, weight in weights.items()}
    numbered = materialize(
        partitioned.withColumns(
            {name: total.over(preceding) for name, total in sums.items()}
        )
    )
    range_totals = numbered.groupBy("_range").agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    totals = {row["_range"]: row for row in range_totals.collect()}

    def build_row_number(name: str) -> Column:
        sizes = [
            totals[index][name] if index in totals else 0
            for index in range(max(totals, default=0))
        ]
        offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=1))
        return expr(f"array({offsets})[_range]") + coalesce(name, lit(0))

    return numbered.withColumns(
        {name: build_row_number(name) for name in weights}
    ).drop("_range")


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number ordered by `order`."""
    return with_weighted_row_numbers(rows, order, **{name: "1"})


def rank_distinct_values(
    rows: DataFrame, column: str, descending: bool = False
) -> DataFrame:
    """Return each distinct value of `column` with its row count (`copies`) and its `rank`, as in SQL `RANK()`."""
    counts = rows.groupBy(column).agg(expr("count(*) AS copies"))
    return with_weighted_row_numbers(
        counts, [desc(column) if descending else asc(column)], rank="copies"
    )


def repartition_by_rank(rows: DataFrame, column: str, ranks: DataFrame) -> DataFrame:
    """Join `rows` to the `rank_distinct_values` of `column` and split them into equally sized range partitions.

    Unlike `repartitionByRange`, this needs no sampling pass, and a frequent value can span several partitions.
    `ranks` may cover a contiguous subset of the values; unmatched rows are dropped.
    """
    total_rows, min_rank = (
        value or 1 for value in ranks.agg(F.sum("copies"), F.min("rank")).first()
    )
    range_size = max(
        _MIN_ROWS_PER_RANGE,
        math.ceil(total_rows / get_shuffle_partitions(rows.sparkSession)),
    )
    # Hashing the input partition ID spreads duplicate rows and is deterministic across task retries.
    hashed = rows.withColumn("_lot", xxhash64(spark_partition_id(), *rows.columns))
    range_id = expr(f"int((rank - {min_rank} + pmod(_lot, copies)) div {range_size})")
    assigned = lookup_join(hashed, ranks, [column], sized_like=rows).withColumn(
        "_range", range_id
    )
    return assigned.repartitionById(math.ceil(total_rows / range_size), "_range").drop(
        "_lot", "_range"
    )


def cumulative_value_counts(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the cumulative distribution of `column` within each group, for exact percentiles.

    Returns one row per group and distinct value with its count (`copies`), its cumulative count in ascending
    order (`last_place`) and the `group_size`. Aggregate the result by `keys` with `percentile` or `median`.
    """
    return (
        OrderedGroups.of(rows.select(*keys, column), keys, [column])
        .combine("count(*) AS copies")
        .running("last_place", "sum", "copies")
        .overall("group_size", "sum", "copies")
        .rows
    )


def percentile(column: str, percent: int) -> Column:
    """Aggregate the output of `cumulative_value_counts` to the nearest-rank percentile for `percent` (0-100)."""
    return expr(
        f"min({column}) FILTER (WHERE 100 * last_place >= {percent} * group_size)"
    )


def median(column: str) -> Column:
    """Aggregate the output of `cumulative_value_counts` to the median, averaging the two middle values if needed."""
    upper_median = expr(f"min({column}) FILTER (WHERE 2 * last_place > group_size)")
    return percentile(column, 50) / 2 + upper_median / 2
