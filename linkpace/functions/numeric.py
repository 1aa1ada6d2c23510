"""Predicates and bucketing for numeric columns that may contain null, NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    explode,
    expr,
    floor,
    lit,
    pmod,
)

# Larger values risk overflowing the bigint bucket start.
_MAX_BUCKETABLE_VALUE = 9e18

TIME_PARTITION_COLUMN = "slice"
_MAX_TIME_PARTITIONS = 4096


def is_finite(*columns: str) -> Column:
    """Return a predicate that is true where every column is a number other than NaN or infinity.

    Written as a range to allow Parquet predicate pushdown.
    """
    return expr(
        " AND ".join(f"{c} > double('-inf') AND {c} < double('inf')" for c in columns)
    )


def is_finite_positive(*columns: str) -> Column:
    """Return a predicate that is true where every column is finite and positive."""
    return expr(" AND ".join(f"{c} > 0 AND {c} < double('inf')" for c in columns))


def is_finite_non_negative(*columns: str) -> Column:
    """Return a predicate that is true where every column is finite and non-negative."""
    return expr(" AND ".join(f"{c} >= 0 AND {c} < double('inf')" for c in columns))


def bucket_start(column: str, width: int) -> Column:
    """Round `column` down to a multiple of `width`, as a bigint. Non-finite values become null."""
    if not isinstance(width, int) or width < 1:
        raise ValueError(f"width must be a positive whole number, not {width!r}")
    return expr(
        f"CASE WHEN abs({column}) < {_MAX_BUCKETABLE_VALUE} "
        f"THEN floor({column}) - pmod(floor({column}), {width}) END"
    )


def time_bucket(window_seconds: int) -> Column:
    """Return the start of the tumbling window that contains `t`, as `window_start`."""
    return bucket_start("t", window_seconds).alias("window_start")


def time_partition(column: str, seconds: int) -> Column:
    """Return the `slice` partition key, bucketing `column` into intervals of `seconds`; -1 for non-finite values.

    Keys wrap around, which bounds the number of partitions even with extreme timestamps.
    """
    partition_key = pmod(
        floor(bucket_start(column, seconds) / seconds), lit(_MAX_TIME_PARTITIONS)
    )
    return coalesce(partition_key, lit(-1)).alias(TIME_PARTITION_COLUMN)


def explode_windows(window_seconds: int, run_seconds: int) -> Column:
    """Generate one row per `window_start` in a run that lasts `run_seconds`."""
    return explode(expr(f"sequence(0L, {run_seconds - 1}L, {window_seconds}L)")).alias(
        "window_start"
    )


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions that order numbers first, then NaN, then null."""
    return [asc_nulls_last(column) for column in columns]
