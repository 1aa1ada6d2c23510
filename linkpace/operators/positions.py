"""Filters and views of a trajectory log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, isnotnull

from linkpace.functions.numeric import ascending_nulls_last, is_finite
from linkpace.operators.limits import top_n
from linkpace.operators.ranking import with_row_number
from linkpace.schemas import POSITION_FIELDS

# Sort on every field so that the order is deterministic regardless of storage layout.
_READING_ORDER = ("t", "name", "link", "x", "v", "s", "dn", "orig", "dest")


def is_moving() -> Column:
    """Return a predicate for positive speed. NaN is excluded because Spark orders it above every number."""
    return expr("v > 0 AND NOT isnan(v)")


def has_timestep() -> Column:
    """Return a predicate that is true when `t` is neither null nor NaN."""
    return expr("t IS NOT NULL AND NOT isnan(t)")


def filter_moving(log: DataFrame) -> DataFrame:
    """Return the records of moving platoons, filtering on speed only."""
    return log.filter(is_moving())


def filter_replayable(log: DataFrame) -> DataFrame:
    """Return the records eligible for replay: those with a positive speed and a timestep."""
    return filter_moving(log).filter(has_timestep())


def filter_valid_platoon_records(records: DataFrame) -> DataFrame:
    """Return the records with a non-null platoon `name` and a finite `t`."""
    return records.filter(isnotnull("name") & is_finite("t"))


def snapshot_at(log: DataFrame, t: float) -> DataFrame:
    """Return all records at exactly `t`, with a `moving` flag."""
    snapshot = log.filter(has_timestep() & (col("t") == t))
    return snapshot.select(
        *POSITION_FIELDS, is_moving().eqNullSafe(True).alias("moving")
    )


def timesteps(log: DataFrame) -> DataFrame:
    """Return the distinct `t` values with a 1-based `step_no`, including those with no moving records."""
    return with_row_number(
        log.filter(has_timestep()).select("t").distinct(), ["t"], "step_no"
    )


def moving_counts(log: DataFrame) -> DataFrame:
    """Count the moving records at each timestep, returning 0 where there are none."""
    return (
        log.filter(has_timestep())
        .groupBy("t")
        .agg(count_if(is_moving()).alias("moving_count"))
    )


def sort_by_time(log: DataFrame) -> DataFrame:
    """Sort the full log by time."""
    return log.orderBy(*ascending_nulls_last(*_READING_ORDER))


def preview(log: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` records in deterministic time order, with their row number in `position`."""
    return top_n(log, _READING_ORDER, limit).select("position", *POSITION_FIELDS)
