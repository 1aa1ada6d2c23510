"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from linkpace.session import get_shuffle_partitions
from linkpace.workspace import materialize

# Session config: groups with at most this many rows are never split.
MIN_HOT_ROWS_CONF = "spark.linkpace.minHotRows"
DEFAULT_MIN_HOT_ROWS = 50_000

# Group sizes are estimated from a sample containing about this many rows for the smallest possible hot key.
_TARGET_SAMPLE_ROWS = 500

# Splits are smaller than a task's share of the rows, because several may hash to the same partition.
_SPLITS_PER_TASK = 8

SALT_COLUMN = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size reported by `explain("cost")`. It is based on file sizes and overestimates after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more than one task's share of the rows in `df`, or None if there are none.

    Each key has an estimated row count (`group_rows`) and a split count (`pieces`). At any data size, there are
    fewer hot keys than tasks and at most nine splits per task in total. The estimate reads only the key columns.
    It affects load balancing but never the results.
    """
    _, hot_keys = estimate_skew(df, keys)
    return hot_keys


def estimate_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, DataFrame | None]:
    """Estimate the row count and hot keys of `df` from a single sample (see `find_hot_keys`)."""
    spark = df.sparkSession
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_CONF, str(DEFAULT_MIN_HOT_ROWS)))
    scale_factor = max(1, min_hot_rows // _TARGET_SAMPLE_ROWS)
    sampled = df.select(*keys).sample(1 / scale_factor, seed=0)
    group_sizes = sampled.groupBy(*keys).agg(
        F.expr(f"count(*) * {scale_factor} AS group_rows")
    )
    total_rows, max_group_rows = group_sizes.selectExpr(
        "sum(group_rows)", "max(group_rows)"
    ).first()
    if total_rows is None:
        return 0, None
    skew_threshold = max(
        min_hot_rows, math.ceil(total_rows / get_shuffle_partitions(spark))
    )
    if max_group_rows <= skew_threshold:
        return total_rows, None
    hot_keys = group_sizes.filter(col("group_rows") > skew_threshold)
    num_splits = F.expr(
        f"int(ceil({_SPLITS_PER_TASK} * group_rows / {skew_threshold}))"
    )
    return total_rows, materialize(hot_keys.withColumn("pieces", num_splits))


def with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], expr: str
) -> DataFrame:
    """Add `SALT_COLUMN`: the integer expression `expr` modulo the split count for hot keys, and 0 for other keys."""
    return (
        _with_salt_count(df, hot_keys, keys)
        .withColumn(SALT_COLUMN, F.expr(f"pmod({expr}, _pieces)"))
        .drop("_pieces")
    )


def replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt value of its key, for joining to the output of `with_salt`."""
    return (
        _with_salt_count(df, hot_keys, keys)
        .withColumn(SALT_COLUMN, F.expr("explode(sequence(0, _pieces - 1))"))
        .drop("_pieces")
    )


def _with_salt_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Struct equality treats null fields as equal, so a hot null key is salted too.
    counts = hot_keys.select(
        struct(*hot_keys.columns[: len(keys)]).alias("_hot_key"),
        col("pieces").alias("_pieces"),
    )
    joined = df.join(broadcast(counts), struct(*keys) == col("_hot_key"), "left")
    return joined.drop("_hot_key").fillna(1, ["_pieces"])


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: hot keys are
    salted across several tasks, and their lookup rows are replicated for each salt value.
    Skew cannot be estimated on a stream, so a stream needs `sized_like`, a static table with the same hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join keeps only rows of the large table, so it cannot be {how!r}"
        )
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(facts if sized_like is None else sized_like, keys)
    if hot_keys is None:
        return facts.join(lookup, keys, how)
    # Salting by input partition ID is deterministic across task retries and spreads duplicate rows.
    salted = with_salt(facts, hot_keys, keys, "spark_partition_id()")
    return salted.join(
        replicate_for_salts(lookup, hot_keys, keys), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)
