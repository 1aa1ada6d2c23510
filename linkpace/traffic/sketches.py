"""Approximate aggregations using mergeable sketches, whose size is independent of traffic volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from linkpace.functions.numeric import is_finite_positive, time_bucket
from linkpace.operators.positions import filter_valid_platoon_records


def build_platoon_sketches(
    log: DataFrame, window_seconds: int = 300, precision: int = 14
) -> DataFrame:
    """Return the exact `records` count and a HyperLogLog `sketch` of platoon names per link and window.

    A sketch has at most 2 ** `precision` registers; the default gives a standard error below 1%.
    """
    # Hash the name first because hll_sketch_agg ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("name"), precision).alias("sketch")
    valid_records = filter_valid_platoon_records(log).filter("link IS NOT NULL")
    return valid_records.groupBy("link", time_bucket(window_seconds)).agg(
        expr("count(*) AS records"), sketch
    )


def estimate_distinct_platoons(sketches: DataFrame) -> DataFrame:
    """Estimate distinct platoon counts at the 'link_window', 'link' and 'all' levels using only stored sketches."""
    merge_exprs = [
        expr("coalesce(sum(records), 0) AS records"),
        expr("hll_union_agg(sketch) AS sketch"),
    ]
    per_link = (
        sketches.groupBy("link").agg(*merge_exprs).withColumn("level", lit("link"))
    )
    overall = sketches.agg(*merge_exprs).withColumn("level", lit("all"))
    return (
        sketches.withColumn("level", lit("link_window"))
        .unionByName(per_link, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
        .selectExpr(
            "level",
            "link",
            "window_start",
            "records",
            "hll_sketch_estimate(sketch) AS platoons",
        )
    )


def estimate_speed_percentiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of positive speeds per link.

    The relative rank error is at most 1 / `accuracy`.
    """
    return (
        records.filter(isnotnull("link") & is_finite_positive("v"))
        .groupBy("link")
        .agg(
            expr("count(*) AS records"),
            percentile_approx("v", [0.15, 0.5, 0.85], accuracy).alias("speeds"),
        )
        .selectExpr(
            "link",
            "records",
            "speeds[0] AS p15",
            "speeds[1] AS p50",
            "speeds[2] AS p85",
        )
    )
