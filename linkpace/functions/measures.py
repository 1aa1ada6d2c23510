"""Speed aggregates shared by all statistics tables.

Counts are record counts: they are neither distinct platoon counts nor weighted by platoon size. A null speed
contributes only to the count. A NaN speed sorts highest and makes the mean NaN.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def speed_aggregates() -> list[Column]:
    """Return aggregate expressions for the record count and the mean, minimum and maximum of `v`."""
    return [
        expr("count(*) AS vcount"),
        expr("avg(v) AS vspeed"),
        expr("min(v) AS min_speed"),
        expr("max(v) AS max_speed"),
    ]


def partial_speed_aggregates() -> list[Column]:
    """Return partial speed aggregates that `merge_partial_aggregates` can merge across groups.

    The mean is stored as a sum and a separate non-null count, because `vcount` includes null speeds.
    """
    return [
        expr("count(*) AS vcount"),
        expr("sum(v) AS speed_sum"),
        expr("count(v) AS speed_count"),
        expr("min(v) AS min_speed"),
        expr("max(v) AS max_speed"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return aggregate expressions that merge `partial_speed_aggregates` rows into one with the same schema."""
    return [
        expr("sum(vcount) AS vcount"),
        expr("sum(speed_sum) AS speed_sum"),
        expr("sum(speed_count) AS speed_count"),
        expr("min(min_speed) AS min_speed"),
        expr("max(max_speed) AS max_speed"),
    ]


def finalize_speed_aggregates() -> list[Column | str]:
    """Derive the `speed_aggregates` columns from a `partial_speed_aggregates` row."""
    return [
        "vcount",
        expr("try_divide(speed_sum, speed_count) AS vspeed"),
        "min_speed",
        "max_speed",
    ]
