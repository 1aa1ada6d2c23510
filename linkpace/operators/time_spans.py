"""Filters that prune historical data to the time ranges affected by a batch."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkpace.functions.numeric import time_partition

# Spans beyond this limit are merged into the last one, which only makes the filter less selective.
_MAX_SPANS = 32


def build_time_range_filter(
    batch: DataFrame, start_col: str, end_col: str, margin: float
) -> Column:
    """Build a predicate matching every row whose interval [`start_col`, `end_col`] is within `margin` of one in `batch`.

    The predicate is an OR of ranges, so Parquet statistics can skip other data, and a very late row adds one range
    instead of forcing a scan of everything since. One row per time partition is collected to the driver to build it.
    """
    bounds = batch.groupBy(time_partition(start_col, 60)).agg(
        F.min(start_col) - margin, F.max(end_col) + margin
    )
    spans: list[list[float]] = []
    for low, high in sorted(row[1:] for row in bounds.collect()):
        if spans and (low <= spans[-1][1] or len(spans) == _MAX_SPANS):
            spans[-1][1] = max(spans[-1][1], high)
        else:
            spans.append([low, high])
    return reduce(
        operator.or_,
        [(col(end_col) >= low) & (col(start_col) <= high) for low, high in spans],
        lit(False),
    )
