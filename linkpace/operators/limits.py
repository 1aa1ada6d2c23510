"""Row limits for lookups and previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from linkpace.functions.numeric import ascending_nulls_last

DEFAULT_LIMIT = 20
MAX_LIMIT = 500


def validate_limit(limit: int) -> int:
    """Return `limit` if it is an integer from 1 to `MAX_LIMIT`; otherwise raise ValueError rather than clamp it."""
    if (
        isinstance(limit, bool)
        or not isinstance(limit, int)
        or not 1 <= limit <= MAX_LIMIT
    ):
        raise ValueError(
            f"limit must be a whole number from 1 to {MAX_LIMIT}, not {limit!r}"
        )
    return limit


def top_n(
    df: DataFrame, order_by: Sequence[str], limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by` (nulls last), with their row number in `position`.

    Each task applies the limit locally, and the unpartitioned window processes at most `MAX_LIMIT` rows.
    """
    sort_cols = ascending_nulls_last(*order_by)
    top_rows = df.orderBy(*sort_cols).limit(validate_limit(limit))
    return top_rows.withColumn(
        "position", row_number().over(Window.orderBy(*sort_cols))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group sorted by `order_by` (nulls last), with their row number in `position`.

    Spark also applies limits this small before the shuffle, so no single task receives all the rows of a hot key.
    """
    position = row_number().over(
        Window.partitionBy(*keys).orderBy(*ascending_nulls_last(*order_by))
    )
    return df.withColumn("position", position).filter(
        f"position <= {validate_limit(limit)}"
    )
