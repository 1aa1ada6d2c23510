"""Skew-tolerant window functions over ordered groups.

A standard window processes each group in one task, which is how non-skewed groups are handled. A group too large
for one task is split into consecutive blocks. Each block is a separate window partition, and a small table with
one row per block carries results forward from the preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from linkpace.operators.skew import estimate_skew
from linkpace.session import get_core_count
from linkpace.workspace import materialize

_BLOCK_COLUMN = "_block"

# A task that aggregates whole groups holds several copies of its rows: in hash tables and in window sort buffers.
_ROWS_PER_TASK = 500_000

# SQL templates that merge an aggregate within a block with the value carried from the preceding blocks.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({own} + {carried}, {own}, {carried})",
    "min": "least({own}, {carried})",
    "max": "greatest({own}, {carried})",
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and sorted by order columns within each group.

    Keys and order columns must not be null. Every method expects rows to be unique by key and order value,
    except `keep_least` and `combine`, which make them unique. Expressions are SQL strings.
    """

    _parts: tuple[_UnsplitGroups, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Estimate the group sizes in `df` and split skewed groups into blocks.

        `sized_like` is a DataFrame with a similar key distribution that is cheaper to sample.
        """
        keys = tuple(keys)
        order = tuple(order)
        sizing_df = df if sized_like is None else sized_like
        total_rows, hot_keys = estimate_skew(sizing_df, keys)
        if hot_keys is None:
            return cls((_UnsplitGroups(df, keys, order, total_rows),))
        split_points = _sample_split_points(sizing_df, hot_keys, keys, order)
        unsplit = _UnsplitGroups(
            df.join(broadcast(split_points), list(keys), "left_anti"),
            keys,
            order,
            total_rows,
        )
        return cls(
            (
                unsplit,
                _SplitGroups(_with_blocks(df, split_points, keys, order), keys, order),
            )
        )

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], block_expr: str
    ) -> OrderedGroups:
        """Split every group into blocks by `block_expr`, which must be non-decreasing in `order`."""
        return cls(
            (
                _SplitGroups(
                    df.withColumn(_BLOCK_COLUMN, expr(block_expr)),
                    tuple(keys),
                    tuple(order),
                ),
            )
        )

    @property
    def blocked(self) -> bool:
        """Whether any group was split into blocks."""
        return any(isinstance(part, _SplitGroups) for part in self._parts)

    @property
    def rows(self) -> DataFrame:
        """The rows, with every column added so far."""
        return reduce(
            DataFrame.unionByName,
            (part.frame.drop(_BLOCK_COLUMN) for part in self._parts),
        )

    def reversed(self) -> OrderedGroups:
        """Return the same groups with the sort direction reversed."""
        return self._each(lambda part: replace(part, descending=not part.descending))

    def combine(self, *aggregates: str) -> OrderedGroups:
        """Group by the key and order columns and compute `aggregates`."""
        return self._each(lambda part: part.combine(aggregates))

    def keep_least(self, *columns: str) -> OrderedGroups:
        """Deduplicate on the key and order columns, keeping the row that sorts first by `columns`."""
        return self._each(lambda part: part.keep_least(columns))

    def previous(self, **columns: str) -> OrderedGroups:
        """Add a lag column for each `name="column"`. It is null in the first row of a group."""
        return self._each(lambda part: part.previous(columns))

    def running(self, name: str, aggregate: str, expression: str) -> OrderedGroups:
        """Add the running sum, min or max of `expression` within the group, including the current row."""
        return self._each(lambda part: part.running(name, aggregate, expression))

    def overall(self, name: str, aggregate: str, expression: str) -> OrderedGroups:
        """Add the sum, min or max of `expression` over the whole group."""
        return self._each(lambda part: part.overall(name, aggregate, expression))

    def runs(
        self,
        run_id_col: str,
        start_expr: str,
        constant_cols: Sequence[str],
        *aggregates: str,
    ) -> OrderedGroups:
        """Start a new run at each row where `start_expr` is true, and aggregate each run to one row.

        That row contains `constant_cols`, which must not vary within a run, and the `aggregates`. Runs
        are ordered by `run_id_col`, the running count of run starts.
        """
        numbered = self.running(run_id_col, "sum", f"if({start_expr}, 1, 0)")
        return numbered._each(
            lambda part: part.regroup(run_id_col, constant_cols, aggregates)
        )

    def _each(
        self, transform: Callable[[_UnsplitGroups], _UnsplitGroups]
    ) -> OrderedGroups:
        return OrderedGroups(tuple(map(transform, self._parts)))


@dataclass(frozen=True)
class _UnsplitGroups:
    """Groups that each fit in one task. Chained operations reuse a single shuffle by key."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    estimated_rows: int = 0
    descending: bool = False

    def combine(self, aggregates: Sequence[str]) -> Self:
        grouped = self._by_key().groupBy(*self.keys, *self.order)
        return self._with(grouped.agg(*map(expr, aggregates)))

    def keep_least(self, columns: Sequence[str]) -> Self:
        sort_key = struct(*self.order)
        prev_key = lag(sort_key).over(
            Window.partitionBy(*self.keys).orderBy(*self.order, *columns)
        )
        flagged = self.frame.select(
            *self.keys,
            *self.order,
            *columns,
            prev_key.eqNullSafe(sort_key).alias("_repeat"),
        )
        return self._with(flagged.filter("NOT _repeat").drop("_repeat"))

    def previous(self, columns: dict[str, str]) -> Self:
        window = self._ordered(self.keys, self.order)
        return self._with(
            self.frame.withColumns(
                {name: lag(value).over(window) for name, value in columns.items()}
            )
        )

    def running(self, name: str, aggregate: str, expression: str) -> Self:
        window = self._ordered(self.keys, self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with(
            self.frame.withColumn(name, expr(f"{aggregate}({expression})").over(window))
        )

    def overall(self, name: str, aggregate: str, expression: str) -> Self:
        window = Window.partitionBy(*self.keys)
        return self._with(
            self.frame.withColumn(name, expr(f"{aggregate}({expression})").over(window))
        )

    def regroup(
        self, run_id_col: str, constant_cols: Sequence[str], aggregates: Sequence[str]
    ) -> Self:
        runs = self.frame.groupBy(*self.keys, run_id_col, *constant_cols).agg(
            *map(expr, aggregates)
        )
        return replace(self, frame=runs, order=(run_id_col,), descending=False)

    def _by_key(self) -> DataFrame:
        """Repartition by key, scaling the partition count with the estimated row count.

        The count is explicit because adaptive query execution only coalesces partitions, based on compressed size.
        """
        num_partitions = math.ceil(self.estimated_rows / _ROWS_PER_TASK)
        if num_partitions <= 1:
            return self.frame.repartition(*self.keys)
        return self.frame.repartition(
            max(num_partitions, get_core_count(self.frame.sparkSession)), *self.keys
        )

    def _ordered(
        self, partition_cols: Sequence[str], order: Sequence[str]
    ) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(
            *map(desc if self.descending else asc, order)
        )

    def _with(self, df: DataFrame) -> Self:
        return replace(self, frame=df)


class _SplitGroups(_UnsplitGroups):
    """Groups split into numbered blocks. No operation needs more than one block of a group in a single task."""

    def combine(self, aggregates: Sequence[str]) -> Self:
        return self._with(
            self.frame.groupBy(*self._block, *self.order).agg(*map(expr, aggregates))
        )

    def keep_least(self, columns: Sequence[str]) -> Self:
        deduplicated = self.combine([f"min(struct({', '.join(columns)})) AS _least"])
        return self._with(
            deduplicated.frame.select(*self._block, *self.order, "_least.*")
        )

    def previous(self, columns: dict[str, str]) -> Self:
        last_by = min_by if self.descending else max_by
        values = struct(*[col(column).alias(name) for name, column in columns.items()])
        df = self._with_carry(
            last_by(values, struct(*self.order)),
            lag("_summary").over(self._across_blocks),
        )
        window = self._ordered(self._block, self.order)
        is_first_in_block = row_number().over(window) == 1
        lag_cols = {
            name: when(is_first_in_block, col(f"_carry.{name}")).otherwise(
                lag(column).over(window)
            )
            for name, column in columns.items()
        }
        return self._with(df.withColumns(lag_cols).drop("_carry"))

    def running(self, name: str, aggregate: str, expression: str) -> Self:
        agg_expr = expr(f"{aggregate}({expression})")
        preceding_blocks = self._across_blocks.rowsBetween(
            Window.unboundedPreceding, -1
        )
        window = self._ordered(self._block, self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._with_carry(
            agg_expr, expr(f"{aggregate}(_summary)").over(preceding_blocks)
        )
        combined = expr(
            _COMBINE_TEMPLATES[aggregate].format(own=name, carried="_carry")
        )
        return self._with(
            df.withColumn(name, agg_expr.over(window))
            .withColumn(name, combined)
            .drop("_carry")
        )

    def overall(self, name: str, aggregate: str, expression: str) -> Self:
        group_agg = expr(f"{aggregate}(_summary)").over(Window.partitionBy(*self.keys))
        df = self._with_carry(expr(f"{aggregate}({expression})"), group_agg)
        return self._with(df.withColumnRenamed("_carry", name))

    def regroup(
        self, run_id_col: str, constant_cols: Sequence[str], aggregates: Sequence[str]
    ) -> Self:
        first_block = (
            f"-max({_BLOCK_COLUMN})" if self.descending else f"min({_BLOCK_COLUMN})"
        )
        return super().regroup(
            run_id_col,
            constant_cols,
            [*aggregates, f"{first_block} AS {_BLOCK_COLUMN}"],
        )

    @property
    def _block(self) -> tuple[str, ...]:
        return (*self.keys, _BLOCK_COLUMN)

    @property
    def _across_blocks(self) -> WindowSpec:
        return self._ordered(self.keys, [_BLOCK_COLUMN])

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        """Aggregate `summary` per block as `_summary`, then add the window expression `carry` over it as `_carry`."""
        df = materialize(self.frame)
        block_summaries = df.groupBy(*self._block).agg(summary.alias("_summary"))
        return df.join(
            block_summaries.select(*self._block, carry.alias("_carry")),
            list(self._block),
        )


def _sample_split_points(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sample about `pieces` order values per hot key into `_cuts`, a sorted array of split points.

    Sampling only affects load balancing. The result is materialized so that task retries see the same split points.
    It is safe to broadcast: there are at most 2 * `pieces` points per key, and `find_hot_keys` bounds `pieces`.
    """
    sampled = (
        df.select(*keys, *order)
        .join(broadcast(hot_keys), list(keys))
        .filter("rand(0) * group_rows < pieces")
    )
    split_points = F.slice(
        sort_array(collect_set(struct(*order))), 1, 2 * col("pieces")
    )
    return materialize(
        sampled.groupBy(*keys, "pieces").agg(split_points.alias("_cuts")).drop("pieces")
    )


def _with_blocks(
    df: DataFrame, split_points: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a block number by binary search of `split_points`, dropping groups that have none."""
    max_split_points = split_points.agg(F.max(size("_cuts"))).first()[0] or 0
    assigned = df.join(broadcast(split_points), list(keys)).withColumn(
        _BLOCK_COLUMN, lit(0)
    )
    for bit in reversed(range(max_split_points.bit_length())):
        candidate = f"{_BLOCK_COLUMN} + {1 << bit}"
        at_or_after_split = (
            f"try_element_at(_cuts, {candidate}) <= struct({', '.join(order)})"
        )
        assigned = assigned.withColumn(
            _BLOCK_COLUMN,
            expr(f"if({at_or_after_split}, {candidate}, {_BLOCK_COLUMN})"),
        )
    return assigned.drop("_cuts")
