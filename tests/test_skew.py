"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lag, spark_partition_id

from linkpace.network.propagation import Edges
from linkpace.operators import ranking
from linkpace.operators.sequences import OrderedGroups
from linkpace.operators.skew import find_hot_keys, lookup_join
from linkpace.session import overridden
from linkpace.traffic.grids import build_time_space_grid
from linkpace.workspace import materialize
from tests.support import (
    assert_rows,
    frame,
    make_links_df,
    get_physical_plan,
    make_road,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 600 rows for the key 'hot' and 10 for each of 20 other keys, with some null values."""
    rng = random.Random(1)
    keys = ["hot"] * 600 + [f"k{n % 20}" for n in range(200)]
    rows = [
        (key, float(t), rng.choice([None, *range(9)])) for t, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return frame(spark, "key string, t double, value int", rows)


def max_partition_row_count(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_find_hot_keys_returns_only_keys_above_per_task_threshold(skewed, as_if_huge):
    assert_rows(
        find_hot_keys(skewed, ["key"]).select("key", "group_rows"), [("hot", 600)]
    )
    assert find_hot_keys(skewed, ["t"]) is None
    assert find_hot_keys(skewed.limit(0), ["key"]) is None


def test_lookup_join_respects_broadcast_threshold(spark, skewed):
    lookup_df = frame(spark, "key string, extra int", [("hot", 1)])
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, lookup_df, ["key"])
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, lookup_df, ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    facts_df = skewed.repartition(8, "t")
    lookup_df = frame(
        spark,
        "key string, extra int",
        [("hot", 1), ("k3", 2), (None, 3), ("unused", 4)],
    )
    assert_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", ["'hot'", "string(NULL)"])
def test_salted_join_distributes_duplicate_rows(spark, as_if_huge, hot_key):
    duplicates_df = spark.range(0, 1200, numPartitions=24).selectExpr(
        f"if(id = 0, 'other', {hot_key}) AS key"
    )
    with overridden(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(
            duplicates_df,
            frame(spark, "key string, extra int", [("hot", 1)]),
            ["key"],
            "left",
        )
        assert max_partition_row_count(joined_df) <= 600


def test_ordered_groups_distribute_hot_key_across_partitions(spark, skewed, as_if_huge):
    with overridden(spark, NO_COALESCE_CONF):
        assert (
            max_partition_row_count(
                OrderedGroups.of(skewed, ["key"], ["t"]).previous(before="value").rows
            )
            <= 400
        )


@pytest.mark.parametrize("descending", [False, True])
def test_blocked_ordered_groups_match_native_window_functions(
    skewed, as_if_huge, descending
):
    groups = OrderedGroups.of(skewed, ["key"], ["t"])
    assert groups.blocked
    result = (
        (groups.reversed() if descending else groups)
        .previous(before="value")
        .running("so_far", "sum", "value")
        .running("lowest", "min", "value * t")
        .overall("highest", "max", "value * t")
    )
    window = Window.partitionBy("key").orderBy(desc("t") if descending else "t")
    expected_df = skewed.select(
        "*",
        lag("value").over(window),
        F.sum("value").over(window),
        F.min(expr("value * t")).over(window),
        F.max(expr("value * t")).over(Window.partitionBy("key")),
    )
    assert_rows(result.rows, expected_df)


def test_run_can_span_multiple_blocks(skewed, as_if_huge):
    hot_group = OrderedGroups.of(skewed.filter("key = 'hot'"), ["key"], ["t"])
    runs = hot_group.runs("run", "t IN (0, 7, 590)", [], "count(*) AS n")
    assert_rows(
        runs.previous(before="n").rows,
        [("hot", 1, 7, None), ("hot", 2, 583, 7), ("hot", 3, 10, 583)],
    )


def test_row_numbers_and_ranks_are_global_across_range_partitions(
    spark, skewed, as_if_huge
):
    with overridden(spark, NO_COALESCE_CONF):
        numbered_df = ranking.with_row_number(skewed, [desc("t")]).select(
            "t", "position"
        )
        assert_rows(numbered_df, [(float(t), 800 - t) for t in range(800)])
        keys = sorted(row.key for row in skewed.collect())
        assert_rows(
            ranking.rank_distinct_values(skewed, "key"),
            {(key, keys.count(key), keys.index(key) + 1) for key in keys},
        )


def test_materialized_ranks_are_read_without_shuffle(skewed, as_if_huge, capsys):
    ranking.rank_distinct_values(skewed, "key").explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_percentiles_are_exact_for_hot_keys(skewed, as_if_huge):
    df = skewed.selectExpr("key", "floor(t / 3) * coalesce(value, 1) AS value")
    values_by_key = {}
    for key, value in sorted(df.collect()):
        values_by_key.setdefault(key, []).append(value)
    grouped_counts = ranking.cumulative_value_counts(df, ["key"], "value").groupBy(
        "key"
    )
    assert_rows(
        grouped_counts.agg(ranking.median("value"), ranking.percentile("value", 90)),
        [
            (key, statistics.median(values), values[len(values) * 9 // 10 - 1])
            for key, values in values_by_key.items()
        ],
    )


def test_grid_partition_size_stays_bounded_for_large_log(spark):
    log_df = spark.range(2_000_000).selectExpr(
        "'AB' AS link", "id div 100 * 60D AS t", "0D AS x", "double(id % 4) AS v"
    )
    cells_df = build_time_space_grid(
        materialize(log_df), make_links_df(spark, [make_road("A", "B")])
    )
    partition_stats = (
        cells_df.groupBy(
            spark_partition_id(), "records", "median_speed", "stopped_share"
        )
        .count()
        .collect()
    )
    assert {
        (row.records, row.median_speed, row.stopped_share) for row in partition_stats
    } == {(100, 1.5, 0.25)}
    reading_counts = [row.records * row["count"] for row in partition_stats]
    assert sum(reading_counts) == 2_000_000 and max(reading_counts) <= 600_000


def test_sampling_detects_hot_key_and_estimates_row_count(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    with overridden(spark, {"spark.sql.shuffle.partitions": 8}):
        (hot_key_row,) = find_hot_keys(df, ["key"]).collect()
    assert hot_key_row.key == -1 and hot_key_row.group_rows == pytest.approx(
        200_000, rel=0.1
    )


def test_repartition_by_rank_splits_hot_value_into_balanced_ordered_partitions(
    spark, as_if_huge
):
    df = spark.range(0, 150_000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, 40, id % 100) AS t"
    )
    partitioned_df = ranking.repartition_by_rank(
        df, "t", ranking.rank_distinct_values(df, "t")
    )
    partition_stats = sorted(
        partitioned_df.groupBy(spark_partition_id())
        .agg(count("*"), F.min("t"), F.max("t"))
        .collect()
    )
    assert [size for _, size, _, _ in partition_stats] == pytest.approx(
        [25_000] * 6, rel=0.05
    )
    bounds = [t for _, _, min_t, max_t in partition_stats for t in (min_t, max_t)]
    assert bounds == sorted(bounds)


def test_outgoing_hub_edges_are_distributed_across_partitions(spark, as_if_huge):
    pairs = [("hub", n) for n in range(600)] + [("side", 0), ("unvisited", 1)]
    with overridden(spark, NO_COALESCE_CONF):
        edges = Edges(frame(spark, "tail string, head int", pairs))
        outgoing_df = edges.leaving(
            frame(spark, "node string", [("hub",), ("side",), ("dead end",)])
        )
        assert_rows(outgoing_df.select("node", "head"), pairs[:-1])
        assert max_partition_row_count(outgoing_df) <= 300
