"""Test the core jobs' physical plans for predicate pushdown, column pruning, shuffles and repeated parsing."""

import re

import pytest

from linkpace.operators.time_spans import build_time_range_filter
from linkpace.plans import journeys, quality, records, roads
from linkpace.workspace import materialize
from tests.support import assert_rows, frame, get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize("job", [records.log_step_stats, records.log_window_stats])
def test_stats_use_pushdown_partial_aggregation_and_one_shuffle(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    plan = get_physical_plan(result_df)
    assert (
        "GreaterThan(v,0.0)" in plan
        and "ReadSchema: struct<t:double,link:string,v:double>" in plan
    )
    assert "partial_avg" in plan and count_shuffles(result_df) == 1


def test_snapshot_pushes_down_filter_without_shuffle(spark, tiny_dir):
    result_df = records.snapshot_at_timestep(spark, tiny_dir)
    assert (
        "EqualTo(t,1800.0)" in get_physical_plan(result_df)
        and count_shuffles(result_df) == 0
    )


@pytest.mark.parametrize(
    "job",
    [journeys.link_traversals, journeys.stop_episodes, roads.time_space_speed_grid],
)
def test_transformations_on_same_keys_share_one_shuffle(spark, tiny_dir, job):
    assert count_shuffles(job(spark, tiny_dir)) == 1


def test_filters_on_decoded_fields_do_not_reparse_json(spark, tiny_dir):
    plan = get_physical_plan(quality.compare_runs(spark, tiny_dir))
    assert plan.count("from_json(ArrayType(") == 1
    assert not any(
        "from_json" in line
        for line in plan.splitlines()
        if line.startswith("Condition")
    )


def test_decoding_does_not_shuffle(spark, tiny_dir):
    assert count_shuffles(records.decoded_messages(spark, tiny_dir)) == 0


@pytest.fixture(scope="module")
def history(spark):
    return materialize(spark.range(-100, 10_000).selectExpr("double(id) AS t"))


def test_time_range_filter_pushes_down_separate_range_for_late_row(spark, history):
    filtered_df = history.filter(
        build_time_range_filter(
            frame(spark, "t double", [(-5,), (8999,), (9000,)]), "t", "t", margin=1
        )
    )
    assert_rows(filtered_df, [(t,) for t in (-6, -5, -4, 8998, 8999, 9000, 9001)])
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(t,-6.0)" in get_physical_plan(
        filtered_df
    )


def test_time_range_filter_covers_all_times_in_sparse_batch(spark, history):
    batch_df = history.filter("t % 100 = 0")
    assert batch_df.exceptAll(
        history.filter(build_time_range_filter(batch_df, "t", "t", margin=1))
    ).isEmpty()
