"""Test the speed filter, time bucketing and core statistics on handwritten test data."""

import pytest

from linkpace.functions.numeric import time_bucket
from linkpace.operators import positions, speed_stats
from tests.support import INF, NAN, assert_rows, frame, make_log_df, make_reading


def test_filter_moving_keeps_only_positive_speeds(spark):
    log_df = make_log_df(
        spark,
        [make_reading(v=v, link="arrived") for v in (0.25, INF, 0.0, -1.0, None, NAN)],
    )
    assert_rows(positions.filter_moving(log_df).select("v"), [(0.25,), (INF,)])


def test_time_bucket_rounds_down_and_returns_null_for_invalid_times(spark):
    expected = [
        (0.0, 0),
        (29.999, 0),
        (30.0, 30),
        (-5.0, -30),
        (-1e-300, -30),
        (NAN, None),
        (INF, None),
    ]
    expected += [(1e300, None), (None, None)]
    times_df = frame(spark, "t double", [(t,) for t, _ in expected])
    assert_rows(times_df.select("t", time_bucket(30)), expected)


@pytest.mark.parametrize("width", [0, -30, 2.5])
def test_time_bucket_requires_positive_integer_width(spark, width):
    with pytest.raises(ValueError):
        time_bucket(width)


def test_timesteps_without_moving_vehicles_are_included(spark):
    log_df = make_log_df(
        spark,
        [
            make_reading(t=5, v=0),
            make_reading(t=-5),
            make_reading(t=-5),
            make_reading(t=NAN),
            make_reading(t=None),
        ],
    )
    assert_rows(positions.timesteps(log_df), [(-5.0, 1), (5.0, 2)])
    assert_rows(positions.moving_counts(log_df), [(-5.0, 2), (5.0, 0)])


def test_snapshot_at_nan_is_empty(spark):
    assert positions.snapshot_at(
        make_log_df(spark, [make_reading(t=NAN)]), NAN
    ).isEmpty()


def test_sort_by_time_puts_nan_and_null_last(spark):
    log_df = make_log_df(
        spark, [make_reading(t=t) for t in (None, 10.0, NAN, -5.0, INF)]
    )
    assert [str(row.t) for row in positions.sort_by_time(log_df).collect()] == [
        "-5.0",
        "10.0",
        "inf",
        "nan",
        "None",
    ]


def test_step_stats_count_duplicates_and_null_speeds(spark):
    log_df = make_log_df(
        spark,
        [
            make_reading(v=10),
            make_reading(v=10),
            make_reading(v=None),
            make_reading(link=None, v=NAN),
            make_reading(link=None),
        ],
    )
    assert_rows(
        speed_stats.step_stats(log_df),
        [(0.0, "AB", 3, 10.0, 10.0, 10.0), (0.0, None, 2, NAN, 10.0, NAN)],
    )


def test_rollup_means_are_weighted_by_record_count(spark):
    log_df = make_log_df(
        spark, [make_reading(t=0, v=10)] * 3 + [make_reading(t=45, v=30)]
    )
    rollup_df = speed_stats.compute_window_rollups(log_df, (20, 50)).filter(
        "width = 50"
    )
    assert_rows(
        rollup_df,
        [
            (50, "link", 0, "AB", 4, 15.0, 10.0, 30.0),
            (50, "network", 0, None, 4, 15.0, 10.0, 30.0),
        ],
    )


def test_rank_by_speed_returns_fastest_links_first(spark):
    speeds = {
        "nan": NAN,
        "none": None,
        "b": 10.0,
        None: 10.0,
        "a": 10.0,
        "top": 30.0,
        "low": -1.0,
    }
    summary_df = speed_stats.summarize_links(
        make_log_df(spark, [make_reading(link=link, v=v) for link, v in speeds.items()])
    )
    ranked = [
        (row.position, row.link)
        for row in speed_stats.rank_by_speed(summary_df).collect()
    ]
    assert ranked == list(enumerate(["top", "a", "b", None, "low", "nan", "none"], 1))
