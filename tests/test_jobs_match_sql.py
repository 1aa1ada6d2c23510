"""Tests that every job with a reference SQL query returns the same rows as that query in DuckDB.

The physical plans must also be free of cross joins and Python UDF evaluation.
"""

import inspect
import re
from concurrent.futures import Future

import pytest

from linkpace.plans.catalog import all_jobs
from linkpace.session import overridden
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    connect_duckdb,
    get_physical_plan,
    run_jobs_concurrently,
)

JOBS = all_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}

# Jobs whose plan changes when keys are skewed or the road network is too large to broadcast.
SIZE_DEPENDENT = (
    "answer_lookup_requests",
    "archive_log_by_time",
    "leader_gaps",
    "link_delay_ranking",
    "link_traversals",
    "map_speed_grid",
    "od_travel_time_matrix",
    "route_shares",
    "signal_phase_stats",
    "stop_episodes",
    "time_space_speed_grid",
    "trajectory_breaks",
    "travel_time_reliability",
    "trip_summaries",
    "turning_movements",
    "validate_log_against_network",
    "virtual_detector_counts",
)


def run_selected(spark, request, data_dir: str) -> dict[str, Future]:
    """Run only the jobs needed by the selected tests that use the requesting fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return run_jobs_concurrently(
        spark, [JOBS[test.callspec.params["name"]] for test in tests], data_dir
    )


@pytest.fixture(scope="module")
def recorded_runs(spark, request, tiny_dir):
    return run_selected(spark, request, tiny_dir)


@pytest.fixture(scope="module")
def odd_runs(spark, request, awkward_dir):
    return run_selected(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def split_runs(spark, request, awkward_dir):
    with overridden(spark, LARGE_SCALE_CONF):
        return run_selected(spark, request, awkward_dir)


def assert_matches_sql(runs: dict[str, Future], job_name: str, data_dir: str) -> None:
    result_df = runs[job_name].result()
    expected = connect_duckdb(data_dir).sql(STATEMENTS[job_name])
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_recorded_data(recorded_runs, tiny_dir, name):
    assert_matches_sql(recorded_runs, name, tiny_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_data(odd_runs, awkward_dir, name):
    assert_matches_sql(odd_runs, name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_skew_handling_and_no_broadcast(split_runs, awkward_dir, name):
    assert_matches_sql(split_runs, name, awkward_dir)
