"""Tests that jobs handle empty input tables without unexpected errors or spurious rows."""

import pyarrow.parquet as pq
import pytest

from linkpace.plans.catalog import all_jobs
from linkpace.quality.log_audit import RULES
from linkpace.serving.lookups import LinkNotFoundError
from tests.support import TABLES, assert_rows, run_jobs_concurrently

# Jobs that return rows even when their input is empty.
EXPECTED_ON_EMPTY_INPUT = {
    "approx_distinct_platoons": [("all", None, None, 0, 0)],
    "step_stats_envelope": [(0, [])],
    "validate_log_against_network": [(rule.name, 0, 0) for rule in RULES],
}


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{awkward_dir}/{table}.parquet").empty_table(),
            empty_dir / f"{table}.parquet",
        )
    return run_jobs_concurrently(spark, all_jobs().values(), str(empty_dir))


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name != "serve_link_step_stats"]
)
def test_job_handles_empty_input(runs, name):
    assert_rows(runs[name].result(), EXPECTED_ON_EMPTY_INPUT.get(name, []))


def test_link_lookup_raises_not_found_on_empty_input(runs):
    assert isinstance(runs["serve_link_step_stats"].exception(), LinkNotFoundError)
