"""Tests that every job succeeds on empty input tables."""

import pytest

from streamgauge.plans.registry import all_jobs
from tests.support.side_by_side import run_jobs_in_parallel

# Row counts for jobs that emit rows even on empty input: logs of their own steps, or a fixed grid.
ROWS_WITHOUT_INPUT = {
    "log_volume_forecast": 168,
    "monitored_ingest_job": 4,
    "observed_run_summary": 1,
    "trip_batch_failure_capture": 4,
    "trip_observed_load_metrics": 2,
    "trip_stream_resume": 4,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    yield from run_jobs_in_parallel(request, spark, empty_dir)


@pytest.mark.parametrize("name", all_jobs())
def test_job_runs_on_empty_tables(empty_results, name):
    assert len(empty_results[name].result()) == ROWS_WITHOUT_INPUT.get(name, 0)
