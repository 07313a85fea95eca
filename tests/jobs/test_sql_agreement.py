"""Test that each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from streamgauge.plans.expected_sql import load_expected_sql
from streamgauge.plans.registry import all_jobs
from tests.support.compare import assert_matches_sql
from tests.support.side_by_side import run_jobs_in_parallel

JOBS_WITH_SQL = [name for name, job in all_jobs().items() if load_expected_sql(job)]


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    yield from run_jobs_in_parallel(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    yield from run_jobs_in_parallel(request, spark, awkward_dir, no_broadcast_conf)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_results, sample_dir, name):
    assert_matches_sql(sample_results[name].result(), name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    awkward_results, awkward_dir, name
):
    assert_matches_sql(awkward_results[name].result(), name, awkward_dir)
