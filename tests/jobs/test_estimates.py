"""Tests that sketches stay within their error bounds on inputs too large to represent exactly."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import fmean

import pytest

from streamgauge.plans.logs import jobs as log_jobs
from streamgauge.plans.progress.jobs import approx_batch_latency
from tests.support import plain
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import at, make_log_record, progress, write_tables


@pytest.fixture(scope="module")
def tables(awkward):
    """Return the edge-case rows combined with a large volume of typical rows."""
    rng = Random(1)
    bulk_records = [
        make_log_record(
            1_000 + index,
            at(days=rng.choice([0, 1, 6, 7, 9])),
            session_id=rng.randrange(60_000),
            level=rng.choice(["info", "error"]),
            message=f"message {int(rng.paretovariate(0.3))}",
            dimensions={"notebook_name": "crowd", "request": str(index), "unset": None},
        )
        for index in range(70_000)
    ]
    batches = [
        progress(
            "long",
            batch_id,
            query_name="crowd",
            batch_duration=int(rng.expovariate(1e-4)),
        )
        for batch_id in range(30_000)
    ]
    return {
        "log_records": bulk_records + awkward["log_records"],
        "query_progress": batches + awkward["query_progress"],
    }


@pytest.fixture(scope="module")
def data_dir(spark, tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


def about(exact_count):
    return pytest.approx(
        exact_count, abs=max(0.05 * exact_count, 2) if exact_count else 0
    )


def test_approx_batch_latency_is_within_error_bounds(spark, data_dir, tables):
    durations_by_group = defaultdict(list)
    for batch in plain.deduplicate(tables["query_progress"], "run_id", "batch_id"):
        for group in (("name", batch["query_name"]), ("all", None)):
            durations_by_group[group].append(batch["batch_duration"])
    result = collect_sorted_tuples(approx_batch_latency(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(durations_by_group.keys())
    for scope, name, count, *estimates in result:
        durations = durations_by_group[scope, name]
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert (
                fmean(duration < estimate for duration in durations) <= quantile + 0.005
            )
            assert (
                fmean(duration <= estimate for duration in durations)
                >= quantile - 0.005
            )


def test_approx_dimension_cardinality_is_within_error_bounds(spark, data_dir, tables):
    values_by_key = defaultdict(list)
    for record in tables["log_records"]:
        for key, value in (record["dimensions"] or {}).items():
            values_by_key[key].append(value)
    assert collect_sorted_tuples(
        log_jobs.approx_dimension_cardinality(spark, data_dir)
    ) == [
        (key, len(values), values.count(None), about(len(set(values) - {None})))
        for key, values in sorted(values_by_key.items())
    ]


def test_approx_frequent_messages_reports_heavy_hitters_with_exact_counts(
    spark, data_dir, tables
):
    counts = Counter(record["message"] for record in tables["log_records"])
    del counts[None]
    reported = dict(
        collect_sorted_tuples(log_jobs.approx_frequent_messages(spark, data_dir))
    )
    frequent = {
        message for message, count in counts.items() if count >= 0.005 * counts.total()
    }
    assert frequent and frequent <= reported.keys()
    for message, estimate in reported.items():
        assert estimate == counts[message] >= 0.004 * counts.total()


def test_approx_active_sessions_is_within_error_bounds(spark, data_dir, tables):
    active_sessions = defaultdict(set)
    error_sessions = defaultdict(set)
    for record in tables["log_records"]:
        if record["session_id"] is not None:
            group = (record["dimensions"] or {}).get("notebook_name"), record[
                "ts"
            ].date()
            active_sessions[group].add(record["session_id"])
            if plain.is_error(record):
                error_sessions[group].add(record["session_id"])

    def rolling_count(sessions, notebook, day, window_days):
        daily_sessions = (
            sessions.get((notebook, day - timedelta(offset)), ())
            for offset in range(window_days)
        )
        return about(len(set().union(*daily_sessions)))

    result = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            log_jobs.approx_active_sessions(spark, data_dir)
        )
    }
    assert result == {
        key: (
            rolling_count(active_sessions, *key, 1),
            rolling_count(active_sessions, *key, 7),
            rolling_count(error_sessions, *key, 7),
        )
        for key in active_sessions
    }
