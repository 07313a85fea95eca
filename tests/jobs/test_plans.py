"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from streamgauge.operators.dedup import drop_copies
from streamgauge.plans.registry import all_jobs
from streamgauge.sources.tables import read_table

# Jobs that depend on row order, either globally or within a run, query, session or computer.
ORDERED_JOBS = [
    "batch_host_counters",
    "counter_gap_fill",
    "failed_run_log_context",
    "progress_gaps",
    "query_backlog_episodes",
    "query_crash_loops",
    "query_restart_history",
    "run_concurrency_peaks",
]


@pytest.fixture
def plan_of(spark, awkward_dir, no_broadcast, capsys):
    def explain_job(name):
        all_jobs()[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_ordered_jobs_chunk_windows_and_avoid_cross_joins_broadcasts_and_udfs(
    plan_of, name
):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\(.*?specifiedwindowframe", plan)
    assert windows and all(
        "_chunk" in window or "_slot" in window for window in windows
    )
    assert not re.search("CartesianProduct|NestedLoop|Broadcast|Python|Arrow", plan)


def test_partial_deduplication_runs_before_shuffle(spark, awkward_dir, capsys):
    drop_copies(read_table(spark, awkward_dir, "log_records"), ["record_id"]).explain()
    _, _, pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "batch_duration_percentiles",
            "GreaterThan(num_input_rows,0)",
            "observed_metrics",
        ),
        (
            "batch_host_counters",
            "EqualTo(additional_context.counter_name,cpu_percent)",
            "level",
        ),
        ("failed_run_log_context", "IsNotNull(exception_text)", "stack"),
        ("log_message_patterns", "IsNotNull(message)", "stack"),
        ("run_root_causes", "IsNotNull(exception_text)", "error_class"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert any(pushed in filters for filters in re.findall("PushedFilters: .*", plan))
    assert all(unread not in columns for columns in re.findall("ReadSchema: .*", plan))
