"""Example-based tests for the query, dataset and exporter health reports."""

from datetime import timedelta

from streamgauge.models.metric_levels import flag_outliers
from streamgauge.operators import lineage, logs, runs
from streamgauge.operators.trips import DROPOFF, PICKUP
from streamgauge.plans.sessions.jobs import telemetry_delivery_quality
from streamgauge.plans.trips.jobs import trip_landing_lag_daily
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.rows import (
    at,
    make_cpu_sample,
    frame,
    make_log_record,
    progress,
    make_run_end,
    make_run_start,
    make_trip_line,
    write_tables,
)


def test_availability(spark):
    # Each run is (query ID, start minute, end minute, crashed).
    history = [
        ("dead", 0, 1, True),
        *[("recovered", 0, 1, True), ("recovered", 10, None, False)],
        *[("paused", 0, 10, False), ("paused", 50, 60, False)],
        *[
            ("doubled", 0, 30, True),
            ("doubled", 20, 40, False),
            ("doubled", 90, 100, False),
        ],
    ]
    starts, ends = [], []
    for query, start, end, crashed in history:
        run = {"run_id": f"{query} {start}", "query_id": query}
        starts.append(make_run_start(ts=at(minutes=start), **run))
        if end is not None:
            failure = "x.Timeout" if crashed else None
            ends.append(
                make_run_end(seen_at=at(minutes=end), exception_text=failure, **run)
            )
    last_batch = progress(
        "recovered 10", 7, at(minutes=99), query_id="recovered", batch_duration=60_000
    )
    result = runs.availability(
        frame(spark, "run_starts", starts * 2),
        frame(spark, "query_progress", [last_batch]),
        frame(spark, "run_ends", ends * 2),
    )
    assert_same_rows(
        result,
        [
            ("dead", 1, 1, 0, 60.0, 5_940.0, None, 0.01),
            ("recovered", 2, 1, 1, 5_460.0, 540.0, 540.0, 0.91),
            ("paused", 2, 0, 0, 1_200.0, 0.0, None, 1.0),
            ("doubled", 3, 1, 0, 3_000.0, 0.0, None, 1.0),
        ],
    )


def test_outliers_do_not_skew_baseline(spark):
    means = {
        "noisy": [9, 10, 11] * 6 + [1e6] * 2,
        "flat": [10] * 18 + [1e6] * 2,
        "constant": [10] * 20,
        "young": [10] * 10 + [1e6],
    }
    rows = [
        progress(query, batch, query_id=query)
        | {"observed_metrics": {"metric": {"avg_value": str(mean)}}}
        for query in means
        for batch, mean in enumerate(means[query])
    ]
    outliers_df = flag_outliers(frame(spark, "query_progress", rows)).filter(
        "is_outlier"
    )
    assert_same_rows(
        outliers_df.select("query_id", "usual_value", "score"),
        [("noisy", 10.0, 999_990 / 1.4826), ("flat", 10.0, 10 / 1.2533)] * 2,
    )


def test_freshness_uses_per_dataset_row_counts(spark):
    def make_batch(day, output_rows, **input_rows):
        sources = [
            {"description": f"In[/{name}]", "num_input_rows": input_rows[name]}
            for name in input_rows
        ]
        sink = {"description": "Out[/out]", "num_output_rows": output_rows}
        return progress(
            "run", day, at(days=day), batch_duration=0, sources=sources, sink=sink
        )

    rows = [
        make_batch(0, output_rows=-1, idle=None, busy=5),
        make_batch(10, output_rows=0, idle=0, busy=10),
    ]
    assert collect_sorted_tuples(
        lineage.compute_freshness(frame(spark, "query_progress", rows))
    ) == [
        ("/busy", 0, 1, None, at(days=10), False, None),
        ("/idle", 0, 1, None, at(), False, None),
        ("/out", 1, 0, at(), None, True, 864_000),
    ]


def test_exception_trends_compare_rates_and_require_significance(spark):
    # (before, after) record counts per exception type; traffic doubles from 1,000 to 2,000.
    counts = {
        None: (838, 1_644),
        "Usual": (100, 200),
        "Once": (0, 1),
        "Rare": (1, 0),
        "Brought": (0, 40),
        "Fixed": (20, 0),
        "Worse": (11, 100),
        "Better": (30, 15),
    }
    occurrences = [
        (exc_type, day)
        for exc_type in counts
        for day in (0, 1)
        for _ in range(counts[exc_type][day])
    ]
    rows = [
        make_log_record(
            i,
            at(days=day),
            level="error" if exc_type else "info",
            exception_type=exc_type,
        )
        for i, (exc_type, day) in enumerate(occurrences)
    ]
    trends_df = logs.compute_exception_trends(
        frame(spark, "log_records", rows), at(days=1), timedelta(days=1)
    )
    actual = {
        row["exception_type"]: (round(row["score"], 1), row["trend"])
        for row in collect_dicts(trends_df)
    }
    assert actual == {
        "Usual": (0.0, "steady"),
        "Once": (0.7, "steady"),
        "Rare": (-1.4, "steady"),
        "Brought": (4.5, "new"),
        "Fixed": (-6.3, "gone"),
        "Worse": (5.3, "rising"),
        "Better": (-4.8, "falling"),
    }


def test_crashes_are_grouped_by_root_cause(spark):
    timeout = (
        "x.Timeout: slow\n\tat x.Read.run(Read.scala:1)\n\tat x.Task.run(Task.scala:2)"
    )
    wrapped = f"x.Aborted: gave up\n\tat x.Job.run(Job.scala:3)\nCaused by: {timeout}"
    ends = [
        *[make_run_end("a", at(hours=1), exception_text=timeout)] * 2,
        make_run_end("b", at(hours=2), exception_text=wrapped, query_id="other"),
        make_run_end("c", exception_text="out of luck"),
        make_run_end("d"),
    ]
    assert collect_sorted_tuples(
        runs.group_by_root_cause(frame(spark, "run_ends", ends))
    ) == [
        (None, None, 1, 1, at(), at(), "c"),
        ("x.Timeout", "x.Read.run", 2, 2, at(hours=1), at(hours=2), "b"),
    ]


def test_delivery_quality_counts_duplicates_separately(spark, tmp_path):
    records = [
        make_log_record(minutes, exported_at=at(minutes=minutes))
        for minutes in (0, 10, 20, 20, 20)
    ]
    invalid_sample = make_cpu_sample(1, at(days=1), 5.0) | {"sample_time": "soon"}
    data_dir = write_tables(
        tmp_path, log_records=records, counter_samples=[invalid_sample]
    )
    assert collect_sorted_tuples(telemetry_delivery_quality(spark, data_dir)) == [
        ("counters", at(days=1).date(), 1, 0, 1, 0, None, None),
        ("logs", at().date(), 3, 2, 0, 1, 600.0, 1_200.0),
    ]


def test_landing_lag_is_measured_from_dropoff(spark, tmp_path):
    timestamps = [
        "2025-03-03 00:00:00",
        "2025-03-04 00:00:00",
        "2025-03-05 06:00:00",
        "never",
    ]
    lines = [
        make_trip_line(i, {PICKUP: ts, DROPOFF: ts}, at(days=2))
        for i, ts in enumerate(timestamps)
    ]
    result = trip_landing_lag_daily(spark, write_tables(tmp_path, trip_lines=lines))
    assert collect_sorted_tuples(result) == [
        (at(days=2).date(), 3, 1, 1, 22 * 3_600.0, 48 * 3_600.0, 3)
    ]
