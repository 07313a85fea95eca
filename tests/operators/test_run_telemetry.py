"""Example-based tests for telemetry derived from run start, progress and end events."""

import json

from streamgauge.operators import batches, event_logs, records
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.rows import frame, progress, make_run_end, make_run_start


def make_progress_with_metrics(run_id, batch_id, count, mean):
    metric = {"cnt": count, "avg_value": mean}
    return progress(
        run_id, batch_id, observed_metrics={"metric": metric}, query_name="rides"
    )


def test_batch_without_mean_adds_to_row_count_but_not_batch_count(spark):
    rows = [
        *[make_progress_with_metrics("uneven", 0, "1", "10")] * 3,
        make_progress_with_metrics("uneven", 1, "3", "2"),
        make_progress_with_metrics("uneven", 2, "5", "NaN"),
        make_progress_with_metrics("idle", 0, "0", None),
        progress("unmeasured", 0),
    ]
    assert_same_rows(
        batches.run_totals(frame(spark, "query_progress", rows)),
        [
            ("uneven", 9, 2, 6.0, 4.0),
            ("idle", 0, 0, 0.0, None),
            ("unmeasured", 0, 0, 0.0, None),
        ],
    )


def test_audit_row_includes_last_batch_and_total_row_counts(spark):
    rows = [
        progress("first", 0, num_input_rows=70),
        progress("restart", 1, num_input_rows=4),
    ]
    labels = records.AuditLabels("billing", "plain")
    (audit,) = collect_dicts(
        records.build_query_audit_rows(
            frame(spark, "query_progress", rows), "t", labels
        )
    )
    assert (audit["TotalInputRowsCount"], audit["RunInputRowsCount"]) == (4, 74)
    assert (audit["Application"], audit["RequiredClusterfeature"]) == (
        "billing",
        "plain",
    )


def test_end_event_gets_query_name_from_start_event(spark):
    records_df = records.build_event_records(
        frame(spark, "run_starts", [make_run_start("a", query_name="100%s")]),
        frame(
            spark,
            "query_progress",
            [make_progress_with_metrics("a", 0, "7", "1"), progress("a", 1)],
        ),
        frame(spark, "run_ends", [make_run_end("a"), make_run_end("start was lost")]),
    )
    assert [
        message for (message,) in collect_sorted_tuples(records_df.select("message"))
    ] == [
        "100%s [query] started",
        "100%s [query] terminated",
        "7 rows were processed",
        "None [query] terminated",
    ]


def test_percentiles_are_exact_across_histogram_chunks(spark):
    durations = sorted(i**2 // 3 for i in range(1_000))
    rows = [
        progress("a", batch, batch_duration=ms) for batch, ms in enumerate(durations)
    ]
    (row,) = collect_dicts(
        batches.duration_percentiles(frame(spark, "query_progress", rows), (1, 50, 100))
    )
    assert [row["p1_ms"], row["p50_ms"], row["p100_ms"]] == [
        durations[n] for n in (9, 499, 999)
    ]


def test_progress_reports_support_event_logs(spark):
    metric_schema = {"fields": [{"name": "avg_value"}, {"name": "cnt"}]}
    metrics = [
        {"cnt": 1, "avg_value": 10},
        {"schema": json.dumps(metric_schema), "values": "[2.0, 3]"},
        {"schema": metric_schema, "values": [6.0, 4]},
    ]
    batch = {
        **{"id": "query", "runId": "a", "timestamp": "2025-03-03T00:00:00Z"},
        **{"batchDuration": 5, "durationMs": {"addBatch": 4}},
        "sources": [
            {"numInputRows": 2, "endOffset": {"logOffset": 1}},
            {"numInputRows": 3},
            {},
        ],
    }
    events = [
        {
            "Event": "x$QueryProgressEvent",
            "progress": {
                **batch,
                "batchId": batch_id,
                "observedMetrics": {"metric": metric},
            },
        }
        for batch_id, metric in enumerate(metrics)
    ]
    lines = [
        {"line_id": line_id, "body": json.dumps(event)}
        for line_id, event in enumerate(events)
    ]
    log_df = frame(spark, "event_log_lines", lines)
    summary_df = event_logs.summarize_runs(log_df, add_up_sources=True)
    assert_same_rows(summary_df.select("batches", "input_rows"), [(3, 15)])
    progress_df = event_logs.progress_records(log_df)
    assert progress_df.dtypes == frame(spark, "query_progress", []).dtypes
    assert_same_rows(batches.run_totals(progress_df), [("a", 8, 3, 6.0, 5.0)])
    assert_same_rows(
        progress_df.selectExpr("sources[0].end_offset"), [('{"logOffset":1}',)] * 3
    )
