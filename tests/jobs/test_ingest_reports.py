"""Tests for jobs that run queries, checked against pure Python reference results."""

import json
from statistics import fmean

import pytest

from streamgauge.operators import records
from streamgauge.plans.counters.jobs import counter_file_ingest
from streamgauge.plans.ingest import jobs
from streamgauge.plans.periods import SECOND_WEEK, TRIP_CUTOFFS
from streamgauge.plans.progress.jobs import progress_payload_archive
from streamgauge.plans.trips.jobs import trip_batch_failure_capture
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.rows import frame


@pytest.fixture
def weeks(awkward):
    """Split trip lines into those that landed in the first week and those that landed later."""
    lines = awkward["trip_lines"]
    return (
        [line for line in lines if line["landed_at"] < SECOND_WEEK],
        [line for line in lines if line["landed_at"] >= SECOND_WEEK],
    )


@pytest.fixture
def tick_batches(awkward):
    values_by_batch = {}
    for tick in awkward["rate_ticks"]:
        values_by_batch.setdefault(tick["batch_no"], []).append(tick["value"])
    return values_by_batch


def test_monitored_ingest_job(spark, awkward_dir, weeks):
    week1_count, week2_count = (len(plain.parse_json_objects(lines)) for lines in weeks)
    result = collect_sorted_tuples(jobs.monitored_ingest_job(spark, awkward_dir))
    assert [row[:4] for row in result] == [
        (1, "batch_loaded", "traces", week1_count + week2_count),
        (2, "started", "traces", None),
        (3, "progress", "traces", week1_count),
        (4, "progress", "traces", week2_count),
        (5, "terminated", "traces", None),
        (6, "stream_succeeded", "traces", week1_count + week2_count),
        (7, "audit", records.AUDIT_STREAM, len(weeks[1])),
    ]
    started_msg, progress_msg, _, terminated_msg = (row[4] for row in result[1:5])
    assert started_msg.startswith("nytaxi_query [") and started_msg.endswith(
        "] started"
    )
    assert progress_msg == f"{week1_count} rows were processed"
    assert terminated_msg == started_msg.replace("started", "terminated")


def test_trip_stream_audit_upload(spark, awkward_dir, weeks):
    (audit,) = collect_dicts(jobs.trip_stream_audit_upload(spark, awkward_dir))
    assert None not in audit.values()
    assert audit["TotalInputRowsCount"] == len(weeks[1])
    assert audit["RunInputRowsCount"] == sum(map(len, weeks))
    assert audit["JobName"] == "nytaxi_query"
    assert audit["CurrentTableName"].endswith("_nytaxi")


def test_trip_batch_failure_capture(spark, awkward_dir, awkward):
    count = len(plain.parse_json_objects(awkward["trip_lines"]))
    failure = ("true", "exceptions", "error", True, None, "MissingColumnError")
    assert collect_sorted_tuples(trip_batch_failure_capture(spark, awkward_dir)) == [
        (1, "dataframe_display_error", *failure),
        (1, "read_data_files_error", *failure),
        (
            2,
            "taxidata_ingestion_status",
            "success",
            "traces",
            "info",
            False,
            count,
            None,
        ),
    ]


def test_observed_approx_metrics(spark, awkward_dir, weeks):
    reports = collect_sorted_tuples(jobs.observed_approx_metrics(spark, awkward_dir))
    assert [report[0] for report in reports] == [1, 2]
    for lines, (_, count, zone_count, p95) in zip(weeks, reports, strict=True):
        trips = plain.parse_json_objects(lines)
        zones = {plain.bigint(trip.get("pickup_zone")) for trip in trips} - {None}
        parsed_amounts = (plain.double(trip.get("total_amount")) for trip in trips)
        amounts = [amount for amount in parsed_amounts if amount is not None]
        assert (count, zone_count) == (len(trips), len(zones))
        assert fmean(amount < p95 for amount in amounts) <= 0.96
        assert fmean(amount <= p95 for amount in amounts) >= 0.94


def test_observed_rate_stream(spark, awkward_dir, tick_batches):
    result_df = jobs.observed_rate_stream(spark, awkward_dir)
    assert_same_rows(
        result_df.select("batch_no", "cnt", "avg_value", "query_name"),
        [
            (batch_no, len(batch), fmean(batch), "Rate query")
            for batch_no, batch in tick_batches.items()
        ],
    )
    reports = collect_dicts(result_df)
    assert len({report["query_id"] for report in reports} - {None}) == 1
    for report in reports:
        logged_value = report["message"].removeprefix("Recorded metric avg_value: ")
        assert float(logged_value) == report["avg_value"]


def test_observed_run_summary(spark, awkward_dir, tick_batches):
    values = [value for batch in tick_batches.values() for value in batch]
    (summary,) = collect_dicts(jobs.observed_run_summary(spark, awkward_dir))
    assert (summary["total_rows"], summary["num_batches"]) == (
        len(values),
        len(tick_batches),
    )
    assert summary["overall_avg_value"] == pytest.approx(
        fmean(map(fmean, tick_batches.values()))
    )
    assert summary["weighted_avg_value"] == pytest.approx(fmean(values))
    assert summary["query_name"] == "Rate query" and summary["query_id"]
    assert summary["total_time_taken"] > 0


def test_counter_file_ingest(spark, awkward_dir, awkward):
    def flatten_record(file_id, record):
        context = record.get("AdditionalContext")
        context = context if isinstance(context, dict) else {}
        return (
            file_id,
            plain.timestamp(record.get("TimeGenerated"))
            or plain.timestamp(record.get("Time")),
            plain.text(record.get("Computer")),
            plain.text(context.get("InstanceName")),
            plain.text(context.get("TimeZone")),
            plain.bigint(context.get("Level")),
            plain.text(context.get("CounterName")),
            plain.double(context.get("CounterValue")),
        )

    expected = []
    for file in awkward["counter_files"]:
        parsed_body = plain.try_parse_json(file["body"])
        parsed_body = parsed_body if isinstance(parsed_body, list) else [parsed_body]
        if all(isinstance(record, dict) for record in parsed_body):
            expected += [
                flatten_record(file["file_id"], record) for record in parsed_body
            ]
    assert_same_rows(counter_file_ingest(spark, awkward_dir), expected)


def test_progress_payloads_round_trip(spark, awkward_dir, awkward):
    rows_with_metrics = [
        row
        for row in plain.deduplicate(awkward["query_progress"], "run_id", "batch_id")
        if (row["observed_metrics"] or {}).get("metric") is not None
    ]
    archive_df = progress_payload_archive(spark, awkward_dir)
    parsed_df = archive_df.select(
        records.parse_progress_payload("payload").alias("record")
    )
    expected_df = frame(spark, "query_progress", rows_with_metrics)
    # Compare as strings so that NaN values are treated as equal.
    assert str(collect_sorted_tuples(parsed_df.select("record.*"))) == str(
        collect_sorted_tuples(expected_df)
    )
    for row in collect_dicts(archive_df):
        payload = json.loads(row["payload"])
        assert "\n" not in row["payload"]
        assert row["ts"] == plain.timestamp(payload["ts"])
        assert row["trigger_ms"] == payload.get("duration_ms", {}).get(
            "triggerExecution"
        )
        assert row["sink_description"] == payload.get("sink", {}).get("description")
        first_source = (payload.get("sources") or [None])[0] or {}
        assert row["first_end_offset"] == first_source.get("end_offset")


def test_live_ingest_telemetry(spark, awkward_dir, awkward):
    batches = [[], [], []]
    for line in awkward["trip_lines"]:
        batches[sum(line["landed_at"] >= cutoff for cutoff in TRIP_CUTOFFS)].append(
            line
        )
    record_counts = [len(plain.parse_json_objects(lines)) for lines in batches]
    result = collect_sorted_tuples(jobs.live_ingest_telemetry(spark, awkward_dir))
    assert [row[:5] for row in result] == [
        (
            batch_no,
            "orc",
            sum(record_counts[:batch_no]),
            batch_no,
            f"{count} rows were processed",
        )
        for batch_no, count in enumerate(record_counts, start=1)
    ]
    reported_counts = [(json.loads(row[5])["numInputRows"], row[6]) for row in result]
    assert reported_counts == [(len(lines), len(lines)) for lines in batches]
    assert [row[7] for row in result[:2]] == [0, 1]
