"""Test that arrival order, batching, duplicates, restarts and crashes don't affect live tables."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import coalesce, col, floor, lit, rand

from streamgauge.functions.conversions import parse_iso_timestamp
from streamgauge.operators.logs import TRACES
from streamgauge.session import default_settings
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.replay import Replay, delivery_number
from streamgauge.sources.tables import read_table
from streamgauge.storage.versioned import VersionedTable
from streamgauge.streaming.journal import JournalledStream
from streamgauge.streaming.live_counters import HeartbeatGaps, CpuAlerts
from streamgauge.streaming.live_logs import (
    ErrorBursts,
    ErrorRateAlerts,
    HourlyLogCounts,
    LogRouter,
)
from streamgauge.streaming.live_runs import FirstProgress, RunSummaries
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.rows import at, make_cpu_sample, frame, make_log_record

LIVE_JOBS = {
    "stream_late_log_windows": (HourlyLogCounts, ["log_records"]),
    "stream_error_rate_alerts": (ErrorRateAlerts, ["log_records"]),
    "stream_error_bursts": (ErrorBursts, ["log_records"]),
    "stream_counter_alerts": (CpuAlerts, ["counter_samples"]),
    "stream_computer_silences": (HeartbeatGaps, ["counter_samples"]),
    "stream_run_summaries": (
        RunSummaries,
        ["run_starts", "query_progress", "run_ends"],
    ),
    "stream_first_progress_join": (FirstProgress, ["run_starts", "query_progress"]),
}


@pytest.fixture
def after_each(spark, folder):
    """Return a helper that runs a new live job instance per batch of rows, then yields it."""

    def run(make_job, table, *batches):
        landing_path = (folder / "landing").path
        for rows in batches:
            batch_df = frame(spark, table, rows)
            batch_df.write.parquet(landing_path, mode="append")
            stream_df = spark.readStream.schema(batch_df.schema).parquet(landing_path)
            job = make_job(folder / "job", stream_df)
            job.drain()
            yield job

    return run


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_handles_out_of_order_and_duplicate_rows(spark, awkward_dir, folder, name):
    make_job, tables = LIVE_JOBS[name]
    random_batch_id = floor(rand(seed=5) * 3)
    replays = [
        Replay(read_table(spark, awkward_dir, table), random_batch_id, folder / table)
        for table in tables
    ]
    while sum(replay.deliver_next() for replay in replays):
        job = make_job(
            folder / "job", *(replay.stream() for replay in replays), buckets=2
        )
        job.drain()
    assert_matches_sql(job.read().toArrow(), name, awkward_dir)


def test_alert_state_persists_across_batches(spark, awkward_dir, folder):
    samples_df = read_table(spark, awkward_dir, "counter_samples")
    timestamped_df = samples_df.withColumn(
        "sampled_at", parse_iso_timestamp("sample_time")
    )
    cutoffs = [at(days=7, minutes=minute) for minute in (-130, -50, 20, 100)]
    replay = Replay(
        timestamped_df, coalesce(delivery_number("sampled_at", cutoffs), lit(1)), folder
    )
    alerts = CpuAlerts(folder / "job", replay.stream())
    alerts.drain(feed=replay.deliver_next)
    assert_matches_sql(alerts.read().toArrow(), "stream_counter_alerts", awkward_dir)


def test_late_sample_does_not_affect_other_computers_or_earlier_hours(after_each):
    values = [99.0, 60.0, 91.0, 80.0, 92.0, 85.0]
    samples = [
        make_cpu_sample(n, at(minutes=40 * n), value) for n, value in enumerate(values)
    ]
    other = make_cpu_sample(8, at(), 95.0, "other")
    late = make_cpu_sample(9, at(minutes=190), 10.0)
    *_, alerts = after_each(CpuAlerts, "counter_samples", [*samples, other], [late])
    assert collect_sorted_tuples(alerts.read().drop("computer", "fired_at")) == [
        (0, at(minutes=40), 1, 99.0),
        (2, at(minutes=190), 3, 92.0),
        (8, None, 1, 95.0),
    ]


def test_router_deduplicates_across_restarts(after_each):
    first = make_log_record(1, at(days=9))
    late = make_log_record(2, at(days=-900), level="Error")
    *_, router = after_each(LogRouter, "log_records", [first, first], [first, late])
    stored_df = router.read().select("record_id", "destination")
    assert collect_sorted_tuples(stored_df) == [(1, "traces"), (2, "exceptions")]


def test_late_error_merges_two_incidents_across_midnight(after_each):
    first, middle, last = (
        make_log_record(minute, at(days=1, minutes=minute), level="error")
        for minute in (-2, 0, 2)
    )
    runs = after_each(ErrorBursts, "log_records", [first, last], [middle])
    assert [collect_sorted_tuples(job.read().select("errors")) for job in runs] == [
        [(1,), (1,)],
        [(3,)],
    ]


def test_later_records_retract_error_rate_alert(after_each):
    errors = [make_log_record(i, level="error") for i in range(5)]
    non_errors = [make_log_record(i) for i in range(5, 26)]
    runs = after_each(
        ErrorRateAlerts, "log_records", errors, non_errors[:-1], non_errors[-1:]
    )
    assert [job.read().count() for job in runs] == [2, 2, 0]


def test_late_low_sample_splits_multi_day_alert(after_each):
    high_samples = [
        make_cpu_sample(day, at(days=day), value)
        for day, value in enumerate([99.0, 80.0, 95.0])
    ]
    low_samples = [make_cpu_sample(9, at(days=1, hours=1), 70.0)]
    runs = after_each(CpuAlerts, "counter_samples", high_samples, low_samples)
    assert [
        collect_sorted_tuples(job.read().drop("computer", "fired_at")) for job in runs
    ] == [
        [(0, None, 3, 99.0)],
        [(0, at(days=1, hours=1), 2, 99.0), (2, None, 1, 95.0)],
    ]


def test_late_heartbeat_retracts_gap(after_each):
    first, middle, last = (
        make_cpu_sample(minute, at(minutes=minute), 1.0) for minute in (0, 15, 30)
    )
    runs = after_each(HeartbeatGaps, "counter_samples", [first, last], [middle])
    assert [
        collect_sorted_tuples(job.read().select("silent_seconds")) for job in runs
    ] == [[(1_800,)], []]


def test_live_table_consumes_unbounded_stream_for_fixed_duration(spark, folder):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 5).load()
    )
    errors_df = rate_df.selectExpr(
        "value as record_id",
        "1L as session_id",
        "timestamp as ts",
        "'error' as level",
        "'KeyError' as exception_type",
    )
    bursts = ErrorBursts(folder, errors_df)
    while not bursts.monitor.batches:
        bursts.run_for(seconds=5)
    ((count, first_id),) = collect_sorted_tuples(
        bursts.read().select("errors", "first_record_id")
    )
    assert (count, first_id) == (bursts.entries().count(), 0)


def test_recovers_from_crash_before_table_update(after_each, monkeypatch):
    def crash(*_, **__):
        raise OSError("storage is away")

    rows = [make_log_record(1), make_log_record(2, exported_at=at(minutes=71))]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HourlyLogCounts, "fold", crash)
        list(after_each(HourlyLogCounts, "log_records", rows))
    (counts,) = after_each(HourlyLogCounts, "log_records", rows)
    assert collect_sorted_tuples(counts.read()) == [(at(), 1, 1, 4_260.0)]
    assert collect_sorted_tuples(
        counts.late_records().select("record_id", "message")
    ) == [(2, "ok")]


def test_late_sample_reprocesses_only_affected_bucket_and_days(after_each, monkeypatch):
    history = [
        make_cpu_sample(
            100 * day + host, at(days=day), 10.0 if day % 2 else 99.0, f"host {host}"
        )
        for day in range(6)
        for host in range(5)
    ]
    late = make_cpu_sample(999, at(days=4, hours=1), 10.0, "host 0")
    runs = after_each(CpuAlerts, "counter_samples", history, [late])
    before = next(runs).table.snapshot().partitions
    scanned = set()
    original_read = VersionedTable.read_folders

    def spy_read_folders(table, folders, schema):
        scanned.update(folders)
        return original_read(table, folders, schema)

    monkeypatch.setattr(VersionedTable, "read_folders", spy_read_folders)
    after = next(runs).table.snapshot().partitions
    rewritten = {
        partition
        for partition in before | after
        if before.get(partition) != after.get(partition)
    }
    buckets, days = map(
        set, zip(*(partition.split("/") for partition in scanned | rewritten))
    )
    assert len(buckets) == 1 < len({partition.split("/")[0] for partition in before})
    assert rewritten and days == {"2025-03-07", "2025-03-08"}


def test_existing_table_rejects_bucket_count_change(spark, folder, after_each):
    list(after_each(ErrorBursts, "log_records", [make_log_record(1, level="error")]))
    with pytest.raises(ValueError, match="buckets"):
        ErrorBursts(folder / "job", frame(spark, "log_records", []), buckets=3)


def test_router_writes_to_telemetry_store_without_streaming_state(folder, after_each):
    records = [make_log_record(i, at(days=i // 2)) for i in range(4)]
    list(after_each(LogRouter, "log_records", records[:3], records[1:]))
    assert "state" not in (folder / "job" / "checkpoint").names()
    store = TelemetryStore(folder / "job")
    store.compact(max_folders=1)
    assert (store.records().count(), len(store.records().inputFiles())) == (4, 2)
    store.expire(at(days=2), {TRACES: timedelta(days=1)})
    assert collect_sorted_tuples(store.records().select("record_id")) == [(2,), (3,)]


def test_batches_are_processed_separately_across_sink_log_compaction(spark, folder):
    class BatchCollector(JournalledStream):
        def take(self, entries):
            batches.append(collect_sorted_tuples(entries))

        def read(self):
            raise NotImplementedError

    batches = []
    replay = Replay(spark.range(5), col("id"), folder / "input")
    with default_settings(
        spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}
    ):
        BatchCollector(folder / "job é [1]", replay.stream()).drain(
            feed=replay.deliver_next
        )
    assert batches == [[(i,)] for i in range(5)]
