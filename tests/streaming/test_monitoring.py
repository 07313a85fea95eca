"""Tests for capturing streaming query events with the monitor and the listener."""

import json
from uuid import uuid4

import pytest
from pyspark.sql.functions import count_distinct, expr
from pyspark.sql.streaming import StreamingQueryManager
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from streamgauge.session import default_settings
from streamgauge.sources.rate import counting_stream
from streamgauge.sources.replay import Replay
from streamgauge.streaming import monitor as monitor_module
from streamgauge.streaming.events import EventSpool, now_iso
from streamgauge.streaming.export import await_batches
from streamgauge.streaming.listener import TelemetryListener, capturing_queries
from streamgauge.streaming.observe import count_and_mean, observe_metrics
from streamgauge.streaming.observed_stream import (
    monitor_counting_stream,
    monitor_stream,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples

LOW_RETENTION_SETTINGS = {monitor_module.RETENTION_SETTING: "4"}


@pytest.fixture
def replay(spark, folder):
    """Replay the values 0 to 15 in eight batches."""
    return Replay(spark.range(16).toDF("value"), expr("value div 2"), folder / "replay")


def read_summary(store):
    (record,) = collect_dicts(
        store.records().filter("dimensions.event = 'run_summary'")
    )
    return record["dimensions"]


def test_monitor_captures_batches_beyond_progress_retention_limit(spark, store, replay):
    other_stream = observe_metrics(counting_stream(spark), count_and_mean("value"))
    other_query = other_stream.writeStream.format("noop").start()
    stream = replay.stream()
    try:
        with default_settings(spark, LOW_RETENTION_SETTINGS):
            monitor_stream(
                stream, store, name="seen", sink="memory", feed=replay.deliver_next
            )
    finally:
        other_query.stop()
    summary = read_summary(store)
    assert (summary["total_rows"], summary["num_batches"]) == ("16", "8")
    assert collect_sorted_tuples(spark.table("seen")) == [
        (value,) for value in range(16)
    ]
    assert not spark.streams.active


def test_records_are_exported_exactly_once_during_run(store, replay):
    record_counts = []

    def feed_up_to_two_batches():
        await_batches(store, len(replay.delivered))
        record_counts.append(store.records().count())
        return len(replay.delivered) < 2 and replay.deliver_next()

    replay.deliver_next()
    monitor_stream(
        replay.stream(),
        store,
        sink="noop",
        feed=feed_up_to_two_batches,
        export_seconds=0.1,
    )
    assert record_counts == [2, 3]
    event_counts = dict(
        collect_sorted_tuples(store.records().groupBy("dimensions.event").count())
    )
    assert event_counts == {
        "started": 1,
        "progress": 2,
        "terminated": 1,
        "run_summary": 1,
    }


def test_console_stream_logs_start_mean_and_termination(store, replay):
    replay.deliver_next()
    monitor_stream(replay.stream(), store)
    messages = dict(
        collect_sorted_tuples(store.records().select("dimensions.event", "message"))
    )
    query_id = read_summary(store)["query_id"]
    assert messages["started"] == f"'Rate query' [{query_id}] got started!"
    assert messages["progress"] == "Recorded metric avg_value: 0.5"
    assert messages["terminated"] == f"{query_id} got terminated!"


def test_events_from_failed_export_are_retried_in_next_export(folder):
    spool = EventSpool(folder)
    spool.started("first", "query", None, now_iso())
    with pytest.raises(OSError), spool.new_events():
        raise OSError("storage is away")
    spool.started("second", "query", None, now_iso())
    with spool.new_events() as events:
        assert collect_sorted_tuples(events.run_starts.select("run_id")) == [
            ("first",),
            ("second",),
        ]
    with spool.new_events() as events:
        assert events is None


def test_lost_progress_report_raises_instead_of_undercounting(
    spark, store, replay, monkeypatch
):
    while replay.deliver_next():
        continue
    reader = spark.readStream.schema(replay.schema).option("maxFilesPerTrigger", 1)
    stream = reader.parquet(replay.landing.path, recursiveFileLookup=True)
    monkeypatch.setattr(monitor_module, "POLL_SECONDS", 600)
    with (
        default_settings(spark, LOW_RETENTION_SETTINGS),
        pytest.raises(monitor_module.LostReportError),
    ):
        monitor_stream(stream, store, sink="noop")


def test_live_counting_stream_stops_at_time_limit(spark, store):
    monitor_counting_stream(store, rows_per_second=100, seconds=6, sink="noop")
    summary = read_summary(store)
    total_rows = int(summary["total_rows"])
    assert total_rows > 0 and total_rows % 100 == 0
    assert float(summary["weighted_avg_value"]) == pytest.approx((total_rows - 1) / 2)
    assert float(summary["total_time_taken"]) >= 6
    assert not spark.streams.active


def test_exact_distinct_count_is_rejected_before_stream_starts(spark):
    with pytest.raises(ValueError, match="approximate"):
        observe_metrics(counting_stream(spark), {"values": count_distinct("value")})


def test_listener_stores_events_payloads_and_summary(spark, store, replay, monkeypatch):
    replay.deliver_next()
    writer = observe_metrics(
        replay.stream(), count_and_mean("value")
    ).writeStream.format("noop")
    query = writer.queryName("rides").trigger(availableNow=True).start()
    query.awaitTermination()
    run = {"id": str(query.id), "runId": str(query.runId), "name": query.name}
    report = json.loads(query.lastProgress.json)

    # Registering the listener would open a callback port, so invoke its callbacks directly.
    listeners = []
    monkeypatch.setattr(
        StreamingQueryManager, "addListener", staticmethod(listeners.append)
    )
    monkeypatch.setattr(
        StreamingQueryManager, "removeListener", staticmethod(listeners.remove)
    )
    with capturing_queries(store) as listener:
        assert listeners == [listener]
        listener.onQueryStarted(
            QueryStartedEvent.fromJson(run | {"timestamp": now_iso()})
        )
        listener.onQueryProgress(QueryProgressEvent.fromJson({"progress": report}))
        listener.onQueryTerminated(
            QueryTerminatedEvent(query.id, query.runId, None, None)
        )
    assert not listeners
    messages = dict(
        collect_sorted_tuples(store.records().select("dimensions.event", "message"))
    )
    assert messages["started"] == f"rides [{query.id}] started"
    assert messages["progress"] == "2 rows were processed"
    assert messages["terminated"] == f"rides [{query.id}] terminated"
    assert json.loads(messages["progress_payload"])["numInputRows"] == 2
    assert read_summary(store)["overall_avg_value"] == "0.5"


def test_listener_waits_only_for_stopped_runs(folder):
    listener = TelemetryListener(EventSpool(folder))
    run_id = uuid4()
    listener.onQueryStarted(QueryStartedEvent(uuid4(), run_id, None, now_iso(), set()))
    assert listener.await_ends({str(run_id)}, seconds=0)
    assert not listener.await_ends(set(), seconds=0)
