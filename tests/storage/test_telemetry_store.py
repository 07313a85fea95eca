"""Tests for log routing, retention and safeguards against deleting user data."""

import time
from datetime import timedelta

import pytest

from streamgauge.operators.logs import EXCEPTIONS, TRACES
from streamgauge.sinks import catalog
from streamgauge.sinks.job_log import job_logger, logging_failure
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import at, frame, make_log_record


def test_job_log_is_stored_when_job_fails(store):
    with pytest.raises(KeyError), job_logger(store, "nightly", team="data") as logger:
        logger.debug("not kept")
        logger.info("%d rows", 3, extra={"step": 1}, exc_info=True)
        with logging_failure(logger, "lookup failed", step="2"):
            raise KeyError("zone")
    (trace,), (error,) = collect_dicts(store.records(TRACES)), collect_dicts(
        store.records(EXCEPTIONS)
    )
    assert (trace["message"], trace["level"], trace["stack"]) == (
        "3 rows",
        "info",
        None,
    )
    assert trace["dimensions"] == {
        "notebook_name": "nightly",
        "team": "data",
        "step": "1",
    }
    assert (error["message"], error["exception_type"]) == ("lookup failed", "KeyError")
    assert 'raise KeyError("zone")' in error["stack"]


def test_errors_flush_immediately_and_other_records_periodically(store):
    with job_logger(store, "nightly", export_seconds=3_600) as logger:
        logger.error("disk full")
        assert store.records(EXCEPTIONS).count() == 1
    with job_logger(store, "nightly", export_seconds=0.1) as logger:
        logger.info("still running")
        deadline = time.monotonic() + 60
        while store.log_version() < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        assert store.records(TRACES).count() == 1


def test_new_store_is_empty(store):
    store.expire(at(), {TRACES: timedelta()})
    store.compact()
    assert store.records().isEmpty()
    assert not store.has_custom_table("anything")


def test_retention_applies_per_destination_and_is_idempotent(spark, store):
    timestamps = [
        at(days=1),
        at(days=3, hours=6, microseconds=-1),
        at(days=3, hours=6),
        at(days=4),
    ]
    rows = [make_log_record(i, ts) for i, ts in enumerate(timestamps)]
    store.export(
        frame(
            spark, "log_records", [*rows, make_log_record(9, at(days=1), level="ERROR")]
        )
    )
    retention = {TRACES: timedelta(days=7), EXCEPTIONS: timedelta(days=12)}
    for _ in range(2):
        store.expire(at(days=10, hours=6), retention)
        assert collect_sorted_tuples(store.records().select("record_id")) == [
            (2,),
            (3,),
            (9,),
        ]


def test_compaction_merges_log_and_custom_table_files(spark, store):
    for i in range(3):
        store.export(frame(spark, "log_records", [make_log_record(i)]))
        store.upload("ticks", frame(spark, "rate_ticks", [{"ts": at()}]), dated_by="ts")
    store.compact(max_folders=2)
    for df in (store.records(), store.custom_table("ticks")):
        assert (df.count(), len(df.inputFiles())) == (3, 1)
    assert len(store.reclaimable_folders()) == 6


def test_stream_name_cannot_cause_path_traversal(spark, store, folder):
    store.upload(
        "../../outside", frame(spark, "rate_ticks", [{"ts": at()}]), dated_by="ts"
    )
    assert store.custom_table("../../outside").count() == 1
    assert folder.names() == ["telemetry"]


def test_dropping_result_table_keeps_its_files(spark, folder):
    df = spark.range(3)
    (folder / "result").write_rows(df)
    catalog.register_result_table("earlier_result", folder / "result", df.schema)
    assert catalog.drop_result_table(spark, "earlier_result")
    assert not spark.catalog.tableExists("earlier_result")
    assert spark.read.parquet((folder / "result").path).count() == 3


def test_managed_table_is_never_dropped(spark):
    spark.range(3).write.saveAsTable("own_work")
    assert not catalog.drop_result_table(spark, "own_work")
    assert spark.table("own_work").count() == 3
