"""Tests for the side outputs written by loads. The malformed lines are synthetic."""

from itertools import permutations

import pytest

from streamgauge.loads import custom_tables
from streamgauge.loads.totals import query_status
from streamgauge.loads.trips import (
    DeduplicatedTripTable,
    load_with_metrics,
    load_valid_files,
)
from streamgauge.operators import uploads
from streamgauge.operators.logs import EXCEPTIONS
from streamgauge.operators.trips import DROPOFF, PICKUP
from streamgauge.storage.versioned import VersionedTable
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    at,
    frame,
    progress,
    make_rule_column,
    make_trip_line,
    upload,
)

TRIP = {PICKUP: "2025-03-03 10:00:00", DROPOFF: "2025-03-03 10:20:00"}


def test_each_rejected_file_logs_one_error_record(spark, folder, store):
    lines = [
        make_trip_line(1, TRIP, file_path="good"),
        *(
            make_trip_line(2 + i, body, file_path="bad")
            for i, body in enumerate([TRIP, "{", "}"])
        ),
    ]
    target = VersionedTable(folder / "trips")
    load_valid_files(frame(spark, "trip_lines", lines), target, store)
    assert collect_sorted_tuples(target.read().select("line_id")) == [(1,)]
    errors_df = store.records(EXCEPTIONS).select(
        "dimensions.file_path", "dimensions.bad_lines"
    )
    assert collect_sorted_tuples(errors_df) == [("bad", "2")]


def test_sink_metrics_match_written_table(spark, folder):
    lines_df = frame(
        spark,
        "trip_lines",
        [make_trip_line(1, TRIP | {"total_amount": 4}), make_trip_line(2, {})],
    )
    metrics_df = load_with_metrics(lines_df, folder / "trips")
    assert collect_sorted_tuples(metrics_df) == [
        ("sink", 1, 4.0, 0),
        ("source", 2, 4.0, 1),
    ]
    assert spark.read.parquet((folder / "trips").path).count() == 1


def test_trip_batch_upsert_is_idempotent(spark, folder):
    first_batch = [
        make_trip_line(1, TRIP | {"total_amount": 4}),
        make_trip_line(2, "{"),
        make_trip_line(3, {}),
    ]
    update_batch = [make_trip_line(4, TRIP | {"total_amount": 5}, at(days=9))]
    target = DeduplicatedTripTable(folder)
    for batch in (first_batch, update_batch, first_batch):
        target.apply(frame(spark, "trip_lines", batch))
    stored_df = target.table.read().select("line_id", "total_amount", "first_landed_at")
    assert collect_sorted_tuples(stored_df) == [(4, 5.0, at())]
    quarantine_df = target.quarantine.read().select("reason", "raw_line")
    assert collect_sorted_tuples(quarantine_df) == [
        ("malformed", "{"),
        ("missing_time", "{}"),
    ]


@pytest.fixture
def status(folder):
    return query_status(folder)


def delivery(spark, batch_ids):
    rows = [progress("run", batch_id, at(hours=batch_id)) for batch_id in batch_ids]
    return frame(spark, "query_progress", rows)


@pytest.mark.parametrize("order", list(permutations([[0, 1, 2], [2, 2, 3]])))
def test_overlapping_deliveries_count_each_record_once(spark, status, order):
    for batch_ids in order:
        status.apply(delivery(spark, batch_ids))
    assert collect_sorted_tuples(
        status.table.read().select("last_batch_id", "batches")
    ) == [(3, 4)]


def test_delivery_is_counted_on_retry_after_failed_upsert(spark, status, monkeypatch):
    def fail_upsert(*_, **__):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(status.table, "upsert", fail_upsert)
        status.apply(delivery(spark, [0, 1]))
    status.apply(delivery(spark, [0, 1]))
    assert collect_sorted_tuples(status.table.read().select("batches")) == [(2,)]


@pytest.fixture
def sent_and_rules(spark):
    upload_rows = [
        upload(1, "costs", [{"Hours": "2.5", "Owner": "ann", "Spot": True}]),
        *[upload(2, "costs", [{"Hours": "many", "Owner": "bo"}], at(days=2))] * 2,
        upload(3, "costs", '[{"Hours": 1'),
        upload(4, "Costs", [{}]),
    ]
    rules = [
        make_rule_column("costs", "Owner", "string", 2, at(days=1)),
        make_rule_column("costs", "Hours", "double", 1),
        make_rule_column("unused", "Remark", "string", 1),
    ]
    return frame(spark, "metric_uploads", upload_rows), frame(
        spark, "rule_columns", rules
    )


def test_each_stream_is_loaded_with_its_effective_schema(store, sent_and_rules):
    custom_tables.load_all_streams(*sent_and_rules, store)
    costs_df = store.custom_table("costs")
    assert costs_df.dtypes[:2] == [("Hours", "double"), ("Owner", "string")]
    assert collect_sorted_tuples(costs_df.select("upload_id", "Hours", "Owner")) == [
        (1, 2.5, None),
        (2, None, "bo"),
    ]
    assert not store.has_custom_table("Costs")


def test_rejected_uploads_are_quarantined_with_body_and_reason(
    spark, folder, sent_and_rules
):
    custom_tables.build_upload_receipts(*sent_and_rules, folder / "refused")
    quarantine_df = spark.read.parquet((folder / "refused").path).select(
        "reason", "body"
    )
    assert collect_sorted_tuples(quarantine_df) == [
        ("malformed", '[{"Hours": 1'),
        ("unknown_stream", "[{}]"),
    ]


def test_malformed_upload_is_logged_without_failing_the_load(store, sent_and_rules):
    uploads_df, _ = sent_and_rules
    custom_tables.load_stream(
        uploads_df, "costs", [custom_tables.RuleColumn("Hours", "double")], store
    )
    assert store.custom_table("costs").count() == 2
    assert collect_sorted_tuples(store.records(EXCEPTIONS).select("message")) == [
        ("Upload 3 failed",)
    ]


def test_schema_evolution_is_idempotent(sent_and_rules):
    uploads_df, rules_df = sent_and_rules
    evolved_df = uploads.evolve_rules(uploads_df, rules_df)
    assert collect_sorted_tuples(
        evolved_df.filter("added").select("column_name", "ordinal")
    ) == [("Spot", 3)]
    assert (
        uploads.evolve_rules(uploads_df, evolved_df.drop("added"))
        .filter("added")
        .isEmpty()
    )
