"""Tests that replays and compactions change only the intended data. Invalid input is synthetic."""

import json
from collections import defaultdict

from streamgauge.loads.agent_files import load_progress
from streamgauge.loads.upload_replay import UploadTables
from streamgauge.plans.logs.jobs import log_store_compaction
from tests.support import plain
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import at, frame, make_rule_column, upload


def test_replay_backfills_rejected_rows_and_new_columns_idempotently(spark, store):
    rules = [
        make_rule_column("fares", "count", "bigint", 1, at(days=1)),
        make_rule_column("fares", "note", "string", 2, at(days=3)),
    ]
    upload_rows = [
        *[upload(1, "fares", [{"count": 1, "note": "early"}] * 2)] * 2,
        upload(2, "fares", [{"count": 2, "note": "between"}], at(days=2)),
        upload(3, "fares", [{"count": "many", "note": "late"}], at(days=4)),
        upload(4, "fares", "[{"),
        upload(5, "fairs", [{"count": 5}]),
    ]
    archive_df = frame(spark, "metric_uploads", upload_rows)
    tables = UploadTables(store, frame(spark, "rule_columns", rules))

    def read_rows_and_quarantined_ids():
        fares_df = store.custom_table("fares").select("upload_id", "count", "note")
        return collect_sorted_tuples(fares_df), sorted(
            row["upload_id"] for row in collect_dicts(tables.quarantine.read())
        )

    tables.load(archive_df)
    assert read_rows_and_quarantined_ids() == (
        [(2, 2, None), (3, None, "late")],
        [1, 4, 5],
    )
    for _ in range(2):
        tables.replay(archive_df)
        rows, quarantined_ids = read_rows_and_quarantined_ids()
        assert rows == [
            (1, 1, "early"),
            (1, 1, "early"),
            (2, 2, "between"),
            (3, None, "late"),
        ]
        assert quarantined_ids == [4, 5]


def test_incomplete_progress_events_are_quarantined_with_missing_field_names(
    spark, folder
):
    valid_progress = {
        **{
            "id": "query",
            "runId": "a",
            "batchId": 0,
            "timestamp": "2025-03-03T00:00:00Z",
        },
        **{"batchDuration": 5, "numInputRows": 2},
    }
    overrides = [
        {},
        {"batchId": 1, "id": None, "timestamp": "soon"},
        *[{"runId": None}] * 2,
    ]
    bodies = [
        json.dumps(
            {"Event": "$QueryProgressEvent", "progress": valid_progress | override}
        )
        for override in overrides
    ]
    lines = [{"line_id": i, "body": body} for i, body in enumerate(bodies)]
    progress_df = load_progress(
        frame(spark, "event_log_lines", lines), folder / "table", folder / "left"
    )
    assert collect_sorted_tuples(progress_df.select("run_id", "batch_id")) == [("a", 0)]
    quarantine_df = spark.read.parquet((folder / "left").path).select(
        "line_id", "lacking"
    )
    assert collect_sorted_tuples(quarantine_df) == [
        (1, "query_id, ts"),
        (2, "run_id"),
        (3, "run_id"),
    ]


def test_compaction_writes_one_file_per_partition_and_preserves_records(
    spark, awkward, awkward_dir
):
    records_by_partition = defaultdict(list)
    for record in plain.deduplicate(awkward["log_records"], "record_id"):
        if (record["level"] or "").strip(" ").lower() != "debug":
            destination = "exceptions" if plain.is_error(record) else "traces"
            records_by_partition[destination, record["ts"].date()].append(record)
    results = collect_dicts(log_store_compaction(spark, awkward_dir))
    assert len(results) == len(records_by_partition)
    for row in results:
        records = records_by_partition[row["destination"], row["log_date"]]
        assert row["records"] == row["distinct_records"] == len(records)
        assert row["exports"] == len(
            {rec["exported_at"].timestamp() // 21_600 for rec in records}
        )
        assert row["message_bytes"] == sum(
            len((rec["message"] or "").encode()) for rec in records
        )
        assert row["dimension_entries"] == sum(
            len(rec["dimensions"] or {}) for rec in records
        )
        assert row["files_before"] >= row["exports"] >= row["files_after"] == 1
