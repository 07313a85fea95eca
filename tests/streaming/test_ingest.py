"""Test ingestion with schema evolution on real files. The malformed lines are synthetic."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from streamgauge.operators import tracked_schema
from streamgauge.operators.logs import EXCEPTIONS
from streamgauge.sinks import catalog
from streamgauge.sources.landing import LandingFolder
from streamgauge.storage.history import VersionHistory
from streamgauge.streaming import monitored_ingest
from streamgauge.streaming.ingest import (
    IngestLocations,
    JsonIngest,
    malformed_line_error,
)
from streamgauge.streaming.monitor import QueryMonitor
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import at, write_landing_file


@pytest.fixture
def monitor(folder):
    return QueryMonitor(folder / "events")


@pytest.fixture
def ingest(folder, logger):
    """Create an ingest job with one JSON record in its landing folder."""
    write_landing_file(folder, "in/first.json", {"id": 1, "meter": {"serial": "a"}})
    return JsonIngest(
        LandingFolder(folder / "in"), IngestLocations.under(folder), logger
    )


def get_latest_schema_version(ingest):
    return VersionHistory(ingest.locations.schema).latest_version()


@pytest.mark.parametrize(
    ("news", "column"),
    [
        ({"tip": 5, "toll": 5}, "toll"),
        ({"meter": {"chip": {"age": 5}}}, "meter.chip.age"),
        ({"ID": 5}, "ID_2"),
        ({"source_file": 5}, "source_file_2"),
    ],
    ids=["two at once", "nested", "other case", "reserved name"],
)
def test_new_fields_trigger_one_restart_without_data_loss(
    folder, store, ingest, monitor, news, column
):
    ingest.run(monitor)
    write_landing_file(folder, "in/next day/é 100%.json", {"id": 2}, {"id": 3, **news})
    ingest.run(monitor)
    assert collect_sorted_tuples(ingest.table().select("id", column)) == [
        (1, None),
        (2, None),
        (3, 5),
    ]
    assert get_latest_schema_version(ingest) == 2
    ingest.logger.handlers[0].flush()
    (error,) = collect_dicts(store.records(EXCEPTIONS))
    assert "UnknownFieldException" in error["exception_message"]


def test_evolved_table_is_readable_as_plain_parquet(spark, folder, ingest, monitor):
    ingest.run(monitor)
    write_landing_file(folder, "in/second.json", {"id": 2, "tip": 0.5})
    ingest.run(monitor)
    merged_df = spark.read.parquet(ingest.locations.target.path, mergeSchema=True)
    assert collect_sorted_tuples(merged_df.select("id", "tip")) == [(1, None), (2, 0.5)]


def test_type_mismatches_are_rescued_without_failing_query(folder, ingest, monitor):
    ingest.run(monitor)
    write_landing_file(folder, "in/second.json", {"id": "two", "meter": [3]}, "{", "")
    ingest.run(monitor)
    rescued_df = ingest.table().selectExpr(f"inline({tracked_schema.RESCUED})")
    assert collect_sorted_tuples(rescued_df) == [("id", '"two"'), ("meter", "[3]")]
    assert (ingest.table().count(), get_latest_schema_version(ingest)) == (2, 1)


def test_infers_columns_for_hundreds_of_nested_fields(folder, ingest, monitor):
    write_landing_file(
        folder, "in/wide.json", {f"gate_{i}": {"toll": i} for i in range(300)}
    )
    ingest.run(monitor)
    tolls_df = ingest.table().selectExpr(
        "gate_0.toll as lowest", "gate_299.toll as highest"
    )
    assert collect_sorted_tuples(tolls_df) == [(None, None), (0, 299)]


def test_schema_evolves_beyond_1000_fields(folder, ingest, monitor):
    write_landing_file(
        folder, "in/wide.json", {"id": 2, **{f"gate_{i}": 1 for i in range(996)}}
    )
    ingest.run(monitor)
    write_landing_file(
        folder,
        "in/later.json",
        {"id": 3, "fee": 2.5, "meter": {"firmware": "v1", "signal": 4}},
    )
    ingest.run(monitor)
    latest_df = (
        ingest.table().filter("id = 3").select("fee", "meter.firmware", "meter.signal")
    )
    assert collect_sorted_tuples(latest_df) == [(2.5, "v1", 4)]
    assert (len(ingest.schema().fields), get_latest_schema_version(ingest)) == (
        1_002,
        2,
    )


def test_exceeding_max_fields_fails_job(folder, ingest, monitor, monkeypatch):
    ingest.run(monitor)
    write_landing_file(folder, "in/second.json", {"id": 2, "a": 1, "b": 2})
    with monkeypatch.context() as patch, pytest.raises(
        tracked_schema.TooManyFieldsError
    ):
        patch.setattr(tracked_schema, "MAX_FIELDS", 4)
        ingest.run(monitor)
    ingest.run(monitor)
    assert collect_sorted_tuples(ingest.table().select("id", "a", "b")) == [
        (1, None, None),
        (2, 1, 2),
    ]


def test_file_with_old_modification_time_is_ingested_once(folder, ingest, monitor):
    ingest.run(monitor)
    write_landing_file(folder, "in/old.json", {"id": 2})
    os.utime(f"{folder.path}/in/old.json", (at().timestamp(),) * 2)
    write_landing_file(folder, "in/fresh.json", {"id": 3})
    for _ in range(2):
        ingest.run(monitor)
    assert collect_sorted_tuples(ingest.table().select("id")) == [(1,), (2,), (3,)]


def test_new_fields_are_inferred_from_failed_batch_only(folder, ingest, monitor):
    per_file_ingest = replace(
        ingest, source=replace(ingest.source, max_bytes_per_batch=1)
    )
    per_file_ingest.run(monitor)
    write_landing_file(folder, "in/[a]{1}*.json", {"tip": 1})
    write_landing_file(folder, "in/b.json", {"toll": 2})
    per_file_ingest.run(monitor)
    assert get_latest_schema_version(per_file_ingest) == 3
    assert collect_sorted_tuples(per_file_ingest.table().select("tip", "toll")) == [
        (None, None),
        (None, 2),
        (1, None),
    ]


def test_table_format_is_configurable(spark, folder, ingest, store):
    for record in ({"id": 2}, {"id": 3, "meter": {"signal": 4}}):
        write_landing_file(folder, f"in/{record['id']}.json", record)
        monitored_ingest.resume_monitored_ingest(
            ingest.source, ingest.locations, store, table_format="orc"
        )
    df = spark.table(catalog.get_user_table_name(spark))
    assert collect_sorted_tuples(df.select("id", "meter.signal")) == [
        (1, None),
        (2, None),
        (3, 4),
    ]
    assert all(file.endswith(".orc") for file in df.inputFiles())


def test_non_schema_error_fails_fast_without_committing(folder, ingest, monitor):
    strict_ingest = replace(ingest, fatal_error=malformed_line_error())
    strict_ingest.run(monitor)
    write_landing_file(folder, "in/second.json", {"id": 2})
    write_landing_file(folder, "in/third.json", {"id": 3}, '{"id": ')
    with pytest.raises(StreamingQueryException, match="malformed line"):
        strict_ingest.run(monitor)
    assert collect_sorted_tuples(strict_ingest.table().select("id")) == [(1,)]
    crash_flags_df = monitor.events().run_ends.selectExpr("exception_text is not null")
    assert collect_sorted_tuples(crash_flags_df) == [(False,), (True,)]

    ingest.run(monitor)
    assert collect_sorted_tuples(ingest.table().select("id")) == [(1,), (2,), (3,)]


def test_output_is_independent_of_batch_boundaries(folder, ingest, monitor):
    for record_id in (2, 3, 4):
        write_landing_file(
            folder, f"in/{record_id}.json", {"id": record_id}, {"id": record_id}
        )
    per_file_ingest = replace(
        ingest, source=replace(ingest.source, max_bytes_per_batch=1)
    )
    per_file_ingest.run(monitor)
    assert monitor.batches == 4
    assert collect_sorted_tuples(per_file_ingest.table().groupBy("id").count()) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_run_without_new_input_writes_no_audit_row(spark, ingest, store):
    for _ in range(2):
        monitored_ingest.resume_monitored_ingest(ingest.source, ingest.locations, store)
    assert monitored_ingest.read_audit_rows(store).count() == 1
    assert spark.table(catalog.get_user_table_name(spark)).count() == 1
    assert store.records(EXCEPTIONS).isEmpty()


def test_failed_audit_upload_does_not_fail_ingest(folder, ingest, store):
    write_landing_file(
        folder, "telemetry/custom", "a file where the custom tables should be"
    )
    completed_ingest = monitored_ingest.resume_monitored_ingest(
        ingest.source, ingest.locations, store
    )
    assert completed_ingest.table().count() == 1
    assert collect_sorted_tuples(store.records(EXCEPTIONS).select("message")) == [
        ("Audit upload failed",)
    ]
