"""Tests for batch loads from files on disk. The malformed lines and files are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from streamgauge.loads.agent_files import load_counter_dumps, load_event_logs
from streamgauge.loads.json_folder import load_folder
from streamgauge.operators.logs import EXCEPTIONS, TRACES
from streamgauge.sources.landing import LandingFolder, read_event_logs, read_whole_files
from streamgauge.sources.replay import restore_lines
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import at, frame, write_landing_file, make_trip_line


def test_time_columns_are_cast_in_place_and_other_types_are_inferred(folder, logger):
    write_landing_file(
        folder,
        "in/a.json",
        {"at": "2025-03-03 01:00:00", "km": 1, "tags": ["a", 2]},
        "",
        '{"km',
    )
    write_landing_file(
        folder, "in/deeper/b.json", {"at": "soon", "km": 2.5, "meter": {"on": True}}
    )
    result = load_folder(LandingFolder(folder / "in"), logger, time_columns=["at"])
    assert result.record_count == 2
    assert result.rows.columns == ["at", "km", "meter", "tags", "_rescued"]
    assert collect_sorted_tuples(result.rows.drop("_rescued")) == [
        (None, 2.5, {"on": True}, None),
        (at(hours=1), 1.0, None, ["a", "2"]),
    ]


@pytest.mark.parametrize(
    ("source", "error"), [("in", SparkRuntimeException), ("missing", AnalysisException)]
)
def test_failed_load_logs_only_an_error(folder, store, logger, source, error):
    write_landing_file(folder, "in/a.json", {"at": "soon"})
    with pytest.raises(error):
        load_folder(
            LandingFolder(folder / source), logger, time_columns=["at"], strict=True
        )
    logger.handlers[0].flush()
    flags_df = store.records().select("destination", "dimensions.read_data_files_error")
    assert collect_sorted_tuples(flags_df) == [(EXCEPTIONS, "true")]


def test_archived_line_parsing_is_independent_of_position_in_file(
    spark, folder, logger
):
    bodies = ["\ufeff{}", '{"km":\n1}', '{"note": "a\nb"}', "\ufeff{}"]
    lines_df = frame(
        spark,
        "trip_lines",
        [make_trip_line(*id_and_body) for id_and_body in enumerate(bodies)],
    )
    result = load_folder(restore_lines(lines_df, folder / "in"), logger)
    assert collect_sorted_tuples(result.rows.select("km")) == [(1,)]


def test_malformed_counter_dumps_are_quarantined_as_whole_files(spark, folder):
    record = {
        "Time": "2025-03-03T00:00:00Z",
        "AdditionalContext": {"CounterValue": "1.5"},
    }
    dump = json.dumps([record, record], indent=2)
    write_landing_file(folder, "in/good.json", dump)
    write_landing_file(folder, "in/cut.json", dump[:-3])
    files_df = read_whole_files(folder / "in")
    counters_df = load_counter_dumps(files_df, folder / "table", folder / "quarantine")
    assert (
        collect_sorted_tuples(counters_df.select("event_time", "counter_value"))
        == [(at(), 1.5)] * 2
    )
    (quarantined_row,) = collect_dicts(spark.read.parquet((folder / "quarantine").path))
    assert quarantined_row["file_path"].endswith("cut.json")
    assert quarantined_row["body"].startswith(dump[:-3])


def test_loads_event_logs_and_counts_malformed_lines(folder, store, logger):
    started = {"Event": "x$QueryStartedEvent", "runId": "a", "name": "rides"}
    terminated = {"Event": "x$QueryTerminatedEvent", "runId": "a"}
    write_landing_file(
        folder,
        "logs/eventlog_v2_app-1/events_1_app-1",
        {"Event": "Other"},
        started,
        started,
    )
    write_landing_file(
        folder,
        "logs/eventlog_v2_app-1/events_2_app-1",
        terminated,
        "",
        '{"Event": "x$Query',
    )
    events_df = load_event_logs(
        read_event_logs(folder / "logs"), folder / "table", logger
    )
    assert collect_sorted_tuples(events_df.select("kind", "query_name")) == [
        ("started", "rides"),
        ("terminated", None),
    ]
    assert events_df.select("session_id").distinct().count() == 1
    logger.handlers[0].flush()
    counts_df = store.records(TRACES).select(
        "dimensions.lines", "dimensions.malformed_lines"
    )
    assert collect_sorted_tuples(counts_df) == [("6", "1")]
