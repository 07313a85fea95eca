"""End-to-end CLI tests, from input files to output tables on disk."""

from datetime import UTC, datetime

from streamgauge.cli import main
from streamgauge.plans.registry import all_jobs
from streamgauge.streaming.monitored_ingest import read_audit_rows
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import frame, write_landing_file, make_log_record


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == all_jobs().keys()


def test_run_command_writes_job_output(spark, awkward_dir, folder):
    output_path = (folder / "result").path
    main(["run", "user_table_names", awkward_dir, "--output", output_path])
    assert spark.read.parquet(output_path).count() == 6


def test_incremental_ingest_appends_and_full_refresh_reloads(folder, store, capsys):
    option_names = ("source", "target", "checkpoint", "schema", "telemetry")
    command = ["ingest", *(f"--{name}={(folder / name).path}" for name in option_names)]
    for i in range(2):
        write_landing_file(folder, f"source/{i}.json", {"total_amount": i})
        main([*command, "--incremental"])
    main(command)
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "1",
        "2",
        "2",
    ]
    assert collect_sorted_tuples(
        read_audit_rows(store).select("RunInputRowsCount")
    ) == [(1,), (1,), (2,)]


def test_loads_event_logs_and_counters_from_directories(spark, folder):
    def build_path_args(*names):
        return [f"--{name}={(folder / name).path}" for name in names]

    batch = {"runId": "a", "batchId": 0, "sources": [{"numInputRows": 4}]}
    write_landing_file(
        folder, "source/file", {"Event": "x$QueryProgressEvent", "progress": batch}
    )
    main(["load-event-logs", *build_path_args("source", "target", "telemetry")])
    assert collect_sorted_tuples(
        spark.read.parquet((folder / "target").path).select("num_input_rows")
    ) == [(4,)]

    write_landing_file(folder, "dumps/file", [{"Computer": "host"}])
    source_path = (folder / "dumps").path
    target_path = (folder / "counters").path
    main(
        [
            "load-counters",
            "--source",
            source_path,
            "--target",
            target_path,
            *build_path_args("quarantine"),
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(target_path).select("computer")
    ) == [("host",)]


def test_maintenance_expires_records_and_lists_expired_directories(
    spark, store, capsys
):
    store.export(
        frame(
            spark,
            "log_records",
            [make_log_record(1), make_log_record(2, datetime.now(UTC))],
        )
    )
    main(
        [
            "maintain",
            "--telemetry",
            store.root.path,
            "--trace-days=7",
            "--exception-days=12",
        ]
    )
    (expired_path,) = capsys.readouterr().out.splitlines()
    assert expired_path.endswith("2025-03-03")
    assert collect_sorted_tuples(store.records().select("record_id")) == [(2,)]
