"""Monitored JSON ingest and streaming telemetry on Apache Spark."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from streamgauge.loads.agent_files import load_counter_dumps, load_event_logs
from streamgauge.operators.logs import EXCEPTIONS, TRACES
from streamgauge.plans.registry import all_jobs
from streamgauge.session import build_session
from streamgauge.sinks.job_log import job_logger
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.landing import LandingFolder, read_event_logs, read_whole_files
from streamgauge.sources.rate import DEFAULT_ROWS_PER_SECOND
from streamgauge.storage.files import Location
from streamgauge.streaming import observed_stream
from streamgauge.streaming.ingest import DEFAULT_FORMAT, IngestLocations
from streamgauge.streaming.monitored_ingest import (
    resume_monitored_ingest,
    run_monitored_ingest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.action(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="streamgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name that `jobs` lists"
    )
    run.add_argument("data_dir", help="the folder of archived tables")
    run.add_argument(
        "--output", help="a new folder for the result; by default a preview is shown"
    )

    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--source", required=True, help="the folder in which JSON files land"
    )
    ingest.add_argument("--target", required=True, help="the folder of the table")
    ingest.add_argument(
        "--format", default=DEFAULT_FORMAT, help="the table's format, such as orc"
    )
    ingest.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    ingest.add_argument(
        "--schema", required=True, help="where the schema's versions are kept"
    )
    ingest.add_argument(
        "--max-bytes-per-batch", type=int, help="cut the input into micro-batches"
    )
    ingest.add_argument(
        "--incremental",
        action="store_true",
        help="add only what is new since the last such run",
    )

    counters = add_command("load-counters", _load_counters)
    counters.add_argument(
        "--source", required=True, help="the folder of multi-line JSON dumps"
    )
    counters.add_argument(
        "--target", required=True, help="the folder of the counter table"
    )
    counters.add_argument(
        "--quarantine", required=True, help="the table for unreadable files"
    )

    events = add_command("load-event-logs", _load_event_logs)
    events.add_argument(
        "--source", required=True, help="the folder of uncompressed event logs"
    )
    events.add_argument(
        "--target", required=True, help="the folder of the lifecycle table"
    )

    watch = add_command("watch", _watch)
    watch.add_argument("--rows-per-second", type=int, default=DEFAULT_ROWS_PER_SECOND)
    watch.add_argument("--seconds", type=float, default=observed_stream.DEFAULT_SECONDS)
    watch.add_argument(
        "--sink", default="console", help="the format that receives the rows"
    )

    maintain = add_command("maintain", _maintain)
    maintain.add_argument("--trace-days", type=float, required=True)
    maintain.add_argument("--exception-days", type=float, required=True)

    for subparser in (ingest, events, watch, maintain):
        subparser.add_argument(
            "--telemetry", required=True, help="the telemetry store's folder"
        )
    return parser


def _list_jobs(_: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: Namespace) -> None:
    """Run a ready-made job over a folder of archived tables."""
    result = all_jobs()[options.job](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _ingest(options: Namespace) -> None:
    """Ingest a landing folder of JSON trips into a table, with logs and an audit row."""
    source = LandingFolder(
        _build_location(options.source), None, options.max_bytes_per_batch
    )
    folders = map(_build_location, (options.target, options.checkpoint, options.schema))
    locations = IngestLocations(*folders)
    store = _store(options)
    run_ingest = (
        resume_monitored_ingest if options.incremental else run_monitored_ingest
    )
    ingest = run_ingest(source, locations, store, table_format=options.format)
    print(f"{ingest.table().count()} rows in {ingest.locations.target.path}")


def _load_counters(options: Namespace) -> None:
    """Append a folder of counter dumps to a flat counter table."""
    files = read_whole_files(_build_location(options.source))
    load_counter_dumps(
        files, _build_location(options.target), _build_location(options.quarantine)
    )


def _load_event_logs(options: Namespace) -> None:
    """Append the streaming events in a folder of Spark event logs to a lifecycle table."""
    lines = read_event_logs(_build_location(options.source))
    with job_logger(_store(options), "event_log_ingest") as logger:
        load_event_logs(
            lines, _build_location(options.target), logger, add_up_sources=True
        )


def _watch(options: Namespace) -> None:
    """Watch a live counting stream, to check that telemetry reaches the store."""
    observed_stream.monitor_counting_stream(
        _store(options), options.rows_per_second, options.seconds, options.sink
    )


def _maintain(options: Namespace) -> None:
    """Expire old log records, compact the rest, and list the folders that are no longer used."""
    store = _store(options)
    retention = {TRACES: options.trace_days, EXCEPTIONS: options.exception_days}
    store.expire(
        datetime.now(UTC),
        {name: timedelta(days=days) for name, days in retention.items()},
    )
    store.compact()
    for folder in store.reclaimable_folders():
        print(folder)


def _build_location(path: str) -> Location:
    return Location(build_session(), path)


def _store(options: Namespace) -> TelemetryStore:
    return TelemetryStore(_build_location(options.telemetry))
