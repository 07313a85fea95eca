"""Export events from running queries to the telemetry store, and poll it for their status."""

import time
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    get_json_object,
    max_by,
    when,
)

from streamgauge.functions.conventions import dimension
from streamgauge.operators import records, runs
from streamgauge.operators.joins import union_by_name
from streamgauge.operators.logs import EXCEPTIONS
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sinks.timer import EXPORT_SECONDS, repeated
from streamgauge.streaming.events import EventSpool

STATUS_SCHEMA = """
    progress_records bigint, message string, payload string, input_rows bigint,
    error_records bigint"""

_POLL_SECONDS = 0.1


def export_periodically(
    spool: EventSpool,
    store: TelemetryStore,
    seconds: float = EXPORT_SECONDS,
    templates: records.MessageTemplates = records.ROW_COUNT_TEMPLATES,
    payloads: bool = True,
    summaries: bool = False,
) -> AbstractContextManager[None]:
    """Return a context manager that exports new events, each once, every `seconds` and on exit.

    Writes a trace record for each start, batch with metrics, and termination. `payloads` adds the
    full progress report of each such batch, and `summaries` adds a summary of each finished run.
    """

    def export() -> None:
        with spool.new_events() as events:
            if events is None:
                return
            starts_df, progress_df, _ = spool.tables()
            dfs = [
                records.build_event_records(*events, templates, all_starts=starts_df)
            ]
            if payloads:
                dfs.append(
                    records.build_payload_records(events.query_progress, col("report"))
                )
            if summaries:
                finished_runs_df = runs.summarize_runs(
                    starts_df, progress_df, events.run_ends
                )
                dfs.append(records.build_summary_records(finished_runs_df))
            store.export(
                union_by_name(*dfs).withColumn("exported_at", current_timestamp())
            )

    return repeated(export, seconds)


def await_batches(
    store: TelemetryStore, min_batches: int, seconds: float = 60
) -> dict[str, Any]:
    """Poll until the store has `min_batches` batches or `seconds` elapse; return the query status.

    The keys match `STATUS_SCHEMA`; message, payload and input rows come from the latest batch.
    """
    deadline = time.monotonic() + seconds
    version = None
    status = {}
    while (
        status.get("progress_records", -1) < min_batches and time.monotonic() < deadline
    ):
        if (latest_version := store.log_version()) == version:
            time.sleep(_POLL_SECONDS)
        else:
            version = latest_version
            status = _read_status(store)
    return status


def _read_status(store: TelemetryStore) -> dict[str, Any]:
    def get_latest_message(event: str) -> Column:
        batch_id = when(
            dimension("event") == event, dimension("batch_id").cast("bigint")
        )
        return max_by("message", batch_id)

    payload = get_latest_message("progress_payload")
    status_df = store.records().agg(
        count_if(dimension("event") == "progress").alias("progress_records"),
        get_latest_message("progress").alias("message"),
        payload.alias("payload"),
        get_json_object(payload, "$.numInputRows").cast("bigint").alias("input_rows"),
        count_if(col("destination") == EXCEPTIONS).alias("error_records"),
    )
    return status_df.first().asDict()
