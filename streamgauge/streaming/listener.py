"""Capture events from all streaming queries in a session, regardless of who starts them.

PySpark opens a local callback port for any Python listener. Where that isn't allowed, run the
queries through `QueryMonitor`, as this library's own jobs do, or read Spark's event logs.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sinks.timer import EXPORT_SECONDS
from streamgauge.storage.workspace import new_folder
from streamgauge.streaming.events import EventSpool
from streamgauge.streaming.export import export_periodically

# How long to wait for the final events of stopped queries before removing the listener.
DELIVERY_SECONDS = 30.0


class TelemetryListener(StreamingQueryListener):
    """Forwards every event to a spool. It runs no Spark jobs, so it never blocks the event bus."""

    def __init__(self, spool: EventSpool):
        self.spool = spool
        self._open_runs: set[str] = set()
        self._run_ended = Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.spool.started(event.runId, event.id, event.name, event.timestamp)
        with self._run_ended:
            self._open_runs.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self.spool.progressed(json.loads(event.progress.json))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self.spool.terminated(
            event.runId, event.id, event.exception, event.errorClassOnException
        )
        with self._run_ended:
            self._open_runs.discard(str(event.runId))
            self._run_ended.notify_all()

    def await_ends(
        self, active_run_ids: set[str], seconds: float = DELIVERY_SECONDS
    ) -> bool:
        """Wait for the termination events of all inactive runs. Return False on timeout."""
        with self._run_ended:
            return self._run_ended.wait_for(
                lambda: self._open_runs <= active_run_ids, seconds
            )


@contextmanager
def capturing_queries(
    store: TelemetryStore, export_seconds: float = EXPORT_SECONDS
) -> Iterator[TelemetryListener]:
    """Capture query events within the block, exporting them every `export_seconds` and on exit.

    Writes trace records for each start, batch with metrics, and termination, plus the full
    progress reports of those batches and a summary of each run.
    """
    spark = store.root.spark
    listener = TelemetryListener(EventSpool(new_folder(spark, "events")))
    with export_periodically(listener.spool, store, export_seconds, summaries=True):
        spark.streams.addListener(listener)
        try:
            yield listener
        finally:
            listener.await_ends({str(query.runId) for query in spark.streams.active})
            spark.streams.removeListener(listener)
