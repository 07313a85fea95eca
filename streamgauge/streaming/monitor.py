"""Run streaming queries and capture their start, progress and termination events as tables.

The monitor polls its own query for progress reports. Unlike a listener, it needs no callback port
and never receives events from other queries in the session.
"""

import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamgauge.session import default_settings
from streamgauge.storage.files import Location
from streamgauge.streaming.events import EventSpool, QueryEvents, now_iso

# While a query runs, have Spark retain far more reports than it can produce between two polls.
RETENTION_SETTING = "spark.sql.streaming.numRecentProgressUpdates"
RETAINED_REPORTS = 10_000

STREAM_SETTINGS = {
    # Keep state off-heap, and checkpoint changelogs instead of full snapshots.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job here relies on a watermark to emit, so state eviction can wait for the next data batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

POLL_SECONDS = 1.0


class LostReportError(RuntimeError):
    """Raised when Spark evicted progress reports before the monitor could poll them."""


class QueryMonitor:
    """Runs queries sequentially and stores their events in `folder`.

    `after_batches` is called whenever new micro-batches have committed.
    """

    def __init__(
        self, folder: Location, after_batches: Callable[[], None] = lambda: None
    ):
        self.folder = folder
        self.after_batches = after_batches
        self.batches = 0
        self._last_batch_id = -1
        self.spool = EventSpool(folder)

    def drain(
        self, writer: DataStreamWriter, feed: Callable[[], bool] | None = None
    ) -> None:
        """Run the query until all available input is processed.

        `feed`, if given, is called each time the query has caught up. It may add more input,
        and returns whether it did.
        """
        if feed is None:
            with self._watching(writer.trigger(availableNow=True)) as query:
                while not query.awaitTermination(POLL_SECONDS):
                    self._poll(query)
            return
        with self._watching(writer) as query:
            while True:
                query.processAllAvailable()
                self._poll(query)
                if not feed():
                    return

    def run_for(self, writer: DataStreamWriter, seconds: float) -> None:
        """Run the query on live input and stop it after `seconds`."""
        with self._watching(writer) as query:
            deadline = time.monotonic() + seconds
            while (remaining_seconds := deadline - time.monotonic()) > 0.001:
                if query.awaitTermination(min(remaining_seconds, POLL_SECONDS)):
                    return
                self._poll(query)

    def events(self) -> QueryEvents:
        """Return the captured start, progress and termination events."""
        return self.spool.tables()

    @contextmanager
    def _watching(self, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
        spark, started_at = self.folder.spark, now_iso()
        with default_settings(spark, {RETENTION_SETTING: str(RETAINED_REPORTS)}):
            with default_settings(spark, STREAM_SETTINGS):
                query = writer.start()
            with self._recording(query, started_at):
                yield query

    @contextmanager
    def _recording(self, query: StreamingQuery, started_at: str) -> Iterator[None]:
        self._last_batch_id = -1
        self.spool.started(query.runId, query.id, query.name, started_at)
        exception_text = error_class = None
        try:
            yield
        except BaseException as error:
            exception_text = f"{type(error).__name__}: {error}"
            error_class = (
                error.getCondition() if isinstance(error, PySparkException) else None
            )
            raise
        finally:
            query.stop()
            try:
                self._poll(query)
            finally:
                self.spool.terminated(
                    query.runId, query.id, exception_text, error_class
                )

    def _poll(self, query: StreamingQuery) -> None:
        reports = self._new_reports(query)
        for report in reports:
            self.spool.progressed(report)
            self._last_batch_id = report["batchId"]
            self.batches += 1
        if reports:
            self.after_batches()

    def _new_reports(self, query: StreamingQuery) -> list[dict]:
        """Return the progress reports since the last poll, excluding those of idle triggers."""
        # PySpark's own accessor would convert every retained report, field by field, at each poll.
        recent_progress = query._jsq.recentProgress()
        reports = []
        for index in reversed(range(len(recent_progress))):
            report = json.loads(recent_progress[index].json())
            if report["batchId"] <= self._last_batch_id:
                break
            if "addBatch" in report["durationMs"]:
                reports.append(report)
        # A resumed run can start at any batch ID, so a gap is a loss only if the buffer is full.
        is_buffer_full = (
            len(recent_progress)
            >= int(self.folder.spark.conf.get(RETENTION_SETTING)) - 1
        )
        if (
            is_buffer_full
            and reports
            and reports[-1]["batchId"] > self._last_batch_id + 1
        ):
            raise LostReportError(
                f"the reports before batch {reports[-1]['batchId']} are gone"
            )
        return reports[::-1]
