"""The start, progress and termination events of streaming queries, stored as tables."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import RLock
from typing import Any, NamedTuple
from uuid import UUID, uuid4

from pyspark.sql import DataFrame

from streamgauge.sources.tables import SCHEMAS
from streamgauge.storage.files import Location

# Maximum number of progress records buffered in memory before they are flushed to a file.
SPOOL_SIZE = 500


class QueryEvents(NamedTuple):
    """Captured events, using the schemas of the archived tables with the same names."""

    run_starts: DataFrame
    query_progress: DataFrame
    run_ends: DataFrame


class EventSpool:
    """Spools events to a folder so that the operators for archived telemetry can process them."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._lock = RLock()
        self._pending: dict[str, list[dict]] = {
            table: [] for table in QueryEvents._fields
        }
        self._new_files: dict[str, list[str]] = {
            table: [] for table in QueryEvents._fields
        }

    def started(
        self, run_id: UUID | str, query_id: UUID | str, name: str | None, ts: str
    ) -> None:
        """Record that a run started at the ISO 8601 timestamp `ts`."""
        self._note("run_starts", run_id, query_id, query_name=name, ts=ts)

    def progressed(self, report: dict[str, Any]) -> None:
        """Record a micro-batch from Spark's progress report, given as parsed JSON."""
        self._note(
            "query_progress",
            report["runId"],
            report["id"],
            batch_id=report["batchId"],
            query_name=report.get("name"),
            ts=report["timestamp"],
            exported_at=now_iso(),
            batch_duration=report["batchDuration"],
            num_input_rows=report["numInputRows"],
            input_rows_per_second=report.get("inputRowsPerSecond"),
            processed_rows_per_second=report.get("processedRowsPerSecond"),
            duration_ms=report["durationMs"],
            sources=[
                {
                    "description": source["description"],
                    "start_offset": source.get("startOffset"),
                    "end_offset": source.get("endOffset"),
                    "num_input_rows": source["numInputRows"],
                }
                for source in report["sources"]
            ],
            sink={
                "description": report["sink"]["description"],
                "num_output_rows": report["sink"]["numOutputRows"],
            },
            observed_metrics=report.get("observedMetrics", {}),
            report=json.dumps(report),
        )

    def terminated(
        self,
        run_id: UUID | str,
        query_id: UUID | str,
        exception_text: str | None = None,
        error_class: str | None = None,
    ) -> None:
        """Record that a run has just terminated, and flush all buffered events."""
        failure = {"exception_text": exception_text, "error_class": error_class}
        self._note("run_ends", run_id, query_id, seen_at=now_iso(), **failure)
        self._flush()

    def tables(self) -> QueryEvents:
        """Return all events so far, including those from earlier spools in the same folder."""
        self._flush()
        return QueryEvents(*map(self._table, QueryEvents._fields))

    @contextmanager
    def new_events(self) -> Iterator[QueryEvents | None]:
        """Yield the events not yet consumed by a successful `with` block, or None if none remain.

        Supports only one consumer. Progress records also include Spark's full `report` as JSON.
        """
        with self._lock:
            self._flush()
            files = {table: list(paths) for table, paths in self._new_files.items()}
        reader = self.folder.spark.read
        tables = (
            reader.json(files[table], f"{SCHEMAS[table]}, report string")
            for table in files
        )
        yield QueryEvents(*tables) if any(files.values()) else None
        with self._lock:
            for table, paths in files.items():
                del self._new_files[table][: len(paths)]

    def _note(
        self, table: str, run_id: UUID | str, query_id: UUID | str, **fields: Any
    ) -> None:
        with self._lock:
            events = self._pending[table]
            events.append({"run_id": str(run_id), "query_id": str(query_id), **fields})
            if len(events) >= SPOOL_SIZE:
                self._flush()

    def _flush(self) -> None:
        with self._lock:
            for table, events in self._pending.items():
                if events:
                    file = self.folder / table / f"{uuid4().hex}.json"
                    file.publish_text("\n".join(map(json.dumps, events)))
                    self._new_files[table].append(file.path)
                    events.clear()

    def _table(self, name: str) -> DataFrame:
        folder = self.folder / name
        folder.make_folder()
        return folder.spark.read.schema(SCHEMAS[name]).json(folder.path)


def now_iso() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return datetime.now(UTC).isoformat()
