"""Job logging that exports standard Python log records to the telemetry store."""

import logging
import traceback
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from logging.handlers import BufferingHandler
from typing import Any

from pyspark.sql.functions import current_timestamp

from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sinks.timer import EXPORT_SECONDS, repeated
from streamgauge.sources.tables import SCHEMAS, create_local_dataframe

_STANDARD_ATTRIBUTES = {*vars(logging.makeLogRecord({})), "message", "asctime"}


class TelemetryHandler(BufferingHandler):
    """Exports log records in batches, flushing on errors. Fields in `extra` become dimensions."""

    def __init__(
        self,
        store: TelemetryStore,
        dimensions: Mapping[str, str] | None = None,
        capacity: int = 1_000,
    ):
        super().__init__(capacity)
        self.store = store
        self.dimensions = dict(dimensions or {})

    def emit(self, record: logging.LogRecord) -> None:
        """Buffer the record, catching flush failures so a store outage can't mask a job error."""
        try:
            super().emit(record)
        except Exception:
            self.handleError(record)

    def shouldFlush(self, record: logging.LogRecord) -> bool:
        return record.levelno >= logging.ERROR or super().shouldFlush(record)

    def flush(self) -> None:
        """Append the buffered records to the store. They stay buffered if the write fails."""
        with self.lock:
            if self.buffer:
                rows = [self._row(record) for record in self.buffer]
                records_df = create_local_dataframe(
                    self.store.root.spark, rows, SCHEMAS["log_records"]
                )
                self.store.export(
                    records_df.withColumn("exported_at", current_timestamp())
                )
                self.buffer.clear()

    def _row(self, record: logging.LogRecord) -> dict[str, Any]:
        extra = {
            key: None if value is None else str(value)
            for key, value in vars(record).items()
            if key not in _STANDARD_ATTRIBUTES
        }
        row = {
            "ts": datetime.fromtimestamp(record.created, UTC),
            "level": "error" if record.levelno >= logging.ERROR else record.levelname,
            "message": record.getMessage(),
            "dimensions": self.dimensions | extra,
            "stack": record.stack_info,
        }
        error = record.exc_info[1] if record.exc_info else None
        if error is not None:
            row["exception_type"] = type(error).__name__
            row["exception_message"] = str(error)
            row["stack"] = "".join(traceback.format_exception(*record.exc_info))
        return row


@contextmanager
def job_logger(
    store: TelemetryStore,
    job_name: str,
    export_seconds: float = EXPORT_SECONDS,
    **dimensions: str,
) -> Iterator[logging.Logger]:
    """Yield a logger for one job run that flushes every `export_seconds` and on exit."""
    logger = logging.Logger(job_name, logging.INFO)
    handler = TelemetryHandler(store, {"notebook_name": job_name, **dimensions})
    logger.addHandler(handler)
    with closing(handler), repeated(handler.flush, export_seconds):
        yield logger


@contextmanager
def logging_failure(
    logger: logging.Logger, message: str, **dimensions: str
) -> Iterator[None]:
    """Log any exception raised by the block with its stack trace, then re-raise it."""
    try:
        yield
    except Exception:
        logger.exception(message, extra=dimensions)
        raise
