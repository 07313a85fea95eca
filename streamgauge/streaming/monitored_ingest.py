"""End-to-end trip ingestion: batch load, monitored stream and audit upload."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from streamgauge.loads.trips import load_trip_folder
from streamgauge.operators import records, trips
from streamgauge.sinks import catalog
from streamgauge.sinks.job_log import job_logger
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sinks.timer import EXPORT_SECONDS
from streamgauge.sources.landing import LandingFolder
from streamgauge.sources.tables import SCHEMAS, create_local_dataframe
from streamgauge.storage.workspace import new_folder
from streamgauge.streaming.export import export_periodically
from streamgauge.streaming.ingest import DEFAULT_FORMAT, IngestLocations, JsonIngest
from streamgauge.streaming.monitor import QueryMonitor
from streamgauge.streaming.observe import count_and_mean

JOB_NAME = "trip_ingest"


def run_monitored_ingest(
    source: LandingFolder,
    locations: IngestLocations,
    store: TelemetryStore,
    *,
    labels: records.AuditLabels = records.AuditLabels(),
    batch_source: LandingFolder | None = None,
    feed: Callable[[], bool] | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> JsonIngest:
    """Batch-load the trips, stream them into the user's result table, and upload an audit row.

    Every call starts from scratch in a new subfolder of each location, so nothing has to be
    deleted. The stream uses the schema that the batch load inferred from `batch_source`, which
    defaults to `source`. `feed` may add more files while the stream runs.
    """
    generation = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    with job_logger(store, JOB_NAME) as logger:
        loaded = load_trip_folder(batch_source or source, logger)
        ingest = trip_ingest(
            source, locations.generation(generation), logger, table_format
        )
        ingest.adopt_schema(loaded.schema)
        run_and_publish(ingest, store, labels=labels, feed=feed)
    return ingest


def resume_monitored_ingest(
    source: LandingFolder,
    locations: IngestLocations,
    store: TelemetryStore,
    labels: records.AuditLabels = records.AuditLabels(),
    table_format: str = DEFAULT_FORMAT,
) -> JsonIngest:
    """Stream only the files not yet processed for these locations, and upload an audit row."""
    with job_logger(store, JOB_NAME) as logger:
        ingest = trip_ingest(source, locations, logger, table_format)
        run_and_publish(ingest, store, labels=labels)
    return ingest


def trip_ingest(
    source: LandingFolder,
    locations: IngestLocations,
    logger: logging.Logger,
    table_format: str = DEFAULT_FORMAT,
) -> JsonIngest:
    """Build an incremental trip ingest that reports row count and mean total amount per batch."""
    metrics = count_and_mean(trips.typed("total_amount")["total_amount"])
    return JsonIngest(
        source, locations, logger, trips.TYPE_HINTS, metrics, table_format=table_format
    )


def run_and_publish(
    ingest: JsonIngest,
    store: TelemetryStore,
    *,
    labels: records.AuditLabels = records.AuditLabels(),
    feed: Callable[[], bool] | None = None,
    export_seconds: float = EXPORT_SECONDS,
) -> None:
    """Ingest all available input into the user's result table, and upload an audit row.

    Query events and full progress records are exported to the store while the ingest runs.
    """
    monitor = QueryMonitor(new_folder(store.root.spark, "events"))
    with export_periodically(monitor.spool, store, export_seconds):
        table_name = ingest_as_result_table(ingest, monitor, feed)
    upload_audit(monitor, store, ingest.logger, table_name, labels)


def ingest_as_result_table(
    ingest: JsonIngest, monitor: QueryMonitor, feed: Callable[[], bool] | None = None
) -> str:
    """Run the ingest, replace the user's result table with its output, and return the name."""
    target = ingest.locations.target
    table_name = catalog.get_user_table_name(target.spark)
    catalog.drop_result_table(target.spark, table_name)
    ingest.run(monitor, feed)
    schema = ingest.table().schema
    if not catalog.register_result_table(
        table_name, target, schema, ingest.table_format
    ):
        ingest.logger.warning(
            "%s is no result of an ingest and was left as it is", table_name
        )
    ingest.log_success()
    return table_name


def read_audit_rows(store: TelemetryStore) -> DataFrame:
    """Return the stored audit rows, or an empty DataFrame if no ingest has run a batch yet."""
    if store.has_custom_table(records.AUDIT_STREAM):
        return store.custom_table(records.AUDIT_STREAM)
    empty_progress_df = create_local_dataframe(
        store.root.spark, [], SCHEMAS["query_progress"]
    )
    return records.build_query_audit_rows(empty_progress_df, "", records.AuditLabels())


def upload_audit(
    monitor: QueryMonitor,
    store: TelemetryStore,
    logger: logging.Logger,
    table_name: str,
    labels: records.AuditLabels = records.AuditLabels(),
) -> None:
    """Append the monitored query's audit row to the custom table, unless it ran no batches.

    The data is already committed at this point, so upload failures are logged instead of raised.
    """
    if not monitor.batches:
        return
    audit_df = records.build_query_audit_rows(
        monitor.events().query_progress, table_name, labels
    )
    try:
        store.upload(records.AUDIT_STREAM, audit_df, dated_by="TimeGenerated")
    except Exception:
        logger.exception(
            "Audit upload failed", extra={"stream_name": records.AUDIT_STREAM}
        )
