"""Jobs that read `log_records`."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, size, to_json

from streamgauge.functions import clock
from streamgauge.functions.conventions import dimension
from streamgauge.models.log_templates import assign_templates
from streamgauge.models.log_volume import forecast_volume
from streamgauge.operators import logs, sketches
from streamgauge.operators.dedup import drop_copies
from streamgauge.operators.search import search_records
from streamgauge.plans.backfill import run_backfill
from streamgauge.plans.periods import EXPORT_CUTOFFS, PURGE_TIME, SECOND_WEEK
from streamgauge.sinks.parquet import append_table
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.tables import read_table
from streamgauge.storage.versioned import DEFAULT_FILE_BYTES
from streamgauge.storage.workspace import new_folder
from streamgauge.streaming import live_logs

# Saved searches for the on-call engineer.
SAVED_SEARCHES = (
    "StorageTimeoutError wait_for_end",
    "slow /lake/trips",
    "größe ÜBERSCHRITTEN",
)


def log_export_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route errors to the exceptions table and other records at INFO level or above to traces.

    The result is read back from both tables, one row per deduplicated record, with normalised
    levels. Only exceptions retain their exception type, message and stack trace.
    """
    return (
        _export_logs(spark, data_dir)
        .records()
        .select(
            "record_id",
            "destination",
            "log_date",
            "ts",
            "level",
            "message",
            dimension("notebook_name").alias("notebook_name"),
            greatest(size("dimensions"), lit(0)).alias("dimension_count"),
            "exception_type",
            "exception_message",
            "stack",
        )
    )


def log_retention_purge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PURGE_TIME,
    trace_retention: timedelta = timedelta(days=7),
    exception_retention: timedelta = timedelta(days=12),
) -> DataFrame:
    """Purge traces and exceptions past their retention period, and store daily purge counts.

    Expiry is based on event time, not export time. Returns one row per destination and day, with
    record counts before and after the purge and the oldest remaining record.
    """
    store = _export_logs(spark, data_dir)
    before_df = store.records()
    store.expire(
        as_of, {logs.TRACES: trace_retention, logs.EXCEPTIONS: exception_retention}
    )
    return append_table(
        logs.build_purge_report(before_df, store.records()), store.root / "purge_counts"
    )


def log_store_compaction(
    spark: SparkSession,
    data_dir: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
    export_seconds: int = 6 * clock.HOUR,
) -> DataFrame:
    """Compact the small files that frequent exports write to the log store, preserving all records.

    The archive is exported in intervals (six hours by default) and then compacted. Returns one row
    per destination and day, with file counts before and after, and post-compaction totals.
    """
    store = TelemetryStore(new_folder(spark, "telemetry"))
    export_no = clock.time_bucket_index("exported_at", export_seconds)
    join_keys = ["destination", "log_date"]
    store.export(
        drop_copies(_read_log_records(spark, data_dir), ["record_id"]), export_no
    )
    before_df = store.log_files().selectExpr(
        *join_keys, "files as files_before", "bytes as bytes_before"
    )
    store.compact(max_folders=0, file_bytes=file_bytes)
    after_df = store.log_files().selectExpr(*join_keys, "files as files_after")
    return (
        logs.compute_daily_totals(store.records(), export_no)
        .join(before_df, join_keys)
        .join(after_df, join_keys)
    )


def log_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Search messages, exceptions and stack traces by keyword, and return matches newest first.

    Returns one row per search and matching record at INFO level or above. A record must contain
    all search terms; matching is case-insensitive.
    """
    return search_records(_read_log_records(spark, data_dir), searches)


def logged_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly time series per query from the metrics that listeners log as custom dimensions.

    Supports charting directly from logs. Returns one row per query, metric and hour, with the
    data point count, range, mean and last value.
    """
    return logs.build_metric_series(_read_log_records(spark, data_dir))


def log_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's timestamp in both output formats, and parse one of them back.

    Returns one row per record. The day-first format is for display only. The custom metrics table
    accepts the slash-separated format, whose round trip shows that it drops fractional seconds.
    """
    return logs.format_timestamps(_read_log_records(spark, data_dir))


def log_dimension_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise dimensions sent as attributes or embedded in the message into one schema.

    Some loggers nest dimensions under `custom_dimensions` in a JSON message, where filters miss
    them. Returns one row per record and key, with its origin and a string or numeric value.
    """
    return logs.explode_dimensions(_read_log_records(spark, data_dir))


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by pattern after masking ids and numbers.

    Returns one row per first-line pattern, with record and session counts, first and last seen
    times, and an example. See `log_template_mining` for an approach without masking rules.
    """
    return logs.count_message_patterns(_read_log_records(spark, data_dir))


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates from the logs, and assign each record its template and parameters.

    Returns one row per record. Substituting `parameters`, a JSON array, for the `<*>` placeholders
    in `template` reconstructs the full message.
    """
    templated_df = assign_templates(_read_log_records(spark, data_dir))
    return templated_df.withColumn("parameters", to_json("parameters"))


def exception_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exceptions by type and innermost stack frame, and report each group's impact.

    Line numbers are ignored so that groups stay stable when code moves. Returns one row per group,
    with its record and session counts, time range and latest message.
    """
    return logs.group_exceptions(_read_log_records(spark, data_dir))


def exception_trends(
    spark: SparkSession,
    data_dir: str,
    changed_at: datetime = SECOND_WEEK,
    span: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compare each exception group's error rate before and after a release to detect regressions.

    Returns one row per exception type and innermost stack frame. A statistically significant change
    in its share of all records is classified as new, rising, falling or gone; otherwise as steady.
    """
    return logs.compute_exception_trends(
        _read_log_records(spark, data_dir), changed_at, span
    )


def notebook_step_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily successes and failures of each notebook step.

    Steps tag their log records with dimensions. Returns one row per notebook, day and step (batch
    read, display or stream), with the failure rate and the time of the last failure.
    """
    return logs.count_step_outcomes(_read_log_records(spark, data_dir))


def log_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up log volume and duplicate delivery overhead by user and notebook.

    Reports record counts and text bytes at three levels: per user and notebook, per user, and
    grand total. Duplicates are counted separately.
    """
    sessions_df = read_table(spark, data_dir, "app_sessions")
    return logs.roll_up_volume(_read_log_records(spark, data_dir), sessions_df)


def log_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = SECOND_WEEK
) -> DataFrame:
    """Forecast hourly log volume a week ahead, to plan the log store's quota.

    Daily seasonality is fitted only on the week before `start`. Returns one row per hour of the
    following week, with the forecast and actual counts.
    """
    return forecast_volume(_read_log_records(spark, data_dir), start)


def approx_dimension_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality to find keys that would overload the store.

    Returns one row per key, with exact entry and null counts. The approximate distinct count has a
    standard error below 1%.
    """
    return sketches.estimate_dimension_cardinality(_read_log_records(spark, data_dir))


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently exported messages (heavy hitters).

    Returns one row per message that accounts for roughly 0.5% or more of exported rows. Duplicates
    are included because each one was sent.
    """
    return sketches.find_frequent_messages(_read_log_records(spark, data_dir))


def approx_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each notebook's daily and weekly active sessions, and those with errors.

    Returns one row per notebook and day with records. Weekly metrics count distinct sessions over
    a rolling seven-day window that ends on and includes that day.
    """
    return sketches.estimate_active_sessions(_read_log_records(spark, data_dir))


def stream_log_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the log stream exactly once across a restart, and count the stored rows per hour.

    Records are deduplicated across all micro-batches. Returns one row per destination and hour;
    the stored row count equals the distinct record count unless duplicates were written.
    """
    stored_df = run_backfill(
        spark, data_dir, live_logs.LogRouter, EXPORT_CUTOFFS, log_records=["*"]
    )
    return logs.count_hourly_records(stored_df)


def stream_late_log_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed logs in hourly windows, separating late records and reporting exporter lag.

    A record is late if it was exported more than ten minutes after its window ended. Returns one
    row per hour, with on-time and late record counts and the maximum lag.
    """
    return run_backfill(spark, data_dir, live_logs.HourlyLogCounts, log_records=["*"])


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on ten-minute sliding windows in which a notebook has a high error rate.

    Windows slide every five minutes. An alert requires at least five errors and an error rate of
    at least 20%, so later records can also retract an alert.
    """
    columns = ["record_id", "ts", "level", "dimensions"]
    return run_backfill(spark, data_dir, live_logs.ErrorRateAlerts, log_records=columns)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each session's streamed errors into incidents, with one notification per burst.

    Errors at most two minutes apart belong to the same incident, and a late error can merge two
    incidents. Returns one row per incident, with its time range, error count and first error.
    """
    columns = ["record_id", "session_id", "ts", "level", "exception_type"]
    return run_backfill(spark, data_dir, live_logs.ErrorBursts, log_records=columns)


def _read_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")


def _export_logs(spark: SparkSession, data_dir: str) -> TelemetryStore:
    store = TelemetryStore(new_folder(spark, "telemetry"))
    store.export(drop_copies(_read_log_records(spark, data_dir), ["record_id"]))
    return store
