"""Jobs that read `event_log_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from streamgauge.loads.agent_files import load_event_logs, load_progress
from streamgauge.operators import event_logs
from streamgauge.operators.spark_jobs import extract_spark_jobs
from streamgauge.sinks.job_log import job_logger
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.replay import LineReplay
from streamgauge.sources.tables import read_table
from streamgauge.storage.workspace import new_folder


def event_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event-log files into one typed table of started, progress and terminated events.

    Returns one row per event, keeping the first of any duplicate lines. Other event classes are
    skipped, and malformed lines are counted and logged.
    """
    folder = new_folder(spark, "event-logs")
    replay = LineReplay(_lines(spark, data_dir), lit(1), folder / "input")
    replay.deliver_next()
    with job_logger(TelemetryStore(folder / "telemetry"), "event_log_ingest") as logger:
        return load_event_logs(replay.source.read(), folder / "lifecycle", logger)


def event_log_observed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the plain and packed formats of per-batch metrics into one long-format table.

    Returns one row per run, batch, metric and field, with the value if it is numeric.
    """
    return event_logs.extract_observed_metrics(_lines(spark, data_dir))


def event_log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every run's name, outcome, batch and row counts and wall time from event logs alone.

    Returns one row per run. Terminated events have no timestamp, so wall time is measured through
    the latest batch.
    """
    return event_logs.summarize_runs(_lines(spark, data_dir))


def event_log_spark_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Spark job's start to its end and streaming run, to find slow or stuck jobs.

    Returns one row per job start. Job ids are reused when an application restarts, so each end is
    matched to the latest preceding start. A job without an end event has a null duration.
    """
    return extract_spark_jobs(_lines(spark, data_dir))


def event_log_progress_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a progress table from event logs, for jobs that don't export their own telemetry.

    The table has all columns of `query_progress`, so the other jobs can read it. Returns the main
    columns, one row per batch. Incomplete events are quarantined alongside the table.
    """
    folder = new_folder(spark, "progress")
    return load_progress(
        _lines(spark, data_dir), folder / "table", folder / "quarantine"
    ).select(
        "run_id",
        "batch_id",
        "query_id",
        "session_id",
        "ts",
        "batch_duration",
        "num_input_rows",
        "processed_rows_per_second",
        col("duration_ms.addBatch").alias("add_batch_ms"),
        get("sources.description", 0).alias("source_description"),
        col("sink.description").alias("sink_description"),
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log_lines")
