"""Jobs that combine `run_starts`, `query_progress` and `run_ends`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamgauge.models.failure_causes import rank_causes
from streamgauge.models.run_failure import FailureModel, label_runs
from streamgauge.operators import logs, records, runs
from streamgauge.plans.backfill import run_backfill
from streamgauge.plans.periods import SECOND_WEEK
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.tables import read_table, read_tables
from streamgauge.storage.history import VersionHistory
from streamgauge.storage.workspace import materialize, new_folder
from streamgauge.streaming import live_runs

EVENT_TABLES = ("run_starts", "query_progress", "run_ends")


def run_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's name, outcome, batch count and total duration.

    Returns one row per run with at least one event. A run is open, finished, failed or stopped for
    a schema change. Fields that depend on a missing event are null.
    """
    return runs.lifecycle(*read_tables(spark, data_dir, *EVENT_TABLES))


def listener_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log starts, batches with observed metrics and terminations to traces, and return the records.

    Uses archived events to rebuild the records that a monitored query emits at runtime. Termination
    events have no query name, so it is taken from the run's start event.
    """
    store = TelemetryStore(new_folder(spark, "telemetry"))
    store.export(
        records.build_event_records(*read_tables(spark, data_dir, *EVENT_TABLES))
    )
    return store.records(logs.TRACES).selectExpr(
        "dimensions.run_id",
        "dimensions.event as kind",
        "bigint(dimensions.batch_id) as batch_id",
        "ts",
        "dimensions.query_id",
        "dimensions.query_name",
        "message",
    )


def query_restart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each query's starts with the restart cause and preceding downtime.

    Returns one row per started run, numbered within its query. The cause is the previous run's
    outcome: a clean stop, a schema change, a failure or a missing termination event.
    """
    return runs.build_restart_history(
        *read_tables(spark, data_dir, "run_starts", "run_ends")
    )


def query_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's availability and mean time to recovery (MTTR).

    Returns one row per query. Downtime lasts from a crash to the next start, or to the end of the
    data if there is no restart. Time after a clean stop is planned downtime and is excluded.
    """
    event_dfs = read_tables(spark, data_dir, "run_starts", "query_progress", "run_ends")
    return runs.availability(*event_dfs)


def run_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crashed runs by root cause exception to help prioritise fixes.

    Returns one row per exception class and throwing method, with the affected runs and queries,
    first and last seen times, and the latest run to investigate.
    """
    return runs.group_by_root_cause(read_table(spark, data_dir, "run_ends"))


def query_crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crash loops, where a query repeatedly fails shortly after restarting.

    Returns one row per loop of at least three consecutive crashed runs, each started within ten
    minutes of the previous crash, with the number caused by schema changes.
    """
    return runs.find_crash_loops(
        *read_tables(spark, data_dir, "run_starts", "run_ends")
    )


def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive runs that have a start event but no termination event.

    A run is inactive if its last event is over thirty minutes older than the latest event overall.
    It is superseded if its query has since restarted, which suggests only its end event was lost.
    """
    return runs.find_stalled_runs(*read_tables(spark, data_dir, *EVENT_TABLES))


def run_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per hour, for capacity planning.

    Only runs with a start and a later end are included. Returns one row per hour in which a run
    starts, with the peak and the time it was first reached.
    """
    return runs.compute_peak_concurrency(
        *read_tables(spark, data_dir, "run_starts", "run_ends")
    )


def failed_run_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each crashed run's session logs from the five minutes before the crash.

    Returns one row per crashed run, with the record, warning and error counts in that window, and
    the last warning.
    """
    return logs.get_failed_run_context(
        *read_tables(spark, data_dir, "run_ends", "log_records")
    )


def failure_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each failure's likely causes: upstream failure, host overload, backlog, warnings.

    Returns one row per failed run and cause with supporting signals, including the latest signal.
    The score measures how much more often these signals precede failures than clean stops.
    """
    table_names = (
        "run_ends",
        "query_progress",
        "log_records",
        "counter_samples",
        "app_sessions",
    )
    return rank_causes(*read_tables(spark, data_dir, *table_names))


def run_failure_prediction(
    spark: SparkSession, data_dir: str, train_before: datetime = SECOND_WEEK
) -> DataFrame:
    """Train a model on earlier runs and predict the failure risk of later runs.

    Fits and saves a logistic regression on the load, size and duration of each run's first three
    batches. Returns one row per run that ended at or after `train_before`, with its predicted risk
    and actual outcome.
    """
    labelled_df = materialize(label_runs(*read_tables(spark, data_dir, *EVENT_TABLES)))
    is_training = col("seen_at") < train_before
    model_history = VersionHistory(new_folder(spark, "failure-model"))
    FailureModel.fit(labelled_df.filter(is_training)).save(model_history)
    risk = FailureModel.load(model_history).risk()
    return labelled_df.filter(~is_training).select(
        "run_id", "failed", risk.alias("risk")
    )


def stream_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals for all runs from their event streams, and summarise terminated runs.

    Returns one row per terminated run, with its name, outcome, row and batch counts, mean and
    duration. Late events that arrive after termination still update the summary.
    """
    return run_backfill(
        spark,
        data_dir,
        live_runs.RunSummaries,
        run_starts=["run_id", "query_name", "ts"],
        query_progress=["run_id", "batch_id", "ts", "observed_metrics"],
        run_ends=["run_id", "seen_at", "exception_text"],
    )


def stream_first_progress_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the start and progress streams to find runs with no batch in their first minute.

    Returns one row per start event, marked silent or progressing, with the batch count and first
    batch in that window. Progress events may arrive before the matching start event.
    """
    return run_backfill(
        spark,
        data_dir,
        live_runs.FirstProgress,
        run_starts=["run_id", "query_id", "ts"],
        query_progress=["run_id", "batch_id", "ts"],
    )
