"""Jobs that read `query_progress`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from streamgauge.functions.conventions import typed_dimensions
from streamgauge.loads.totals import query_status
from streamgauge.models.batch_duration import fit_durations
from streamgauge.models.metric_levels import flag_outliers
from streamgauge.models.workloads import cluster_workloads
from streamgauge.operators import batches, records, sketches
from streamgauge.operators.logs import TRACES
from streamgauge.plans.periods import EXPORT_CUTOFFS
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.replay import split_into_deliveries
from streamgauge.sources.tables import read_table
from streamgauge.storage.workspace import new_folder


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return each run's total rows, batch count, and weighted and unweighted averages.

    Totals come from each batch's observed metric. A batch without a mean contributes to the row
    count but not the batch count, and a run without the metric reports zeros.
    """
    totals_df = batches.run_totals(_read_progress(spark, data_dir))
    store = TelemetryStore(new_folder(spark, "telemetry"))
    store.export(records.build_summary_records(totals_df))
    return store.records(TRACES).select(*typed_dimensions(**dict(totals_df.dtypes)))


def progress_metric_rows(
    spark: SparkSession,
    data_dir: str,
    labels: records.AuditLabels = records.AuditLabels(),
) -> DataFrame:
    """Append each run's audit row, built from its latest progress, to the custom metrics table.

    Returns one row per run, with the last batch's row count, rate, source and sink, the run's total
    rows, the constant `labels`, and the session user's result table.
    """
    sessions_df = read_table(spark, data_dir, "app_sessions")
    audit_df = records.build_run_audit_rows(
        _read_progress(spark, data_dir), sessions_df, labels
    )
    store = TelemetryStore(new_folder(spark, "telemetry"))
    store.upload(records.AUDIT_STREAM, audit_df, dated_by="TimeGenerated")
    return store.custom_table(records.AUDIT_STREAM)


def progress_observed_metrics(
    spark: SparkSession, data_dir: str, metric_name: str = batches.METRIC_NAME
) -> DataFrame:
    """Extract a named observed metric from all progress records as typed rows.

    Returns one row per batch that reported the metric, with its query identifiers. Non-numeric
    values, such as the mean of an empty batch, become null.
    """
    return batches.observed_metrics(_read_progress(spark, data_dir), metric_name)


def progress_payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full progress record of each batch with observed metrics as JSON.

    Payloads are written to traces for later ad hoc analysis. Returns one row per batch, with its
    payload and selected fields parsed from the stored JSON.
    """
    store = TelemetryStore(new_folder(spark, "telemetry"))
    store.export(records.build_payload_records(_read_progress(spark, data_dir)))
    parsed_df = store.records(TRACES).withColumn(
        "record", records.parse_progress_payload("message")
    )
    return parsed_df.selectExpr(
        "record.run_id",
        "record.batch_id",
        "message as payload",
        "record.ts",
        "record.num_input_rows",
        "record.duration_ms['triggerExecution'] as trigger_ms",
        "get(record.sources, 0).end_offset as first_end_offset",
        "record.sink.description as sink_description",
    )


def query_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each query's hourly batch count, row count, processing time and rates.

    Batches are bucketed by start hour. Throughput is total rows divided by processing time, rather
    than the mean of the reported rates, which small batches would distort.
    """
    return batches.hourly_throughput(_read_progress(spark, data_dir))


def batch_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily batch duration percentiles and the slowest batch per query name.

    Empty batches are excluded. The p50, p95 and p99 values are discrete percentiles, with no
    interpolation.
    """
    return batches.duration_percentiles(_read_progress(spark, data_dir))


def approx_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate batch duration percentiles per query name and for the whole platform.

    Intended for dashboards over long time ranges. The p50, p95 and p99 values cover all batches,
    including empty ones, with a rank error of at most 0.05%.
    """
    return sketches.estimate_latency_percentiles(_read_progress(spark, data_dir))


def batch_phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each query's batch duration by execution phase.

    Returns one row per query and phase, with its total and maximum duration, its share of the time
    in all phases, and the number of batches in which it was the slowest phase.
    """
    return batches.phase_breakdown(_read_progress(spark, data_dir))


def query_backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a run's input rate exceeds its processing rate.

    Returns one row per episode of at least three batches with consecutive ids, with its time range,
    row count and peak input rate.
    """
    return batches.find_backlog_episodes(_read_progress(spark, data_dir))


def progress_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check telemetry completeness by finding batch ids that are missing or duplicated across runs.

    Batch ids keep incrementing across a query's runs. Returns one row per gap between two reported
    ids, and one per replayed id.
    """
    return batches.find_batch_id_gaps(_read_progress(spark, data_dir))


def source_offset_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source offset discontinuities, which indicate skipped or reprocessed input.

    Returns one row per batch and source whose start offset differs from the previous end offset,
    with both offsets and whether the query restarted between them.
    """
    return batches.find_offset_discontinuities(_read_progress(spark, data_dir))


def cluster_feature_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput per query name across cluster features, to guide cluster configuration.

    Returns one row per query name and feature of the session's cluster, excluding idle batches.
    `relative_speed` is above 1 where throughput exceeds that query name's overall throughput.
    """
    sessions_df = read_table(spark, data_dir, "app_sessions")
    return batches.compute_throughput_by_feature(
        _read_progress(spark, data_dir), sessions_df
    )


def query_status_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = EXPORT_CUTOFFS
) -> DataFrame:
    """Upsert each query's latest state and totals from incremental deliveries.

    Returns one row per query. A late record updates the totals without overwriting newer state.
    The second delivery is applied twice to show that retries are idempotent.
    """
    status_loader = query_status(new_folder(spark, "query-status"))
    progress_df = _read_progress(spark, data_dir).select(
        "run_id",
        "batch_id",
        "query_id",
        "query_name",
        "ts",
        "num_input_rows",
        "exported_at",
    )
    deliveries = split_into_deliveries(progress_df, "exported_at", cutoffs)
    for delivery in deliveries + deliveries[1:2]:
        status_loader.apply(delivery)
    return status_loader.table.read()


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's fixed overhead and cost per row.

    Fits a least-squares regression of batch duration on batch size and reports its R-squared.
    Requires at least ten batches and two distinct batch sizes per query.
    """
    return fit_durations(_read_progress(spark, data_dir))


def observed_metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches whose observed mean is an outlier for their query, which may indicate bad data.

    Returns one row per batch with a mean, scored by its distance from the median in robust standard
    deviations. Scores beyond 3.5 are outliers. Queries with too few observations aren't scored.
    """
    return flag_outliers(_read_progress(spark, data_dir))


def query_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster queries into four workload classes by batch size and duration.

    The classes help with cluster sizing. Returns one row per non-idle query, with its log-scaled
    features, its class (numbered by ascending batch size) and the class centroid.
    """
    return cluster_workloads(_read_progress(spark, data_dir))


def _read_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_progress")
