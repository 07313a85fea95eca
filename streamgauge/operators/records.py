"""Telemetry built from streaming query events: log records, audit rows and payloads.

These operators handle both archived events and events a monitor captures from a live query.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    from_json,
    lit,
    max_by,
    printf,
    struct,
    to_json,
    try_element_at,
)

from streamgauge.functions.conventions import as_dimensions, result_table_name
from streamgauge.operators import batches
from streamgauge.operators.dedup import drop_copies
from streamgauge.operators.joins import lookup, union_by_name
from streamgauge.sources.landing import TIMESTAMP_OPTIONS
from streamgauge.sources.tables import SCHEMAS

# The stream whose custom table receives audit rows.
AUDIT_STREAM = "Custom-ApacheSparkLogs_CL"


@dataclass(frozen=True)
class AuditLabels:
    """Constant labels added to every audit row."""

    application: str = "streaming_query"
    cluster_feature: str = "photon_predictive_io"


@dataclass(frozen=True)
class MessageTemplates:
    """Format strings for query events. Positional arguments: 1 name, 2 id, 3 row count, 4 mean."""

    started: str
    progress: str
    terminated: str


# Templates for ingestion queries and observed streams. Dashboards search for these messages.
ROW_COUNT_TEMPLATES = MessageTemplates(
    started="%1$s [%2$s] started",
    progress="%3$s rows were processed",
    terminated="%1$s [%2$s] terminated",
)
MEAN_VALUE_TEMPLATES = MessageTemplates(
    started="'%1$s' [%2$s] got started!",
    progress="Recorded metric avg_value: %4$s",
    terminated="%2$s got terminated!",
)


def build_event_records(
    run_starts: DataFrame,
    progress: DataFrame,
    run_ends: DataFrame,
    templates: MessageTemplates = ROW_COUNT_TEMPLATES,
    all_starts: DataFrame | None = None,
) -> DataFrame:
    """Build one log record for each start, batch with observed metrics, and termination.

    Termination events have no query name, so it is joined from the run's start event. Pass
    `all_starts` if that event may have been logged earlier and be missing from `run_starts`.
    """
    starts = run_starts.select("run_id", "query_id", "query_name", "ts").distinct()
    ends = run_ends.selectExpr("run_id", "query_id", "seen_at as ts").distinct()
    metric = batches.metric()
    observed_batches = batches.deduplicate(
        progress.filter(metric.isNotNull()),
        "query_id",
        "query_name",
        "ts",
        metric["cnt"].alias("row_count"),
        metric["avg_value"].alias("avg_value"),
    )
    query_names = (run_starts if all_starts is None else all_starts).select(
        "run_id", "query_name"
    )
    named_ends = ends.join(query_names.distinct(), "run_id", "left")
    events_by_type = {
        "started": starts,
        "progress": observed_batches,
        "terminated": named_ends,
    }
    events = union_by_name(
        *(
            df.withColumns(
                {
                    "event": lit(event_type),
                    "format": lit(getattr(templates, event_type)),
                }
            )
            for event_type, df in events_by_type.items()
        )
    )
    message_columns = ("query_name", "query_id", "row_count", "avg_value")
    message = printf(
        "format", *(coalesce(name, lit("None")) for name in message_columns)
    )
    return _build_info_records(
        events, message, "event", "run_id", "batch_id", *message_columns
    )


def build_summary_records(summaries: DataFrame) -> DataFrame:
    """Build one log record per run summary, with all of its columns as dimensions."""
    message = format_string(
        "Total rows processed: %s, number of batches: %s, overall average value: %s",
        "total_rows",
        "num_batches",
        "overall_avg_value",
    )
    events = summaries.withColumns(
        {"event": lit("run_summary"), "ts": current_timestamp()}
    )
    return _build_info_records(events, message, "event", *summaries.columns)


def build_payload_records(
    progress: DataFrame, payload: Column | None = None
) -> DataFrame:
    """Build one log record per batch with observed metrics, with the progress JSON as message."""
    observed_batches = drop_copies(
        progress.filter(batches.metric().isNotNull()), ["run_id", "batch_id"]
    )
    if payload is None:
        payload = to_json(struct(*progress.columns), TIMESTAMP_OPTIONS)
    events = observed_batches.withColumn("event", lit("progress_payload"))
    return _build_info_records(events, payload, "event", "run_id", "batch_id")


def parse_progress_payload(payload: Column | str) -> Column:
    """Parse a JSON payload into a progress record struct."""
    return from_json(payload, SCHEMAS["query_progress"], TIMESTAMP_OPTIONS)


def get_last_batches(progress: DataFrame, per: str = "run_id") -> DataFrame:
    """Return the last batch per run or query, with `input_rows` summed over all its batches."""
    batch_details = batches.deduplicate(
        progress,
        "query_id",
        "query_name",
        "session_id",
        "ts",
        "num_input_rows",
        "processed_rows_per_second",
        col("sink.description").alias("sink_description"),
        try_element_at("sources.description", lit(1)).alias("source_description"),
    )
    return (
        batch_details.groupBy(per)
        .agg(
            max_by(struct(*batch_details.columns), "batch_id").alias("last"),
            F.sum("num_input_rows").alias("input_rows"),
        )
        .select("last.*", "input_rows")
    )


def audit_columns(table_name: Column, labels: AuditLabels) -> list[Column]:
    """Return the custom metrics table's columns, computed from the output of `get_last_batches`.

    Despite its name, `TotalInputRowsCount` covers the last batch only; existing dashboards rely
    on that. `RunInputRowsCount` is the true total.
    """
    return [
        col("num_input_rows").alias("TotalInputRowsCount"),
        col("input_rows").alias("RunInputRowsCount"),
        col("processed_rows_per_second").alias("ProcessedInputRowsPerSecond"),
        col("sink_description").alias("InputSink"),
        col("source_description").alias("InputSources"),
        col("ts").alias("TimeGenerated"),
        lit(labels.application).alias("Application"),
        lit(labels.cluster_feature).alias("RequiredClusterfeature"),
        col("query_id").alias("JobId"),
        col("query_name").alias("JobName"),
        table_name.alias("CurrentTableName"),
    ]


def build_run_audit_rows(
    progress: DataFrame, sessions: DataFrame, labels: AuditLabels
) -> DataFrame:
    """Build one audit row per run, using the result table name of the session's user."""
    users = sessions.select("session_id", "user_name")
    return lookup(
        get_last_batches(progress), users, ["session_id"], spread_by=["run_id"]
    ).select("run_id", *audit_columns(result_table_name("user_name"), labels))


def build_query_audit_rows(
    progress: DataFrame, table_name: str, labels: AuditLabels
) -> DataFrame:
    """Build one audit row per query across all of its runs, for jobs that may have restarted."""
    return get_last_batches(progress, per="query_id").select(
        *audit_columns(lit(table_name), labels)
    )


def _build_info_records(df: DataFrame, message: Column, *dimensions: str) -> DataFrame:
    return df.select(
        "ts",
        lit("info").alias("level"),
        message.alias("message"),
        as_dimensions(**{name: col(name) for name in dimensions}).alias("dimensions"),
    )
