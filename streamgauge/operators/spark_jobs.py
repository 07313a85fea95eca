"""Extract Spark jobs from event logs and link them to their streaming runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, min_by, struct, when

from streamgauge.functions import json_values
from streamgauge.operators.event_logs import EVENT_CLASSES
from streamgauge.operators.joins import lookup
from streamgauge.operators.json_lines import parse_json_lines
from streamgauge.operators.ordered import with_preceding_aggregates
from streamgauge.storage.workspace import materialize

# Job lifecycle events and the timestamp field of each.
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
TIME_FIELDS = {JOB_START: "Submission Time", JOB_END: "Completion Time"}

_MAX_EPOCH_MILLIS = 253_402_300_799_999
_CHUNK_MILLIS = 600_000


def extract_spark_jobs(lines: DataFrame) -> DataFrame:
    """Return one row per job start, with its completion time, duration, run id and query name.

    Lines are deduplicated by session, event, job and time, keeping the first. Each end event is
    matched to the latest start at or before it with the same session and job id. If several ends
    match a start, the earliest is used.
    """
    events = materialize(_parse_events(lines))
    query_names = (
        events.filter(col("event").endswith(EVENT_CLASSES["started"]))
        .groupBy("run_id")
        .agg(min_by("name", "line_id").alias("query_name"))
    )
    job_events = (
        events.filter(isnotnull("job_id") & col("millis").between(0, _MAX_EPOCH_MILLIS))
        .groupBy(
            "session_id", "job_id", "millis", (col("event") == JOB_END).alias("is_end")
        )
        .agg(F.min(struct("line_id", "run_id", "description")).alias("first"))
        .withColumn("latest_first", expr("-2 * millis - int(is_end)"))
    )
    events_with_next = with_preceding_aggregates(
        job_events,
        ["session_id", "job_id"],
        order=["latest_first"],
        chunk=expr(f"-(millis div {_CHUNK_MILLIS})"),
        next=(F.min, struct("millis", "is_end")),
    )
    job_starts = events_with_next.filter("not is_end").selectExpr(
        "first.*",
        "session_id",
        "job_id",
        "millis",
        "if(next.is_end, next.millis, null) as until",
    )
    return lookup(
        job_starts, query_names, ["run_id"], spread_by=["line_id"]
    ).selectExpr(
        "line_id",
        "session_id",
        "job_id",
        "run_id",
        "query_name",
        "description",
        "timestamp_millis(millis) as submitted_at",
        "timestamp_millis(until) as completed_at",
        "until - millis as duration_ms",
    )


def _parse_events(lines: DataFrame) -> DataFrame:
    """Parse job start, job end and query start events. A regex prefilter skips most other lines."""
    is_candidate = col("body").rlike(r"SparkListenerJob|\$QueryStartedEvent|\\u")
    fields = ["Event", "Job ID", *TIME_FIELDS.values(), "Properties", "runId", "name"]
    event = col("event")

    def get_field(name: str, type_name: str = "string") -> Column:
        return json_values.get_typed_field("record", name, type_name)

    def get_property(name: str) -> Column:
        properties = json_values.nested(
            json_values.get_field("record", "Properties"), [name]
        )
        return json_values.get_typed_field(properties, name)

    run_id = when(event == JOB_START, get_property("runId")).otherwise(
        get_field("runId")
    )
    times = (
        when(event == kind, get_field(field, "bigint"))
        for kind, field in TIME_FIELDS.items()
    )
    return (
        parse_json_lines(lines.filter(is_candidate), fields)
        .withColumn("event", get_field("Event"))
        .select(
            "line_id",
            "session_id",
            "event",
            get_field("Job ID", "bigint").alias("job_id"),
            coalesce(*times).alias("millis"),
            run_id.alias("run_id"),
            get_property("description").alias("description"),
            get_field("name").alias("name"),
        )
    )
