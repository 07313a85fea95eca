"""Parse streaming query events from Spark event logs, without instrumenting the monitored job.

Listeners that write these logs report input rows and rates per batch, whereas Spark itself only
reports them per source. With `add_up_sources`, a missing total falls back to the sum over sources.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    min_by,
    struct,
    timestamp_micros,
    transform,
    transform_values,
    try_element_at,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from streamgauge.functions import clock, json_values
from streamgauge.operators.json_lines import (
    computed_once,
    explode_fields,
    parse_json_lines,
)
from streamgauge.sources.tables import SCHEMAS

# Class name suffixes of the three lifecycle events.
EVENT_CLASSES = {
    "started": "$QueryStartedEvent",
    "progress": "$QueryProgressEvent",
    "terminated": "$QueryTerminatedEvent",
}

# Maps each lifecycle table column to its event field and data type.
EVENT_FIELDS = {
    "run_id": ("runId", "string"),
    "query_id": ("id", "string"),
    "query_name": ("name", "string"),
    "ts": ("timestamp", "timestamp"),
    "batch_id": ("batchId", "bigint"),
    "num_input_rows": ("numInputRows", "bigint"),
    "exception_text": ("exception", "string"),
    "error_class": ("errorClassOnException", "string"),
}

# Equivalent mappings for progress-only fields and for the nested source and sink fields.
PROGRESS_FIELDS = {
    "batch_duration": ("batchDuration", "bigint"),
    "input_rows_per_second": ("inputRowsPerSecond", "double"),
    "processed_rows_per_second": ("processedRowsPerSecond", "double"),
}
SOURCE_FIELDS = {
    "description": ("description", "string"),
    "start_offset": ("startOffset", "string"),
    "end_offset": ("endOffset", "string"),
    "num_input_rows": ("numInputRows", "bigint"),
}
SINK_FIELDS = {
    "description": ("description", "string"),
    "num_output_rows": ("numOutputRows", "bigint"),
}

# Columns that hold totals across a batch's sources.
SOURCE_TOTALS = ("num_input_rows", "input_rows_per_second", "processed_rows_per_second")


def parse_lifecycle_events(lines: DataFrame, add_up_sources: bool = False) -> DataFrame:
    """Return one typed row per started, progress and terminated event."""
    typed_columns = _build_typed_columns(EVENT_FIELDS, add_up_sources)
    events = _deduplicate_events(lines, session_id=col("session_id"), **typed_columns)
    return events.select("line_id", "session_id", "kind", *EVENT_FIELDS)


def summarize_runs(lines: DataFrame, add_up_sources: bool = False) -> DataFrame:
    """Return each run's query name, status, batch count, input rows and wall-clock duration.

    Terminated events have no timestamp, so duration is measured to the end of the latest batch.
    """
    column_names = (
        "query_name",
        "ts",
        "num_input_rows",
        "batch_duration",
        "error_class",
    )
    events = _deduplicate_events(
        lines,
        **_build_typed_columns(column_names, add_up_sources),
        crashed=json_values.get_field("event", "exception").isNotNull(),
    )

    def when_kind(kind: str, value: Column) -> Column:
        return when(col("kind") == kind, value)

    started_at = F.max(when_kind("started", col("ts")))
    crashed = F.max(when_kind("terminated", col("crashed")))
    batch_end = clock.plus_millis("ts", "batch_duration")
    wall_time = clock.micros_between(
        started_at, F.max(when_kind("progress", batch_end))
    )
    return events.groupBy("run_id").agg(
        F.max(when_kind("started", col("query_name"))).alias("query_name"),
        started_at.alias("started_at"),
        when(crashed, "failed")
        .when(~crashed, "finished")
        .otherwise("open")
        .alias("status"),
        F.max(when_kind("terminated", col("error_class"))).alias("error_class"),
        count_if(col("kind") == "progress").alias("batches"),
        coalesce(F.sum(when_kind("progress", col("num_input_rows"))), lit(0)).alias(
            "input_rows"
        ),
        unix_millis(timestamp_micros(wall_time)).alias("duration_ms"),
    )


def progress_records(lines: DataFrame) -> DataFrame:
    """Return the complete progress events in the schema of the archived progress table.

    This lets every progress report cover jobs that export no telemetry of their own.
    """
    return (
        validate_progress_events(lines)
        .filter("lacking = ''")
        .drop("line_id", "lacking")
    )


def validate_progress_events(lines: DataFrame) -> DataFrame:
    """Return all progress events in the progress table schema, plus `line_id` and `lacking`.

    `lacking` is a comma-separated list of the required columns that are null, or empty if none are.
    """
    column_names = ("query_id", "query_name", "ts", "num_input_rows", *PROGRESS_FIELDS)
    nested_fields = ("durationMs", "sources", "sink", "observedMetrics")
    events = _deduplicate_events(
        lines,
        keep_unidentified=True,
        session_id=col("session_id"),
        **_build_typed_columns(column_names, add_up_sources=True),
        **{name: json_values.get_field("event", name) for name in nested_fields},
    )
    required = (
        "run_id",
        "batch_id",
        "query_id",
        "ts",
        "batch_duration",
        "num_input_rows",
    )
    sources = transform(json_values.elements(col("sources")), _parse_object)
    metrics = json_values.object_to_map(col("observedMetrics"), _parse_object)
    derived_columns = {
        "exported_at": clock.plus_millis("ts", "batch_duration"),
        "duration_ms": json_values.object_to_map(
            col("durationMs"), lambda value: json_values.convert(value, "bigint")
        ),
        "sources": transform(sources, lambda source: _as_struct(source, SOURCE_FIELDS)),
        "sink": _as_struct(_parse_object(col("sink")), SINK_FIELDS),
        "observed_metrics": transform_values(
            metrics, lambda _, metric: _metric_values_as_text(metric)
        ),
        "lacking": concat_ws(", ", *(when(isnull(name), name) for name in required)),
    }
    return (
        events.filter("kind = 'progress'")
        .withColumns(derived_columns)
        .select(
            *StructType.fromDDL(SCHEMAS["query_progress"]).names, "line_id", "lacking"
        )
    )


def extract_observed_metrics(lines: DataFrame) -> DataFrame:
    """Return one row per field of each observed metric in each batch.

    Depending on the log writer, a metric is either a plain object or packed as two JSON strings:
    `schema` holds the field names and `values` holds the values in the same order.
    """
    key_columns = ("run_id", "batch_id", "metric_name")
    batches = _deduplicate_events(
        lines, metrics=json_values.get_field("event", "observedMetrics")
    )
    observed = computed_once(
        batches.filter("kind = 'progress' and batch_id is not null"),
        "record",
        json_values.nested(col("metrics")),
    )
    exploded = explode_fields(observed, "run_id", "batch_id").withColumnRenamed(
        "name", "metric_name"
    )
    metrics = computed_once(exploded, "record", json_values.nested(col("value")))
    fields = _metric_fields(col("record"), _is_packed(col("record")))
    return metrics.select(*key_columns, inline(fields)).select(
        *key_columns,
        col("name").alias("field_name"),
        json_values.convert(col("value"), "double").alias("field_value"),
    )


def _parse_object(value: Column) -> Column:
    """Wrap `json_values.nested` so `F.transform` doesn't pass the index as a second argument."""
    return json_values.nested(value)


def _as_struct(parsed: Column, fields: Mapping[str, tuple[str, str]]) -> Column:
    columns = (
        json_values.get_typed_field(parsed, *field).alias(name)
        for name, field in fields.items()
    )
    return when(parsed.isNotNull(), struct(*columns))


def _metric_values_as_text(metric: Column) -> Column:
    # Spark's own event log also packs metrics, but as nested JSON rather than JSON strings.
    has_schema = json_values.is_object(json_values.get_field(metric, "schema"))
    values = map_from_entries(_metric_fields(metric, _is_packed(metric) | has_schema))
    return transform_values(values, lambda _, value: json_values.text(value))


def _is_packed(metric: Column) -> Column:
    schema = json_values.get_field(metric, "schema")
    values = json_values.get_field(metric, "values")
    return json_values.is_string(schema) & json_values.is_string(values)


def _metric_fields(metric: Column, is_packed: Column) -> Column:
    """Convert a plain or packed metric to an array of (name, value), or null if unpacking fails."""
    schema = json_values.get_field(metric, "schema")
    values = json_values.get_field(metric, "values")
    parsed_schema = json_values.parse_object(json_values.text(schema), ["fields"])
    names = transform(
        json_values.elements(json_values.get_field(parsed_schema, "fields")),
        lambda entry: json_values.get_field(
            json_values.nested(entry, ["name"]), "name"
        ),
    )
    packed_arrays = struct(
        transform(names, json_values.text).alias("names"),
        json_values.parse_elements(json_values.text(values)).alias("values"),
    )
    plain_arrays = struct(
        transform(map_keys(metric), json_values.key_name).alias("names"),
        map_values(metric).alias("values"),
    )

    def zip_fields(arrays: Column) -> Column:
        def get_first_entry(name: Column) -> Column:
            position = array_position(arrays["names"], name).cast("int")
            value = try_element_at(arrays["values"], position)
            return struct(name.alias("name"), value.alias("value"))

        distinct_names = array_distinct(array_compact(arrays["names"]))
        return when(
            arrays["values"].isNotNull(), transform(distinct_names, get_first_entry)
        )

    return transform(
        array(when(is_packed, packed_arrays).otherwise(plain_arrays)), zip_fields
    )[0]


def _build_typed_columns(
    columns: Iterable[str], add_up_sources: bool = False
) -> dict[str, Column]:
    fields = EVENT_FIELDS | PROGRESS_FIELDS
    values = {
        column: json_values.get_typed_field("event", *fields[column])
        for column in columns
    }
    if add_up_sources:
        for column in values.keys() & SOURCE_TOTALS:
            values[column] = coalesce(
                values[column], _sum_over_sources(*fields[column])
            )
    return values


def _sum_over_sources(name: str, type_name: str) -> Column:
    source_values = transform(
        json_values.elements(json_values.get_field("event", "sources")),
        lambda source: json_values.get_typed_field(
            json_values.nested(source, [name]), name, type_name
        ),
    )
    typed_null = lit(None).cast(type_name)
    return aggregate(
        source_values, typed_null, lambda acc, x: coalesce(acc + x, acc, x)
    )


def _deduplicate_events(
    lines: DataFrame, keep_unidentified: bool = False, **columns: Column
) -> DataFrame:
    """Keep the first line per `kind`, `run_id` and `batch_id`, with `columns` from its `event`.

    With `keep_unidentified`, all events with a null `run_id` or `batch_id` are retained.
    """
    # Filter before parsing, since most lines are job, stage and task events. Only a Unicode escape
    # could hide an event's class name from the substring match.
    is_candidate = col("body").contains("$Query") | col("body").contains("\\u")
    parsed = parse_json_lines(lines.filter(is_candidate), ["Event", "progress"])
    event_class = json_values.get_typed_field("record", "Event")
    kind = coalesce(
        *(
            when(event_class.endswith(suffix), kind)
            for kind, suffix in EVENT_CLASSES.items()
        )
    )
    event = when(
        col("kind") == "progress",
        json_values.nested(json_values.get_field("record", "progress")),
    ).otherwise(json_values.parse_object("body"))
    events = computed_once(
        parsed.withColumn("kind", kind).filter("kind is not null"), "event", event
    )
    key_columns = _build_typed_columns(["run_id", "batch_id"])
    value_columns = [
        value.alias(name) for name, value in columns.items() if name not in key_columns
    ]
    skip_dedup = expr("run_id is null or batch_id is null") & keep_unidentified
    return (
        events.withColumns(key_columns)
        .filter(isnotnull("run_id") | keep_unidentified)
        .select("kind", *key_columns, struct("line_id", *value_columns).alias("first"))
        .groupBy("kind", *key_columns, when(skip_dedup, col("first.line_id")))
        .agg(min_by("first", "first.line_id").alias("first"))
        .select("kind", *key_columns, "first.*")
    )
