"""Application log records: routing, dimensions, and reports on errors and volume."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    lit,
    lower,
    map_contains_key,
    map_from_arrays,
    max_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    trim,
    try_element_at,
    when,
)

from streamgauge.functions import clock, json_values
from streamgauge.functions.conventions import dimension, has_level, is_error
from streamgauge.functions.conversions import parse_iso_or_slash_timestamp
from streamgauge.operators.json_lines import computed_once, explode_fields
from streamgauge.operators.ordered import filter_events_near_probes, with_recent_events

TRACES = "traces"
EXCEPTIONS = "exceptions"
DESTINATIONS = (TRACES, EXCEPTIONS)

# (regex, replacement) pairs that mask the variable parts of a message, applied in order.
MESSAGE_MASKS = (
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}", "<id>"),
    (r"\p{XDigit}{12,}", "<id>"),
    (r"\d+(?:\.\d+)?", "<n>"),
    (r"[ \t]+", " "),
)

_STACK_FRAME = r'(?dm)^ *File "(.*)", line \d+, in (.*)$'
_EXCEPTION_GROUP_KEYS = ("exception_type", "frame_file", "frame_function")


def route_records(records: DataFrame) -> DataFrame:
    """Drop debug records and add `destination` and `log_date`. Supports streaming DataFrames.

    Exception details are set to null for traces, because loggers also attach them to successes.
    """
    exception_columns = ("exception_type", "exception_message", "stack")
    error = is_error()
    return records.filter(~has_level("debug")).withColumns(
        {
            "level": lower(trim("level")),
            **{name: when(error, col(name)) for name in exception_columns},
            "destination": when(error, EXCEPTIONS).otherwise(TRACES),
            "log_date": clock.utc_date("ts"),
        }
    )


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `record_id` and the given columns, and drop duplicate rows."""
    return records.select("record_id", *columns).distinct()


def format_timestamps(records: DataFrame) -> DataFrame:
    """Format each record's timestamp in day-first and slash formats, and parse the latter back."""
    formatted = deduplicate_records(records, "ts").select(
        "record_id",
        clock.format_utc(col("ts"), clock.DAY_FIRST_FORMAT).alias("day_first_text"),
        clock.format_utc(col("ts"), clock.SLASH_FORMAT).alias("slash_text"),
    )
    return formatted.withColumn("parsed_ts", parse_iso_or_slash_timestamp("slash_text"))


def explode_dimensions(records: DataFrame) -> DataFrame:
    """Return one row per dimension, whether sent as an attribute or inside a JSON message.

    An attribute takes precedence over a message field of the same name.
    """
    parsed = _with_custom_dimensions(records)
    dimensions_by_origin = map_from_arrays(
        lit(["attribute", "body"]),
        array("dimensions", json_values.unique_fields(col("body"))),
    )
    entries = parsed.select(
        "record_id",
        "dimensions",
        explode(dimensions_by_origin).alias("origin", "entries"),
    ).select("record_id", "dimensions", "origin", explode("entries"))

    value = col("value")
    in_body = col("origin") == "body"
    key = when(in_body, json_values.key_name("key")).otherwise(col("key"))
    is_overridden = in_body & map_contains_key("dimensions", key).eqNullSafe(True)
    body_text = when(json_values.kind(value) != "number", json_values.text(value))
    return deduplicate_records(
        entries.filter(~is_overridden),
        key.alias("dimension_key"),
        "origin",
        when(in_body, body_text).otherwise(value).alias("text_value"),
        when(in_body, json_values.bare_double(value)).alias("number_value"),
    )


def build_metric_series(records: DataFrame) -> DataFrame:
    """Aggregate the numeric custom dimensions in JSON messages by query, metric and hour."""
    raw_query_id = json_values.get_field("body", "query_id")
    query_id = when(json_values.is_string(raw_query_id), json_values.text(raw_query_id))
    passthrough_columns = ("record_id", "ts", "query_id")
    parsed = _with_custom_dimensions(records).withColumn("query_id", query_id)
    metrics = explode_fields(parsed, *passthrough_columns, source="body").select(
        *passthrough_columns,
        col("name").alias("metric_name"),
        json_values.bare_double(col("value")).alias("number"),
    )
    return (
        metrics.filter("number is not null")
        .distinct()
        .groupBy("query_id", "metric_name", clock.utc_hour("ts").alias("hour_start"))
        .agg(
            count("*").alias("points"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            avg("number").alias("mean_value"),
            max_by("number", struct("ts", "record_id")).alias("last_value"),
        )
    )


def compute_daily_totals(stored_records: DataFrame, export_no: Column) -> DataFrame:
    """Compute totals per destination and day. Compaction must leave these unchanged."""
    return stored_records.groupBy("destination", "log_date").agg(
        F.size(collect_set(export_no)).cast("bigint").alias("exports"),
        count("*").alias("records"),
        count_distinct("record_id").alias("distinct_records"),
        F.sum(coalesce(octet_length("message"), lit(0))).alias("message_bytes"),
        F.sum(greatest(F.size("dimensions"), lit(0))).alias("dimension_entries"),
    )


def count_message_patterns(records: DataFrame) -> DataFrame:
    """Count messages by their first line with ids and numbers masked."""
    pattern = col("first_line")
    for regex, replacement in MESSAGE_MASKS:
        pattern = regexp_replace(pattern, regex, replacement)
    first_line = substring_index("message", "\n", 1).alias("first_line")
    return (
        deduplicate_records(
            records.filter("message is not null"), "session_id", "ts", first_line
        )
        .groupBy(trim(pattern).alias("pattern"))
        .agg(*_occurrence_aggregates(), F.min("record_id").alias("example_record_id"))
    )


def group_exceptions(records: DataFrame) -> DataFrame:
    """Group error records by exception type and innermost stack frame."""
    latest_message = max_by("exception_message", struct("ts", "record_id"))
    errors = _get_errors_with_frame(records, "session_id", "exception_message")
    return errors.groupBy(*_EXCEPTION_GROUP_KEYS).agg(
        *_occurrence_aggregates(), latest_message.alias("latest_message")
    )


def compute_exception_trends(
    records: DataFrame,
    changed_at: datetime,
    window_size: timedelta,
    min_score: float = 3,
) -> DataFrame:
    """Compare each exception group's record counts in equal windows before and after a change.

    `score` is the z-score of the change in the group's share of all records, so higher traffic
    alone does not signal a trend. A `trend` of 'rising', 'falling', 'new' or 'gone' requires an
    absolute score of at least `min_score`; below that it is 'steady'. It is 'unknown' if either
    window is empty or all records belong to the group.
    """
    ts, score = col("ts"), col("score")
    in_range = records.filter(
        (ts >= changed_at - window_size) & (ts < changed_at + window_size)
    )
    is_before = ts < changed_at
    counts = count_if(is_before).alias("before"), count_if(~is_before).alias("after")
    pooled = "((before + after) / (total.before + total.after))"
    z_score = f"""try_divide(
        after * double(total.before) - before * double(total.after),
        sqrt({pooled} * (1 - {pooled}) * total.before * total.after * (total.before + total.after))
    )"""
    trend = (
        when(score >= min_score, F.expr("if(before = 0, 'new', 'rising')"))
        .when(score <= -min_score, F.expr("if(after = 0, 'gone', 'falling')"))
        .when(score.isNull(), "unknown")
        .otherwise("steady")
    )
    return (
        _get_errors_with_frame(in_range)
        .groupBy(*_EXCEPTION_GROUP_KEYS)
        .agg(*counts)
        .withColumn(
            "total", deduplicate_records(in_range, "ts").agg(struct(*counts)).scalar()
        )
        .withColumn("score", F.expr(z_score))
        .select(
            *_EXCEPTION_GROUP_KEYS, "before", "after", "score", trend.alias("trend")
        )
        .withColumnsRenamed({"before": "records_before", "after": "records_after"})
    )


def count_step_outcomes(records: DataFrame) -> DataFrame:
    """Count daily successes and failures per notebook step, based on the records' dimensions."""
    step_rules = (
        ("batch_read", dimension("taxidata_ingestion_status") == "success", lit(False)),
        ("batch_read", dimension("read_data_files_error") == "true", lit(True)),
        ("display", dimension("dataframe_display_error") == "true", lit(True)),
        ("stream", dimension("notebook_cell_execution").isNotNull(), is_error()),
    )
    outcomes = [
        when(condition, struct(lit(step).alias("step"), failed.alias("failed")))
        for step, condition, failed in step_rules
    ]
    step_records = records.select(
        "record_id",
        "ts",
        dimension("notebook_name").alias("notebook_name"),
        inline(array(*outcomes)),
    )
    return (
        step_records.filter("step is not null")
        .distinct()
        .groupBy("notebook_name", clock.utc_date("ts").alias("log_date"), "step")
        .agg(
            count_if(~col("failed")).alias("successes"),
            count_if("failed").alias("failures"),
            (count_if("failed") / count("*")).alias("failure_rate"),
            F.max(when(col("failed"), col("ts"))).alias("last_failure_at"),
        )
    )


def roll_up_volume(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """Roll up exported volume by user and notebook, with subtotals and duplicate overhead."""
    text_columns = ("message", "exception_message", "stack")
    size = sum(
        coalesce(octet_length(name).cast("bigint"), lit(0)) for name in text_columns
    )
    duplicate_count = col("count") - 1
    aggregates = {
        "records": count("*"),
        "text_bytes": F.sum("size"),
        "repeated_rows": F.sum(duplicate_count),
        "repeated_bytes": F.sum(duplicate_count * col("size")),
    }
    per_session = (
        records.groupBy("record_id", "session_id", size.alias("size"))
        .count()
        .groupBy("session_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    scope = (
        when(grouping("user_name") == 1, "total")
        .when(grouping("notebook_name") == 1, "user")
        .otherwise("notebook")
    )
    return (
        per_session.join(sessions, "session_id", "left")
        .rollup("user_name", "notebook_name")
        .agg(scope.alias("scope"), *(F.sum(name).alias(name) for name in aggregates))
        .select("scope", "user_name", "notebook_name", *aggregates)
    )


def with_log_context(
    probes: DataFrame, records: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Add a summary of the logs for each probe's `session_id` in the window ending at its `ts`.

    The new columns are `records`, `warnings`, `errors` and the struct `last_warning`.
    """
    is_warning = has_level("warning")
    warning = when(is_warning, struct("ts", "record_id", "message"))
    log_events = deduplicate_records(
        filter_events_near_probes(
            records, probes, "session_id", lookback_seconds, spread_by=["record_id"]
        ),
        "session_id",
        "ts",
        is_warning.cast("int").alias("warnings"),
        is_error().cast("int").alias("errors"),
        warning.alias("last_warning"),
    )
    return with_recent_events(
        probes,
        log_events.withColumn("records", lit(1)),
        "session_id",
        lookback_seconds,
        sums=["records", "warnings", "errors"],
        latest=["last_warning"],
    )


def get_failed_run_context(
    run_ends: DataFrame, records: DataFrame, lookback_seconds: int = 5 * clock.MINUTE
) -> DataFrame:
    """For each run that ended with an exception, summarize the session logs leading up to it."""
    failures = run_ends.filter("exception_text is not null")
    probes = failures.selectExpr("run_id", "session_id", "seen_at as ts").distinct()
    return with_log_context(probes, records, lookback_seconds).selectExpr(
        "run_id",
        "session_id",
        "ts as seen_at",
        "records",
        "warnings",
        "errors",
        "last_warning.record_id as last_warning_id",
        "last_warning.message as last_warning_message",
    )


def count_hourly_records(routed_records: DataFrame) -> DataFrame:
    """Count records per destination and hour. More rows than distinct ids indicates duplicates."""
    return routed_records.groupBy(
        "destination", clock.utc_hour("ts").alias("hour_start")
    ).agg(
        count("*").alias("records"),
        count_distinct("record_id").alias("distinct_records"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )


def build_purge_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count stored records per destination and day, before and after a purge."""
    columns = ("destination", "log_date", "ts")
    combined = before.select(*columns, lit(False).alias("kept")).unionByName(
        after.select(*columns, lit(True).alias("kept"))
    )
    records_before = count_if(~col("kept"))
    records_after = count_if("kept")
    return combined.groupBy("destination", "log_date").agg(
        records_before.alias("records_before"),
        (records_before - records_after).alias("records_removed"),
        records_after.alias("records_after"),
        F.min(when(col("kept"), col("ts"))).alias("oldest_kept_at"),
    )


def _get_errors_with_frame(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated error records with the file and function of the innermost stack frame."""
    frames = regexp_extract_all("stack", lit(_STACK_FRAME), 0)
    innermost = try_element_at(frames, lit(-1)).alias("frame")
    return deduplicate_records(
        records.filter(is_error()), "ts", "exception_type", innermost, *extra_columns
    ).withColumns(
        {
            "frame_file": regexp_extract("frame", _STACK_FRAME, 1),
            "frame_function": regexp_extract("frame", _STACK_FRAME, 2),
        }
    )


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("records"),
        count_distinct("session_id").alias("sessions"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    ]


def _with_custom_dimensions(records: DataFrame) -> DataFrame:
    """Extract a JSON message's `custom_dimensions` object, if any, into a `body` column."""
    json_candidate = when(col("message").contains("{"), col("message"))
    message = json_values.parse_object(json_candidate, ["custom_dimensions"])
    with_body = computed_once(
        records, "body", json_values.get_field(message, "custom_dimensions")
    )
    return computed_once(with_body, "body", json_values.nested(col("body")))
