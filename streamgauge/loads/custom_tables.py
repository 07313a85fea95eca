"""Append uploaded metric rows to each stream's custom table."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    format_string,
    lit,
    size,
    unix_micros,
    when,
)

from streamgauge.functions import json_values
from streamgauge.functions.conventions import as_dimensions, unique_column_name
from streamgauge.operators import uploads as metric_uploads
from streamgauge.sinks.parquet import append_table
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.storage.files import Location
from streamgauge.storage.workspace import materialize

# Rules are configuration for table schemas, so they are collected to the driver up to this limit.
MAX_RULE_COLUMNS = 100_000

# These follow a custom table's declared columns and identify the source of each row.
LINEAGE_COLUMNS = ("upload_id", "row_no", "sent_at")
DROPPED_FIELDS = "dropped_fields"


@dataclass(frozen=True)
class RuleColumn:
    """A declared column, effective from `in_force_from` (epoch microseconds), or always if None."""

    name: str
    type: str
    in_force_from: int | None = None


# The initial schema of the audit stream's table.
FIRST_AUDIT_RULE = (
    RuleColumn("TimeGenerated", "timestamp"),
    RuleColumn("Application", "string"),
    RuleColumn("LastRecordsCount", "bigint"),
    RuleColumn("LastinputRowsPerSecond", "bigint"),
    RuleColumn("RequiredClusterfeature", "string"),
)


def read_rules(rules: DataFrame) -> dict[str, list[RuleColumn]]:
    """Collect each stream's columns in their declared order."""
    rows = (
        rules.orderBy("stream_name", "ordinal", "column_name")
        .select("stream_name", "column_name", "column_type", unix_micros("declared_at"))
        .take(MAX_RULE_COLUMNS + 1)
    )
    if len(rows) > MAX_RULE_COLUMNS:
        raise ValueError(f"the rules declare more than {MAX_RULE_COLUMNS} columns")
    rules_by_stream = defaultdict(list)
    for stream_name, *column_spec in rows:
        rules_by_stream[stream_name].append(RuleColumn(*column_spec))
    return dict(rules_by_stream)


def conform_to_rule(elements: DataFrame, rule: Sequence[RuleColumn]) -> DataFrame:
    """Cast upload elements to the rule's schema.

    Missing and invalid values become null. Undeclared fields are counted in `dropped_fields`.
    """
    columns: dict[str, Column] = {}
    for column in rule:
        value = metric_uploads.cast_to_rule_type(
            json_values.get_field("record", column.name), column.type
        )
        if column.in_force_from is not None:
            value = when(unix_micros("sent_at") >= column.in_force_from, value)
        columns[
            unique_column_name(
                column.name, [*columns, *LINEAGE_COLUMNS, DROPPED_FIELDS]
            )
        ] = value
    undeclared_fields = json_values.field_names(
        "record", without=[column.name for column in rule]
    )
    return elements.select(
        *(value.alias(name) for name, value in columns.items()),
        *LINEAGE_COLUMNS,
        size(undeclared_fields).alias(DROPPED_FIELDS),
    )


def build_upload_receipts(
    uploads: DataFrame, rules: DataFrame, quarantine: Location
) -> DataFrame:
    """Return one receipt per upload, and quarantine rejected uploads with their body and reason."""
    is_rejected = col("status").isin("unknown_stream", "malformed")
    rejected_body = when(is_rejected, col("body"))
    receipts = materialize(
        metric_uploads.build_receipts(uploads, rules).withColumn("body", rejected_body)
    )
    rejected_uploads = receipts.filter(is_rejected).withColumnRenamed(
        "status", "reason"
    )
    append_table(rejected_uploads.drop("rows_accepted"), quarantine)
    return receipts.select(
        "upload_id", "stream_name", "status", "rows_accepted", "tries"
    )


def load_stream(
    uploads: DataFrame,
    stream_name: str,
    rule: Sequence[RuleColumn],
    store: TelemetryStore,
) -> None:
    """Append one stream's uploads to its table. Malformed uploads are logged and skipped."""
    stream_uploads = uploads.filter(col("stream_name") == stream_name)
    elements = metric_uploads.explode_elements(
        metric_uploads.deduplicate_uploads(stream_uploads)
    )
    store.upload(stream_name, conform_to_rule(elements, rule), "sent_at")
    malformed_df = (
        metric_uploads.parse_uploads(stream_uploads)
        .filter("elements is null")
        .drop("elements", "body")
    )
    dimensions = {name: col(name) for name in ("upload_id", "stream_name", "tries")}
    store.export(
        metric_uploads.deduplicate_uploads(malformed_df).select(
            "session_id",
            current_timestamp().alias("ts"),
            lit("error").alias("level"),
            format_string("Upload %d failed", "upload_id").alias("message"),
            as_dimensions(**dimensions).alias("dimensions"),
            lit("MalformedUpload").alias("exception_type"),
            lit("the body is not a JSON array of objects").alias("exception_message"),
        )
    )


def load_all_streams(
    uploads: DataFrame, rules: DataFrame, store: TelemetryStore
) -> DataFrame:
    """Append uploads to the table of each stream that has a rule, and return their elements."""
    rules_by_stream = read_rules(rules)
    elements = partition_elements_by_stream(uploads, list(rules_by_stream))
    for stream_no, (stream_name, rule) in enumerate(rules_by_stream.items()):
        stream_elements = elements.filter(col("stream_no") == stream_no)
        store.upload(stream_name, conform_to_rule(stream_elements, rule), "sent_at")
    return elements.drop("stream_no")


def partition_elements_by_stream(
    uploads: DataFrame, stream_names: Sequence[str]
) -> DataFrame:
    """Deduplicate and explode the given streams' uploads, adding a zero-based `stream_no`.

    Elements are parsed in one pass and partitioned by stream, so each stream scans only its own.
    """
    position = array_position(
        lit(list(stream_names)).cast("array<string>"), col("stream_name")
    )
    matched_uploads = metric_uploads.deduplicate_uploads(uploads.filter(position > 0))
    elements = metric_uploads.explode_elements(matched_uploads).withColumn(
        "stream_no", position - 1
    )
    return materialize(elements, "stream_no")
