"""Process custom metric uploads against the collection rules that define each stream's schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from streamgauge.functions import json_values
from streamgauge.functions.conversions import parse_iso_or_slash_timestamp
from streamgauge.operators.joins import lookup
from streamgauge.operators.json_lines import computed_once, explode_fields
from streamgauge.operators.json_profile import common_type, infer_value_type
from streamgauge.operators.records import AUDIT_STREAM

# Rule columns of any other type are treated as strings.
CHECKED_TYPES = ("timestamp", "bigint", "double")


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads, recording the number of attempts in `tries`."""
    return uploads.groupBy(*uploads.columns).agg(count("*").alias("tries"))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each body into `elements`, which is null unless it is a JSON array of only objects."""
    return computed_once(uploads, "elements", json_values.parse_objects("body"))


def explode_elements(uploads: DataFrame) -> DataFrame:
    """Explode well-formed uploads to one row per element, with `record` and a 1-based `row_no`."""
    id_columns = ("upload_id", "stream_name", "sent_at")
    exploded = parse_uploads(uploads).select(*id_columns, posexplode("elements"))
    return exploded.selectExpr(*id_columns, "pos + 1 as row_no", "col as record")


def cast_to_rule_type(value: Column, column_type: str) -> Column:
    """Cast a raw value to its rule column's type, returning null if the cast fails."""
    if column_type == "timestamp":
        return parse_iso_or_slash_timestamp(json_values.text(value))
    return json_values.convert(
        value, column_type if column_type in CHECKED_TYPES else "string"
    )


def build_receipts(uploads: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct upload with its `status` and `rows_accepted` count."""
    streams = rules.groupBy("stream_name").agg(F.min("declared_at").alias("opened_at"))
    status = (
        when(
            isnull("opened_at") | (col("opened_at") > col("sent_at")), "unknown_stream"
        )
        .when(isnull("elements"), "malformed")
        .when(size("elements") == 0, "empty")
        .otherwise("accepted")
    )
    return (
        parse_uploads(
            lookup(
                deduplicate_uploads(uploads), streams, ["stream_name"], ["upload_id"]
            )
        )
        .withColumn("status", status)
        .withColumn("rows_accepted", expr("if(status = 'accepted', size(elements), 0)"))
        .drop("opened_at", "elements")
    )


def conform_values(elements: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per element and rule column in effect at send time, with the typed value."""
    raw_values = (
        lookup(
            elements,
            rules,
            ["stream_name"],
            spread_by=["upload_id", "row_no"],
            how="inner",
        )
        .filter("declared_at <= sent_at")
        .withColumn("value", json_values.get_field("record", col("column_name")))
    )
    typed_cols = _value_by_type()
    outcome = (
        when(isnull("value"), "missing").when(_is_invalid(), "invalid").otherwise("ok")
    )
    return raw_values.withColumns(typed_cols).select(
        "upload_id",
        "row_no",
        "column_name",
        "stream_name",
        outcome.alias("outcome"),
        *typed_cols,
    )


def build_drift_report(uploads: DataFrame, rules: DataFrame) -> DataFrame:
    """Report schema drift between uploads and rules for each declared or uploaded field."""
    join_keys = ["stream_name", "name"]
    declared = rules.selectExpr("stream_name", "column_name as name", "column_type")
    field_stats = (
        lookup(
            _explode_uploaded_fields(uploads),
            declared,
            join_keys,
            spread_by=["upload_id"],
            costly=True,
        )
        .withColumns(_value_by_type())
        .groupBy(*join_keys)
        .agg(
            count("*").alias("rows_sent"),
            count_if(_is_invalid()).alias("invalid_values"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    status = (
        when(isnull("rows_sent"), "never_sent")
        .when(isnull("column_type"), "undeclared")
        .otherwise("matched")
    )
    return (
        field_stats.join(declared, join_keys, "full")
        .select(
            "stream_name",
            col("name").alias("field_name"),
            status.alias("status"),
            *field_stats.drop(*join_keys).columns,
        )
        .fillna(0)
    )


def evolve_rules(uploads: DataFrame, rules: DataFrame) -> DataFrame:
    """Extend the rules with a column, flagged `added`, for each new field in a declared stream.

    Declared columns never change. A field that differs from a declared column only by case is
    treated as a producer error and is not added.
    """
    value = col("value")
    inferred_type = (
        when(json_values.kind(value) == "number", infer_value_type(value))
        .when(cast_to_rule_type(value, "timestamp").isNotNull(), "timestamp")
        .when(value.isNotNull(), "string")
    )
    uploaded_fields = (
        explode_fields(explode_elements(uploads), "stream_name", "sent_at")
        .groupBy("stream_name", "name", inferred_type.alias("type"))
        .agg(F.min("sent_at").alias("sent_at"))
        .groupBy("stream_name", "name")
        .agg(
            common_type(collect_set("type")).alias("type"),
            F.min("sent_at").alias("sent_at"),
        )
    )
    declared = rules.select("stream_name", lower("column_name").alias("folded"))
    max_ordinals = rules.groupBy("stream_name").agg(
        F.max("ordinal").alias("last_ordinal")
    )
    # Only one row per new column remains, so each window partition is bounded by the schema size.
    position = row_number().over(
        Window.partitionBy("stream_name").orderBy("sent_at", "name")
    )
    new_rules = (
        uploaded_fields.withColumn("folded", lower("name"))
        .join(declared, ["stream_name", "folded"], "anti")
        .join(max_ordinals, "stream_name")
        .select(
            "stream_name",
            col("name").alias("column_name"),
            col("type").alias("column_type"),
            (col("last_ordinal") + position).alias("ordinal"),
            current_timestamp().alias("declared_at"),
            lit(True).alias("added"),
        )
    )
    return rules.withColumn("added", lit(False)).unionByName(new_rules)


def reconcile_audits(uploads: DataFrame, progress: DataFrame) -> DataFrame:
    """Join each uploaded audit row to its progress record and compare their row counts."""

    def get_audit_field(name: str, column_type: str) -> Column:
        return cast_to_rule_type(json_values.get_field("record", name), column_type)

    audit_uploads = deduplicate_uploads(
        uploads.filter(col("stream_name") == AUDIT_STREAM)
    )
    audit_rows = explode_elements(audit_uploads).select(
        "upload_id",
        "row_no",
        get_audit_field("JobId", "string").alias("query_id"),
        get_audit_field("TimeGenerated", "timestamp").alias("reported_at"),
        get_audit_field("TotalInputRowsCount", "bigint").alias("reported_rows"),
    )
    recorded_batches = progress.groupBy("query_id", col("ts").alias("reported_at")).agg(
        F.max(struct("batch_id", "run_id", "num_input_rows")).alias("batch")
    )
    recorded_rows = col("batch.num_input_rows")
    status = (
        when(isnull("reported_at") | isnull("reported_rows"), "unreadable")
        .when(isnull("batch"), "no_batch")
        .when(col("reported_rows") == recorded_rows, "agrees")
        .otherwise("differs")
    )
    return lookup(
        audit_rows.filter("query_id is not null"),
        recorded_batches,
        ["query_id", "reported_at"],
        spread_by=["upload_id", "row_no"],
        costly=True,
    ).select(
        *audit_rows.columns,
        "batch.run_id",
        "batch.batch_id",
        recorded_rows.alias("recorded_rows"),
        status.alias("status"),
    )


def _explode_uploaded_fields(uploads: DataFrame) -> DataFrame:
    elements = explode_elements(deduplicate_uploads(uploads))
    return explode_fields(elements, "upload_id", "stream_name", "sent_at")


def _value_by_type() -> dict[str, Column]:
    """Cast `value` into one column per type, populating only the one matching `column_type`."""
    declared_type = col("column_type")
    effective_type = when(declared_type.isin(*CHECKED_TYPES), declared_type).otherwise(
        "string"
    )
    return {
        f"{name}_value": when(
            effective_type == name, cast_to_rule_type(col("value"), name)
        )
        for name in (*CHECKED_TYPES, "string")
    }


def _is_invalid() -> Column:
    is_invalid = isnotnull("value")
    for name in (*CHECKED_TYPES, "string"):
        is_invalid &= isnull(f"{name}_value")
    return is_invalid
