"""Profiling for JSON lines: schema inference, schema history and field fill rates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    inline,
    lag,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from streamgauge.functions import clock, json_values
from streamgauge.operators.joins import lookup
from streamgauge.operators.json_lines import (
    explode_nested_fields,
    explode_fields,
    parse_object_lines,
)
from streamgauge.operators.ordered import with_preceding_aggregates
from streamgauge.storage.workspace import materialize


def infer_value_type(value: Column) -> Column:
    """Infer the column type of a JSON value. Quoted numbers and timestamps remain strings."""
    kind = json_values.kind(value)
    number_type = when(json_values.bare_bigint(value).isNotNull(), "bigint").otherwise(
        "double"
    )
    return (
        when(kind == "number", number_type)
        .when(kind == "object", "struct")
        .otherwise(kind)
    )


def common_type(types: Column) -> Column:
    """Return the common type: a mix of bigint and double widens to double, any other to string."""
    return (
        when(size(types) == 1, types[0])
        .when(sort_array(types) == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )


def infer_path_types(lines: DataFrame) -> DataFrame:
    """Return each field `path` with its set of `types`, `lines_present` and `lines_null`.

    Nulls and empty strings are compatible with any column, so they contribute no type. Values are
    pre-aggregated by shape so that each distinct nested structure is flattened only once.
    """
    value, line_count = col("value"), col("count")
    shape_counts = (
        parse_object_lines(lines)
        .select(explode(json_values.unique_fields(col("record"))))
        .groupBy("key", json_values.canonical_value(value).alias("value"))
        .count()
        .select(create_map("key", "value").alias("record"), "count")
    )
    return (
        explode_nested_fields(shape_counts, "count")
        .groupBy(json_values.key_path(col("key")).alias("path"))
        .agg(
            collect_set(
                when(json_values.is_filled(value), infer_value_type(value))
            ).alias("types"),
            F.sum(line_count).alias("lines_present"),
            F.sum(when(value.isNull(), line_count).otherwise(0)).alias("lines_null"),
        )
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the schema of all lines as one row per field, with occurrence and null counts.

    A field that mixes objects with other types is inferred as string, and its children are omitted.
    """
    paths = materialize(infer_path_types(lines))
    mixed_paths = paths.filter(array_contains("types", "struct") & (size("types") > 1))
    ancestors = paths.select("path", posexplode("path")).selectExpr(
        "path", "slice(path, 1, pos) as ancestor"
    )
    excluded_paths = lookup(
        ancestors,
        mixed_paths.selectExpr("path as ancestor"),
        ["ancestor"],
        ["path"],
        "semi",
    )
    return (
        paths.join(excluded_paths, "path", "anti")
        .groupBy(array_join("path", ".").alias("field_path"))
        .agg(
            common_type(array_distinct(flatten(collect_set("types")))).alias(
                "data_type"
            ),
            F.sum("lines_present").alias("lines_present"),
            F.sum("lines_null").alias("lines_null"),
        )
    )


def get_file_arrivals(lines: DataFrame) -> DataFrame:
    """Return each `file_path` with an `arrival` struct that sorts files by landing time."""
    return lines.groupBy("file_path").agg(
        struct(F.min("landed_at").alias("landed_at"), "file_path").alias("arrival")
    )


def build_schema_history(lines: DataFrame) -> DataFrame:
    """Return each field path with the file and schema version that introduced it.

    Schema version n consists of all rows with `schema_version` <= n.
    """
    fields = explode_nested_fields(parse_object_lines(lines), "file_path")
    file_fields = materialize(fields.drop("value").distinct())
    first_seen = materialize(
        lookup(file_fields, get_file_arrivals(lines), ["file_path"], spread_by=["key"])
        .groupBy(array_join(json_values.key_path(col("key")), ".").alias("field_path"))
        .agg(F.min("arrival").alias("arrival"))
    )
    versions = with_preceding_aggregates(
        first_seen.groupBy("arrival").agg(count("*").alias("added")),
        keys=[],
        order=["arrival"],
        chunk=clock.time_bucket_index("arrival.landed_at", clock.HOUR),
        earlier_versions=(F.sum, lit(1)),
        earlier_fields=(F.sum, col("added")),
    )
    return lookup(
        first_seen, versions, ["arrival"], spread_by=["field_path"]
    ).selectExpr(
        "field_path",
        "int(coalesce(earlier_versions, 0) + 1) as schema_version",
        "arrival.file_path",
        "arrival.landed_at",
        "int(coalesce(earlier_fields, 0) + added) as fields_in_version",
    )


def compute_daily_fill_rates(lines: DataFrame) -> DataFrame:
    """Compute the fraction of records populating each field ever seen, for each day with records."""
    fields = parse_object_lines(lines).select(
        clock.utc_date("landed_at").alias("landed_date"),
        posexplode_outer(json_values.unique_fields(col("record"))),
    )
    # Count each line at its first field (or null `pos` if it has none) to avoid a second scan.
    counts = materialize(
        fields.groupBy(
            "landed_date", json_values.key_name("key").alias("field_name")
        ).agg(
            count_if(json_values.is_filled(col("value"))).alias("filled"),
            count_if(coalesce("pos", lit(0)) == 0).alias("records"),
        )
    )
    # Both collected lists are bounded at one entry per day, regardless of row count.
    daily_totals = counts.groupBy("landed_date").agg(F.sum("records").alias("records"))
    calendar = daily_totals.agg(collect_list(struct("landed_date", "records"))).scalar()
    filled_by_day = map_from_entries(collect_list(struct("landed_date", "filled")))
    field_window = Window.partitionBy("field_name").orderBy("landed_date")
    return (
        counts.filter("field_name is not null")
        .groupBy("field_name")
        .agg(filled_by_day.alias("by_day"))
        .withColumn("calendar", calendar)
        .select("field_name", "by_day", inline("calendar"))
        .selectExpr(
            "landed_date",
            "field_name",
            "records",
            "coalesce(by_day[landed_date], 0) as filled",
        )
        .withColumn("fill_rate", col("filled") / col("records"))
        .withColumn("previous_fill_rate", lag("fill_rate").over(field_window))
    )


def find_schema_mismatches(
    lines: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Return the top-level values that don't fit `field_types`, as JSON text with the reason."""
    value = col("value")
    reason = when(~col("name").isin(*field_types), "unknown_field")
    for type_name in sorted(set(field_types.values()) - {"string"}):
        expects_type = col("name").isin(
            [name for name in field_types if field_types[name] == type_name]
        )
        has_conflict = expects_type & json_values.convert(value, type_name).isNull()
        reason = reason.when(has_conflict, "type_conflict")
    return (
        explode_fields(parse_object_lines(lines), "line_id")
        .filter(value.isNotNull())
        .select(
            "line_id",
            col("name").alias("field_name"),
            reason.alias("reason"),
            json_values.kind(value).alias("json_kind"),
            json_values.to_json_text(value).alias("raw_value"),
        )
        .filter("reason is not null")
    )
