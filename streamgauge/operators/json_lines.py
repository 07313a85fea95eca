"""Helpers for parsing a JSON string column only once per row."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    inline_outer,
    isnull,
    trim,
)

from streamgauge.functions import json_values


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown copies projected expressions into filters, but does not do so for the
    output of a generator.
    """
    return rows.withColumn(name, explode_outer(array(value)))


def parse_json_lines(lines: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Parse each line's `body` into a `record` column, which is null for blank or malformed lines."""
    return computed_once(lines, "record", json_values.parse_object("body", names))


def parse_object_lines(
    lines: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Parse each line's `body` into a `record` column, dropping lines that aren't JSON objects."""
    return parse_json_lines(lines, names).filter("record is not null")


def explode_fields(
    records: DataFrame, *keep_columns: str, source: str = "record"
) -> DataFrame:
    """Explode each object into one row per field, with `keep_columns`, `name` and `value`."""
    entries = records.select(
        *keep_columns, explode(json_values.unique_fields(col(source)))
    )
    return entries.select(
        *keep_columns, json_values.key_name("key").alias("name"), "value"
    )


def explode_nested_fields(records: DataFrame, *keep_columns: str) -> DataFrame:
    """Flatten `record` into one row per field at any depth, with `keep_columns`, `key` and `value`."""
    flattened = records.select(
        *keep_columns, json_values.flatten_fields(col("record")).alias("fields")
    )
    # A non-outer explode would add a filter on the array size, evaluating the array twice.
    return flattened.select(*keep_columns, inline_outer("fields")).filter(
        "key is not null"
    )


def is_blank() -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim("body") == ""


def is_malformed() -> Column:
    """Check whether a parsed line is neither blank nor a JSON object."""
    return isnull("record") & ~is_blank()
