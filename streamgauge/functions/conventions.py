"""Platform conventions for log levels, termination reasons, and table and dataset names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    try_element_at,
    when,
)

# Appears in the exception text when a stream stops because of a new field.
SCHEMA_CHANGE_MARKER = "UnknownFieldException"

# A result table name is the user name with these characters replaced by "_", plus this suffix.
UNSAFE_NAME_CHARACTERS = "[^a-zA-Z0-9]"
RESULT_TABLE_SUFFIX = "_nytaxi"


def has_level(*levels: str) -> Column:
    """Check whether the log level is in `levels`, ignoring case and outer spaces. Never null."""
    pattern = rf"(?i)\A *(?:{'|'.join(levels)}) *\z"
    return coalesce(col("level").rlike(pattern), lit(False))


def is_error() -> Column:
    """Check whether a log record reports an error."""
    return has_level("error", "exception")


def dimension(key: str) -> Column:
    """Return a log record's dimension value, or null if the key is missing."""
    return try_element_at("dimensions", lit(key))


def typed_dimensions(**types: str) -> list[Column]:
    """Extract the named dimensions as columns of the given types. Inverse of `as_dimensions`."""
    return [
        dimension(name).cast(type_name).alias(name) for name, type_name in types.items()
    ]


def as_dimensions(**values: Column) -> Column:
    """Build a log record's dimensions map from the named values, cast to strings."""
    string_values = [value.cast("string") for value in values.values()]
    return map_from_arrays(lit(list(values)), array(*string_values))


def termination_status(exception_text: Column) -> Column:
    """Classify a terminated run as 'finished', 'schema_change' or 'failed'."""
    return (
        when(exception_text.isNull(), "finished")
        .when(exception_text.contains(SCHEMA_CHANGE_MARKER), "schema_change")
        .otherwise("failed")
    )


def result_table_name(user_name: Column | str) -> Column:
    """Return the name of the table that holds a user's ingested trips."""
    safe_name = regexp_replace(user_name, UNSAFE_NAME_CHARACTERS, "_")
    return concat(safe_name, lit(RESULT_TABLE_SUFFIX))


def extract_dataset_path(description: Column) -> Column:
    """The path in a source or sink description such as `FileSink[/lake/x]`, else null."""
    path = regexp_extract(description, r"(?s)\A[^\[]*\[(/.*)\]\z", 1)
    return when(path != "", path)


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return `base_name`, adding a numeric suffix on collision. Ignores case, as Spark does."""
    reserved_names = {name.lower() for name in existing_names} | {""}
    name, suffix = base_name, 1
    while name.lower() in reserved_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
