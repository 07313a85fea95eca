"""Strict string conversions that return null for invalid input instead of raising.

Spark's built-in casts are too permissive for telemetry: they accept "2025" as a timestamp, " 7 " as
a number and "NaN" as a double. Each conversion here validates the exact format first.
`padding` is the expected leading whitespace, which defaults to none.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    try_to_timestamp,
    when,
)

_ZONED_ISO_TIME = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"
)
_SLASH_TIME = r"(\d\d)/(\d\d)/(\d{4}), (\d\d:\d\d:\d\d)"
_JSON_INTEGER = r"-?(?:0|[1-9]\d*)"
JSON_NUMBER = rf"{_JSON_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?"


def parse_iso_timestamp(text: Column | str, padding: str = "") -> Column:
    """Parse `yyyy-MM-dd[ T]HH:mm:ss[.ffffff][Z|+HH:mm]`. The time zone defaults to UTC."""
    # Append Z as the default time zone; the pattern discards it if the input already has one.
    zoned = regexp_extract(
        concat(text, lit("Z")), rf"\A{padding}({_ZONED_ISO_TIME})Z?\z", 1
    )
    return try_to_timestamp(zoned)


def parse_iso_or_slash_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp, or the `MM/dd/yyyy, HH:mm:ss` UTC format of legacy producers."""
    return parse_iso_timestamp(
        regexp_replace(text, rf"\A{_SLASH_TIME}\z", "$3-$1-$2 $4")
    )


def bigint(text: Column, padding: str = "") -> Column:
    """Parse a JSON integer that fits in 64 bits. Decimals such as "2.0" return null."""
    return when(text.rlike(rf"\A{padding}{_JSON_INTEGER}\z"), text.try_cast("bigint"))


def double(text: Column, padding: str = "") -> Column:
    """Parse a JSON number within the range of a double."""
    return when(
        text.rlike(rf"\A{padding}{JSON_NUMBER}\z"),
        finite_or_null(text.try_cast("double")),
    )


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)
