"""Tests for UTC handling regardless of session time zone, and for exact parsing of free text."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import current_timestamp, lit, timestamp_micros

from streamgauge.functions import clock, conventions, conversions
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def value_of(spark):
    return lambda column: collect_sorted_tuples(spark.range(1).select(column))[0][0]


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2025, 3, 9, 2, 30, 7, 250_000, UTC),
        datetime(2025, 3, 14, 0, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ],
    ids=["skipped by the local clock", "midnight", "before the epoch"],
)
def test_date_parts_and_formatting_use_utc(value_of, moment):
    ts = lit(moment)
    slash_text = clock.format_utc(ts, clock.SLASH_FORMAT)
    day_first_text = clock.format_utc(ts, clock.DAY_FIRST_FORMAT)
    assert value_of(clock.utc_date(ts)) == date(moment.year, moment.month, moment.day)
    assert value_of(clock.utc_hour(ts)) == moment.replace(
        minute=0, second=0, microsecond=0
    )
    assert value_of(clock.hour_of_day(ts)) == moment.hour
    assert value_of(day_first_text) == f"{moment:%Y-%d-%m %H:%M:%S.%f}"
    assert value_of(
        conversions.parse_iso_or_slash_timestamp(slash_text)
    ) == moment.replace(microsecond=0)


def test_whole_seconds_between_rounds_down(value_of):
    earlier = timestamp_micros(lit(0))
    later = timestamp_micros(lit(1_500_000))
    assert value_of(clock.whole_seconds_between(earlier, later)) == 1
    assert value_of(clock.whole_seconds_between(later, earlier)) == -2


def test_plus_millis_returns_null_on_overflow(value_of):
    assert value_of(clock.plus_millis(current_timestamp(), lit(2**62))) is None


def test_result_table_name_replaces_each_invalid_code_point_with_one_underscore(
    value_of,
):
    assert value_of(conventions.result_table_name(lit("Añn 🐢.b"))) == "A_n___b_nytaxi"


@pytest.mark.parametrize(
    ("description", "dataset"),
    [
        ("FileSink[/lake/x]", "/lake/x"),
        ("Odd[/lake/[x]]", "/lake/[x]"),
        ("Kafka[Subscribe[/topic]]", None),
        ("FileSink[/lake/x]\n", None),
    ],
)
def test_extracts_dataset_path_from_description(value_of, description, dataset):
    assert value_of(conventions.extract_dataset_path(lit(description))) == dataset


def test_unique_column_name_adds_suffix_on_case_insensitive_collision():
    assert conventions.unique_column_name("tip", ["fare"]) == "tip"
    assert conventions.unique_column_name("Tip", ["tip", "TIP_2"]) == "Tip_3"
    assert conventions.unique_column_name("", []) == "_2"
