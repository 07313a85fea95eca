"""Helpers for order-independent result comparison with floating-point tolerance."""

from datetime import datetime

import duckdb
import pytest

from streamgauge.plans.expected_sql import load_expected_sql
from streamgauge.plans.registry import all_jobs
from streamgauge.sources.tables import SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _arrow_to_sorted_tuples(df.toArrow())


def sort_rows(rows):
    """Sort tuples that may contain nulls. Compare floats last, since they may differ slightly."""

    def value_sort_key(value):
        if isinstance(value, datetime):
            return 1, value.timestamp()
        if isinstance(value, int | float):
            return 1, round(value, 6)
        return (0, "") if value is None else (2, str(value))

    def row_sort_key(row):
        non_float_keys = [
            value_sort_key(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_keys, [value_sort_key(value) for value in row]

    return sorted(rows, key=row_sort_key)


def assert_same_rows(actual_df, expected_rows):
    """Assert that a DataFrame contains exactly the expected tuples, in any order."""
    _assert_rows_equal(collect_sorted_tuples(actual_df), sort_rows(expected_rows))


def assert_matches_sql(actual, job_name, data_dir):
    """Assert that an Arrow table's columns and rows match the job's non-empty SQL result."""
    assert_matches_query(
        actual, load_expected_sql(all_jobs()[job_name]), data_dir, SCHEMAS
    )


def assert_matches_query(actual, sql, data_dir, table_names):
    """Like `assert_matches_sql`, for any SQL over the named tables."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in table_names:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    assert len(expected) > 0
    assert actual.column_names == expected.column_names
    _assert_rows_equal(
        _arrow_to_sorted_tuples(actual), _arrow_to_sorted_tuples(expected)
    )


def _arrow_to_sorted_tuples(table):
    return sort_rows(
        tuple(row.values()) for row in table.to_pylist(maps_as_pydicts="strict")
    )


def _assert_rows_equal(actual, expected):
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == tuple(
            map(_to_approx, expected_row)
        ), f"{actual_row} isn't {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_approx(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-8, abs=1e-8, nan_ok=True)
    return value
