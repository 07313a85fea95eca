"""Schemas and readers for the platform's archived tables.

Exporters use at-least-once delivery, so most tables contain exact duplicates. Operators
deduplicate after selecting their columns to reduce shuffle size.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamgauge.storage.sizing import repartition_if_small

SCHEMAS = {
    "trip_lines": "line_id bigint, file_path string, landed_at timestamp, body string",
    "rate_ticks": "value bigint, ts timestamp, batch_no int",
    "app_sessions": """
        session_id bigint, user_name string, notebook_name string, computer string,
        cluster_feature string, started_at timestamp""",
    "run_starts": """
        run_id string, query_id string, query_name string, session_id bigint, ts timestamp""",
    "run_ends": """
        run_id string, query_id string, session_id bigint, exception_text string,
        error_class string, seen_at timestamp""",
    "query_progress": """
        run_id string, batch_id bigint, query_id string, query_name string, session_id bigint,
        ts timestamp, exported_at timestamp, batch_duration bigint, num_input_rows bigint,
        input_rows_per_second double, processed_rows_per_second double,
        duration_ms map<string, bigint>,
        sources array<struct<
            description: string, start_offset: string, end_offset: string, num_input_rows: bigint>>,
        sink struct<description: string, num_output_rows: bigint>,
        observed_metrics map<string, map<string, string>>""",
    "event_log_lines": "line_id bigint, session_id bigint, body string",
    "log_records": """
        record_id bigint, session_id bigint, ts timestamp, exported_at timestamp, level string,
        message string, dimensions map<string, string>, exception_type string,
        exception_message string, stack string""",
    "counter_samples": """
        sample_id bigint, sample_time string, time_generated string, computer string,
        additional_context struct<
            instance_name: string, time_zone: string, level: bigint, counter_name: string,
            counter_value: double>,
        exported_at timestamp""",
    "counter_files": "file_id bigint, file_path string, body string",
    "metric_uploads": """
        upload_id bigint, session_id bigint, sent_at timestamp, stream_name string, body string""",
    "rule_columns": """
        stream_name string, column_name string, column_type string, ordinal int,
        declared_at timestamp""",
}

# Unique keys of the raw text tables, which are far more expensive to parse than to read.
RAW_TEXT_KEYS = {
    "trip_lines": "line_id",
    "event_log_lines": "line_id",
    "counter_files": "file_id",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        repartition_if_small(df, RAW_TEXT_KEYS[name]) if name in RAW_TEXT_KEYS else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python mappings. Columns missing from a row are null."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
