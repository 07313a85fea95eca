"""Row builders for the archived tables, with defaults for columns a test doesn't specify."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamgauge.sources.tables import SCHEMAS, create_local_dataframe

FIRST_DAY = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset):
    """Return the timestamp at the given offset from the start of the archive's first day."""
    return FIRST_DAY + timedelta(**offset)


def frame(spark, table_name, rows):
    """Create a DataFrame from the rows using the named table's schema."""
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def write_tables(data_dir, **tables):
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def write_landing_file(folder, relative_path, *lines):
    """Write a newline-delimited file, serializing non-string values as JSON."""
    path = Path(folder.path) / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines), encoding="utf-8")


def make_trip_line(line_id, body, landed_at=FIRST_DAY, file_path="/landing/a.json"):
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "line_id": line_id,
        "file_path": file_path,
        "landed_at": landed_at,
        "body": text,
    }


def make_run_start(run_id, ts=FIRST_DAY, **overrides):
    return {
        "run_id": run_id,
        "query_id": "query",
        "session_id": 1,
        "ts": ts,
        **overrides,
    }


def make_run_end(run_id, seen_at=FIRST_DAY, **overrides):
    return {
        "run_id": run_id,
        "query_id": "query",
        "session_id": 1,
        "seen_at": seen_at,
        **overrides,
    }


def progress(run_id, batch_id, ts=FIRST_DAY, **overrides):
    id_fields = {
        "run_id": run_id,
        "batch_id": batch_id,
        "query_id": "query",
        "session_id": 1,
    }
    batch_metrics = {"batch_duration": 100, "num_input_rows": 10}
    return {**id_fields, "ts": ts, "exported_at": ts, **batch_metrics, **overrides}


def make_log_record(record_id, ts=FIRST_DAY, **overrides):
    defaults = {"session_id": 1, "level": "info", "message": "ok"}
    return {
        "record_id": record_id,
        "ts": ts,
        "exported_at": ts,
        **defaults,
        **overrides,
    }


def make_cpu_sample(sample_id, ts, value, computer="host"):
    return {
        "sample_id": sample_id,
        "sample_time": ts.isoformat(),
        "computer": computer,
        "additional_context": {"counter_name": "cpu_percent", "counter_value": value},
        "exported_at": ts,
    }


def upload(upload_id, stream_name, body, sent_at=FIRST_DAY):
    text = body if isinstance(body, str) else json.dumps(body)
    id_fields = {"upload_id": upload_id, "session_id": 1, "stream_name": stream_name}
    return {**id_fields, "sent_at": sent_at, "body": text}


def make_rule_column(
    stream_name, column_name, column_type, ordinal, declared_at=FIRST_DAY
):
    column = {
        "column_name": column_name,
        "column_type": column_type,
        "ordinal": ordinal,
    }
    return {"stream_name": stream_name, **column, "declared_at": declared_at}
