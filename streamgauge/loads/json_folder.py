"""Load a folder of JSON Lines files in one batch and log the outcome."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, count, lit, raise_error, when

from streamgauge.functions.conventions import exact_column
from streamgauge.functions.conversions import parse_iso_timestamp
from streamgauge.operators.json_lines import parse_object_lines
from streamgauge.operators.tracked_schema import TrackedSchema
from streamgauge.operators.typed_rows import RowConverter
from streamgauge.sinks.job_log import logging_failure
from streamgauge.sources.landing import LandingFolder
from streamgauge.storage.workspace import materialize_with_metrics


class MissingColumnError(LookupError):
    """Raised when a column to be cast is missing from the input."""


@dataclass(frozen=True)
class FolderLoadResult:
    """The outcome of a batch load."""

    rows: DataFrame
    schema: TrackedSchema
    record_count: int


def load_folder(
    source: LandingFolder,
    logger: logging.Logger,
    time_columns: Sequence[str] = (),
    type_hints: Mapping[str, str] | None = None,
    declared_columns: Mapping[str, str] | None = None,
    strict: bool = False,
) -> FolderLoadResult:
    """Load every JSON object line, inferring the schema and casting `time_columns` to timestamps.

    `declared_columns` are always included, in order, even if absent from the input; `type_hints`
    only set the types of fields that are present. An invalid timestamp becomes null, or fails the
    load if `strict` is set. One pass infers the schema, and a second converts, counts and
    materializes the rows. Success is logged only after that. Failures are logged and re-raised.
    """
    with logging_failure(
        logger, "Batch load of JSON files failed", read_data_files_error="true"
    ):
        lines = source.read()
        declared_fields = {
            (name,): type_name for name, type_name in (declared_columns or {}).items()
        }
        string_hints = dict.fromkeys(time_columns, "string")
        schema = (
            TrackedSchema()
            .with_fields(declared_fields)
            .widened(lines, {**(type_hints or {}), **string_hints})
        )
        converter = RowConverter(schema)
        df = converter.prepared(parse_object_lines(lines)).select(*converter.columns())
        valid_time_counts = {
            f"valid_{name}": count(exact_column(name)) for name in time_columns
        }
        df, counts = materialize_with_metrics(
            cast_timestamp_columns(df, time_columns, strict),
            row_count=count("*"),
            **valid_time_counts,
        )
    logger.info(
        "Batch load of JSON files succeeded",
        extra={
            "event": "batch_loaded",
            "taxidata_ingestion_status": "success",
            **counts,
        },
    )
    return FolderLoadResult(df, schema, counts["row_count"])


def cast_timestamp_columns(
    df: DataFrame, time_columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Cast string columns to timestamps, preserving their names and positions."""
    if missing := [name for name in time_columns if name not in df.columns]:
        raise MissingColumnError(f"no column {missing} among {df.columns}")
    timestamp_cols = {}
    for name in time_columns:
        text = exact_column(name)
        parse_error = raise_error(concat(lit(f"{name} is not a time: "), text))
        timestamp_cols[name] = coalesce(
            parse_iso_timestamp(text), when(text.isNotNull() & strict, parse_error)
        )
    return df.withColumns(timestamp_cols)
