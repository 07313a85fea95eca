"""Incremental ingestion of JSON files into a table, with schema evolution."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    lit,
    raise_error,
    size,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from streamgauge.functions.conventions import SCHEMA_CHANGE_MARKER
from streamgauge.operators.json_lines import is_malformed, parse_json_lines
from streamgauge.operators.tracked_schema import TrackedSchema
from streamgauge.operators.typed_rows import RowConverter
from streamgauge.sources.landing import TIMESTAMP_OPTIONS, LandingFolder
from streamgauge.storage.files import Location
from streamgauge.storage.history import VersionHistory
from streamgauge.streaming.file_log import FileLog
from streamgauge.streaming.monitor import QueryMonitor
from streamgauge.streaming.observe import observe_metrics

QUERY_NAME = "nytaxi_query"
DEFAULT_FORMAT = "parquet"

# Dimensions that identify the ingest step in log records.
STEP_DIMENSIONS = {"notebook_cell_execution": "nytaxi data streaming query"}

MALFORMED_LINE = "malformed line"


def malformed_line_error() -> Column:
    """Return a strict `fatal_error` that rejects lines that are neither blank nor JSON objects."""
    return when(is_malformed(), format_string(f"{MALFORMED_LINE} in %s", "source_file"))


@dataclass(frozen=True)
class IngestLocations:
    """Locations of an ingest job's target table, checkpoint and schema versions."""

    target: Location
    checkpoint: Location
    schema: Location

    @classmethod
    def under(cls, root: Location) -> "IngestLocations":
        """Return the three locations as subfolders of `root`."""
        return cls(root / "target", root / "checkpoint", root / "schema")

    def generation(self, name: str) -> "IngestLocations":
        """Return a subfolder of each location, to start over without touching existing data."""
        return IngestLocations(
            self.target / name, self.checkpoint / name, self.schema / name
        )


@dataclass(frozen=True)
class JsonIngest:
    """Appends each JSON object line in a landing folder to a table, exactly once.

    The first run infers the schema. After that, an unknown field, nested or not, fails its batch
    before anything is committed; the job then saves the evolved schema, restarts and replays the
    batch. Values of the wrong type go to the rescued data column without failing the query.

    `hints` sets field types by dotted path. `metric` holds aggregates to report with every batch,
    and `fatal_error` gives an error message for lines that must fail the job. Both can reference
    the source columns and the parsed `record`. `table_format` is any streaming sink that writes to
    a path and resolves columns by name, such as `parquet`, `orc` or `json`.
    """

    source: LandingFolder
    locations: IngestLocations
    logger: logging.Logger
    hints: Mapping[str, str] = field(default_factory=dict)
    metric: Mapping[str, Column] = field(default_factory=dict)
    fatal_error: Column | None = None
    name: str = QUERY_NAME
    table_format: str = DEFAULT_FORMAT

    def run(
        self, monitor: QueryMonitor, feed: Callable[[], bool] | None = None
    ) -> None:
        """Ingest until the input is drained, restarting once for each new schema version.

        Every failure is logged. Any error other than a schema change is raised without a retry.
        """
        if not self.schema().fields:
            self.learn_schema(self.source.read())
        while True:
            try:
                return monitor.drain(self._writer(), feed)
            except Exception as error:
                self.logger.exception("Streaming ingest stopped", extra=STEP_DIMENSIONS)
                is_query_error = isinstance(error, StreamingQueryException)
                is_schema_change = is_query_error and SCHEMA_CHANGE_MARKER in str(error)
                if not is_schema_change or not self.learn_schema(
                    self._lines_of_last_batch()
                ):
                    raise

    def log_success(self) -> int:
        """Log that ingestion succeeded, and return the target table's row count."""
        row_count = self.table().count()
        self.logger.info(
            "Streaming ingest succeeded",
            extra={
                **STEP_DIMENSIONS,
                "event": "stream_succeeded",
                "row_count": row_count,
            },
        )
        return row_count

    def schema(self) -> TrackedSchema:
        """Return the latest stored schema."""
        return TrackedSchema.load(VersionHistory(self.locations.schema))

    def learn_schema(self, lines_df: DataFrame) -> bool:
        """Save a new schema version if the lines have new fields, and return whether they did."""
        return self._store(
            self.schema().widened(lines_df, self.hints, self.source.origin.names)
        )

    def adopt_schema(self, inferred: TrackedSchema) -> bool:
        """Like `learn_schema`, for fields that were already inferred elsewhere."""
        return self._store(
            self.schema().with_fields(inferred.types, self.source.origin.names)
        )

    def table(self) -> DataFrame:
        """Read all committed rows with the latest schema. Newer columns are null in older rows."""
        target = self.locations.target
        schema = self.schema().struct(self.source.origin)
        return target.spark.read.load(target.path, self.table_format, schema)

    def _store(self, evolved_schema: TrackedSchema) -> bool:
        has_changed = evolved_schema != self.schema()
        if has_changed:
            evolved_schema.save(VersionHistory(self.locations.schema))
        return has_changed

    def _writer(self) -> DataStreamWriter:
        schema = self.schema()
        lines_df = parse_json_lines(self.source.stream())
        valid_df = lines_df.filter(
            _raise_on_error(lit(self.fatal_error), isnotnull("record"))
        )
        converter = RowConverter(schema)
        df = converter.prepared(
            observe_metrics(valid_df, {"cnt": count("*"), **self.metric})
        )
        checked_file = _raise_on_error(
            _unknown_field_error(converter), col("source_file")
        )
        return (
            df.withColumn("source_file", checked_file)
            .select(*self.source.origin.names, *converter.columns())
            .writeStream.format(self.table_format)
            .options(mergeSchema=True, **TIMESTAMP_OPTIONS)
            .queryName(self.name)
            .option("path", self.locations.target.path)
            .option("checkpointLocation", self.locations.checkpoint.path)
        )

    def _lines_of_last_batch(self) -> DataFrame:
        """Read the lines of the most recently started batch without listing the landing folder."""
        log = FileLog(self.locations.checkpoint / "sources" / "0")
        return self.source.read(
            log.latest_paths(lambda entry: entry["batchId"] == log.last_batch)
        )


def _unknown_field_error(converter: RowConverter) -> Column:
    names = converter.unknown_fields()
    template = f"{SCHEMA_CHANGE_MARKER}: file %s has the new fields %s"
    return when(size(names) > 0, format_string(template, "source_file", to_json(names)))


def _raise_on_error(error: Column, value: Column) -> Column:
    """Return `value`, failing the query on the first row where `error` is not null.

    The result must be used in an output column or a filter, or the optimizer prunes the check.
    """
    return when(error.isNotNull(), raise_error(error)).otherwise(value)
