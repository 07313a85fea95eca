"""Batch jobs over the `trip_lines` table."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, isnotnull, map_filter

from streamgauge.functions.clock import utc_date
from streamgauge.functions.conventions import dimension
from streamgauge.loads import trips as loads
from streamgauge.loads.json_folder import MissingColumnError, load_folder
from streamgauge.operators import json_profile, trips
from streamgauge.operators.joins import union_by_name
from streamgauge.plans.periods import WEEKLY_CUTOFFS
from streamgauge.sinks.job_log import job_logger, logging_failure
from streamgauge.sinks.parquet import append_table
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.replay import split_into_deliveries, restore_lines
from streamgauge.sources.tables import read_table
from streamgauge.storage.versioned import VersionedTable
from streamgauge.storage.workspace import new_folder

STEP_MARKS = (
    "taxidata_ingestion_status",
    "read_data_files_error",
    "dataframe_display_error",
)


def trip_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON trip folder with schema inference and timestamp parsing, and log the load.

    Returns one row per line that is a JSON object, including duplicates, with the core trip
    columns. Missing values and failed casts become null; the row is not dropped.
    """
    folder = new_folder(spark, "batch-ingest")
    source = restore_lines(_lines(spark, data_dir), folder / "landing")
    with job_logger(
        TelemetryStore(folder / "telemetry"), "trip_batch_ingest"
    ) as logger:
        return loads.load_trip_folder(source, logger).rows.select(*trips.CORE_TYPES)


def trip_batch_failure_capture(
    spark: SparkSession,
    data_dir: str,
    dropoff_columns: Sequence[str] = ("pep_dropoff_datetime", trips.DROPOFF),
) -> DataFrame:
    """Load with a misspelled column, then the correct one, and return each attempt's log records.

    Exercises the error path: a failure is logged by the load and again by its caller.
    """
    folder = new_folder(spark, "failure-capture")
    source = restore_lines(_lines(spark, data_dir), folder / "landing")
    store = TelemetryStore(folder / "telemetry")
    for attempt, dropoff_column in enumerate(dropoff_columns, start=1):
        with (
            suppress(MissingColumnError),
            job_logger(store, "trip_batch_ingest", attempt=str(attempt)) as logger,
            logging_failure(
                logger, "The trips can't be shown", dataframe_display_error="true"
            ),
        ):
            load_folder(
                source, logger, [trips.PICKUP, dropoff_column], trips.TYPE_HINTS
            )
    step_flags = map_filter("dimensions", lambda key, _: key.isin(*STEP_MARKS))
    return store.records().select(
        dimension("attempt").cast("int").alias("attempt"),
        explode(step_flags).alias("flag", "flag_value"),
        "destination",
        "level",
        isnotnull("stack").alias("has_stack"),
        dimension("row_count").cast("bigint").alias("record_count"),
        "exception_type",
    )


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 typed trips by `line_id`, along with the total record count.

    Useful for inspecting a landing folder before loading it.
    """
    return trips.preview_trips(_lines(spark, data_dir))


def trip_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type from all lines and count its occurrences.

    Returns one row per field, with dotted paths for nested fields. Mixed numeric types widen to
    double and any other mix to string, so a string where a number is expected indicates dirty data.
    """
    return json_profile.infer_fields(_lines(spark, data_dir))


def trip_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schema history, recording the file and version that introduced each field.

    Files are ordered by landing time, and each file with a new field creates a schema version.
    Returns one row per field at any nesting depth, with its version and that version's size.
    """
    history_df = json_profile.build_schema_history(_lines(spark, data_dir))
    return append_table(history_df, new_folder(spark, "schema"))


def trip_field_fill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fill rates to detect new or increasingly sparse fields.

    Returns one row per landing date and top-level field, even on dates where the field is absent,
    with the current and previous day's fill rates. Nulls and empty strings count as unfilled.
    """
    return json_profile.compute_daily_fill_rates(_lines(spark, data_dir))


def trip_landing_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily landing lag to show when a day's data can be considered complete.

    Returns one row per landing date, counting the trips that are over a day late or future-dated
    and the pickup dates that merging that day's data would rewrite.
    """
    return trips.compute_landing_lag(_lines(spark, data_dir))


def trip_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values the core schema would drop: unknown fields and type mismatches.

    Returns one row per line and mismatched top-level field, with the reason and the value as JSON
    text so that it can be recovered once the schema is updated.
    """
    return json_profile.find_schema_mismatches(
        _lines(spark, data_dir), trips.CORE_TYPES
    )


def trip_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate earlier ones under a new path and would be loaded twice.

    Returns one row per file containing trips, classified as new, overlapping or resent by how many
    of its lines exactly match an earlier file's, along with the source file of most matches.
    """
    return trips.find_resent_files(_lines(spark, data_dir))


def trip_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines into a typed table and a quarantine table so bad values don't fail the load.

    A line is rejected if it is malformed or has an unparseable timestamp. Returns the union of both
    tables: accepted lines with their timestamps and rejected lines with the reason and raw text.
    """
    folder = new_folder(spark, "quarantine")
    with job_logger(
        TelemetryStore(folder / "telemetry"), "trip_row_quarantine"
    ) as logger:
        tables = loads.load_with_quarantine(
            _lines(spark, data_dir), folder / "trips", logger
        )
    return union_by_name(*tables).select(
        "line_id", "outcome", "reason", "raw_line", *trips.TIME_COLUMNS
    )


def trip_file_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file all-or-nothing, and report its validation result and loaded row count.

    A file with any invalid line is rejected and logged as an error; other files still load.
    Returns one row per file, with its invalid line count and first invalid line.
    """
    folder = new_folder(spark, "strict-load")
    target = VersionedTable(folder / "trips", utc_date("landed_at"))
    store = TelemetryStore(folder / "telemetry")
    validation_df = loads.load_valid_files(_lines(spark, data_dir), target, store)
    row_counts_df = (
        target.read().groupBy("file_path").agg(count("*").alias("rows_loaded"))
    )
    return validation_df.join(row_counts_df, "file_path", "left").fillna(
        0, ["rows_loaded"]
    )


def trip_observed_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect load metrics before and after filtering to compare rows read with rows written.

    The load keeps trips where both timestamps are valid. Returns one row for the source and one for
    the sink, each with the row count, mean total amount and number of missing amounts.
    """
    return loads.load_with_metrics(
        _lines(spark, data_dir), new_folder(spark, "measured-load")
    )


def trip_late_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Upsert deliveries containing late-arriving and resent trips into a deduplicated table.

    Trips are keyed by vendor, timestamps and zones, keeping the most recently landed line. Only the
    affected pickup date partitions are rewritten. Lines missing either timestamp are quarantined.
    """
    target = loads.DeduplicatedTripTable(new_folder(spark, "late-merge"))
    for delivery_df in split_into_deliveries(
        _lines(spark, data_dir), "landed_at", cutoffs
    ):
        target.apply(delivery_df)
    return target.table.read().select(
        "line_id",
        *trips.TRIP_KEY_COLUMNS,
        "pickup_date",
        "total_amount",
        "first_landed_at",
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_lines")
