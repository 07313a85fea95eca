"""Load trip lines into tables with row- or file-level validation, metrics, or deduplication."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from streamgauge.functions import clock
from streamgauge.functions.conventions import as_dimensions
from streamgauge.loads.json_folder import FolderLoadResult, load_folder
from streamgauge.operators import trips
from streamgauge.operators.joins import lookup
from streamgauge.operators.json_lines import is_blank
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.landing import LandingFolder
from streamgauge.sources.tables import create_local_dataframe
from streamgauge.storage.files import Location
from streamgauge.storage.versioned import VersionedTable
from streamgauge.storage.workspace import materialize

LINEAGE_COLUMNS = ("line_id", "file_path", "landed_at")


def load_trip_folder(source: LandingFolder, logger: logging.Logger) -> FolderLoadResult:
    """Batch-load a folder of trips, casting the pickup and dropoff times to timestamps."""
    return load_folder(
        source, logger, trips.TIME_COLUMNS, trips.TYPE_HINTS, trips.CORE_TYPES
    )


def load_with_quarantine(
    lines: DataFrame, root: Location, logger: logging.Logger
) -> tuple[DataFrame, DataFrame]:
    """Append valid lines to a typed table and invalid ones to a quarantine; return both tables.

    The tables are the `outcome=accepted` and `outcome=rejected` partitions under `root`, so both
    are written in a single pass.
    """
    is_valid = isnull("reason")
    routed_df = trips.validate_lines(lines.filter(~is_blank())).select(
        *LINEAGE_COLUMNS,
        *(when(is_valid, col(name)).alias(name) for name in trips.CORE_TYPES),
        "reason",
        when(~is_valid, col("body")).alias("raw_line"),
        when(is_valid, "accepted").otherwise("rejected").alias("outcome"),
    )
    counts = Observation()
    routed_df.observe(
        counts, count_if(is_valid).alias("accepted"), count("reason").alias("rejected")
    ).write.partitionBy("outcome").parquet(root.path, mode="append")
    logger.info(
        "%(accepted)d lines accepted, %(rejected)d rejected",
        counts.get,
        extra=counts.get,
    )
    table_df = root.spark.read.schema(routed_df.schema).parquet(root.path)
    return (
        table_df.filter("outcome = 'accepted'").drop("reason", "raw_line"),
        table_df.filter("outcome = 'rejected'").drop(*trips.CORE_TYPES),
    )


def load_valid_files(
    lines: DataFrame, target: VersionedTable, store: TelemetryStore
) -> DataFrame:
    """Append files with no invalid lines, log rejected files, and return all validation results."""
    validation_results = materialize(trips.validate_files(lines))
    valid_files = validation_results.filter("status = 'loaded'").select("file_path")
    accepted_lines = lookup(
        lines, valid_files, ["file_path"], spread_by=["line_id"], how="semi"
    )
    target.append(trips.parse_trips(accepted_lines, *trips.CORE_TYPES).drop("body"))
    dimensions = {
        name: col(name) for name in ("file_path", "bad_lines", "first_bad_line_id")
    }
    store.export(
        validation_results.filter("status = 'refused'").select(
            current_timestamp().alias("ts"),
            lit("error").alias("level"),
            format_string("%s was refused", "file_path").alias("message"),
            as_dimensions(read_data_files_error=lit(True), **dimensions).alias(
                "dimensions"
            ),
            lit("InvalidFile").alias("exception_type"),
            format_string(
                "%d bad lines, the first is line %d", "bad_lines", "first_bad_line_id"
            ).alias("exception_message"),
        )
    )
    return validation_results


def load_with_metrics(lines: DataFrame, target: Location) -> DataFrame:
    """Append trips with valid pickup and dropoff times, and return source and sink metrics.

    Both sets of metrics are observed during a single write. The source observation deliberately
    precedes the filter: it blocks predicate pushdown, so it sees every row read.
    """
    metrics = (
        count("*").alias("cnt"),
        avg("total_amount").alias("avg_value"),
        count_if(isnull("total_amount")).alias("missing_values"),
    )
    observations = {"source": Observation(), "sink": Observation()}
    (
        trips.parse_trips(lines, *trips.CORE_TYPES)
        .drop("body")
        .observe(observations["source"], *metrics)
        .filter(_has_both_timestamps())
        .observe(observations["sink"], *metrics)
        .write.parquet(target.path, mode="append")
    )
    return create_local_dataframe(
        target.spark,
        [
            {"measured_at": name, **observation.get}
            for name, observation in observations.items()
        ],
        "measured_at string, cnt bigint, avg_value double, missing_values bigint",
    )


class DeduplicatedTripTable:
    """Unique trips partitioned by pickup date, with a quarantine for lines without valid times."""

    def __init__(self, root: Location):
        self.table = VersionedTable(root / "trips", col("pickup_date"))
        self.quarantine = VersionedTable(
            root / "quarantine", clock.utc_date("landed_at")
        )

    def apply(self, lines: DataFrame) -> None:
        """Merge a batch idempotently, rewriting only the affected date partitions."""
        has_timestamps = _has_both_timestamps()
        validated_df = materialize(
            trips.validate_lines(lines.filter(~is_blank())).withColumn(
                "body", when(~has_timestamps, col("body"))
            )
        )
        reason = coalesce("reason", lit("missing_time")).alias("reason")
        rejected_df = validated_df.filter(~has_timestamps).select(
            *LINEAGE_COLUMNS, reason, col("body").alias("raw_line")
        )
        self.quarantine.merge(rejected_df, lambda df: df.distinct())
        self.table.merge(
            trips.build_trip_versions(validated_df.filter(has_timestamps)),
            trips.latest_versions,
        )


def _has_both_timestamps() -> Column:
    return isnotnull(trips.PICKUP) & isnotnull(trips.DROPOFF)
