"""The log store: a traces table, an exceptions table, and one custom table per metric stream."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, create_map, lit

from streamgauge.functions.clock import utc_date
from streamgauge.operators.logs import DESTINATIONS, route_records
from streamgauge.sources.tables import SCHEMAS, create_local_dataframe
from streamgauge.storage.files import Location
from streamgauge.storage.ledger import filter_new_rows
from streamgauge.storage.versioned import DEFAULT_FILE_BYTES, Transform, VersionedTable


class TelemetryStore:
    """All telemetry tables under one root folder.

    Traces and exceptions are stored in separate date partitions but share commits: a batch of
    records is routed in a single pass and committed to both tables atomically.
    """

    def __init__(self, root: Location):
        self.root = root
        self._logs = VersionedTable(
            root / "logs", concat_ws("/", "destination", "log_date")
        )

    def export(self, records_df: DataFrame, export_no: Column | None = None) -> None:
        """Append each log record to the table for its level.

        Requires `ts`, `level`, `message` and `dimensions`; other log columns are optional. A
        backfill can write multiple exports in one pass, with separate files per `export_no`.
        """
        self._logs.append(self._routed(records_df), export_no)

    def export_once(self, records_df: DataFrame) -> None:
        """Export idempotently, skipping records whose `record_id` is already stored.

        Each feed must have one writer at a time; other feeds and job logs may write concurrently.
        """
        self._logs.append(
            filter_new_rows(self._routed(records_df), self._logs, ["record_id"], "ts")
        )

    def log_version(self) -> int:
        """Return a version that increases when traces or exceptions change. Runs no Spark job."""
        return self._logs.snapshot().version

    def records(self, *destinations: str) -> DataFrame:
        """Read the log records for the given destinations, defaulting to both."""
        if not self.log_version():
            return route_records(self._no_records())
        return self._logs.read(
            lambda label: label.startswith(destinations or DESTINATIONS)
        )

    def expire(self, as_of: datetime, retention: dict[str, timedelta]) -> None:
        """Remove records older than their destination's retention period, relative to `as_of`.

        Fully expired date partitions are dropped without being read, and newer ones are untouched.
        Only partitions containing a cutoff are rewritten.
        """
        cutoffs = {
            name: (as_of - period).astimezone(UTC) for name, period in retention.items()
        }
        cutoff_labels = {
            name: f"{name}/{cutoff.date()}" for name, cutoff in cutoffs.items()
        }
        cutoff_map = create_map(
            *(lit(item) for pair in cutoffs.items() for item in pair)
        )

        def has_expired_records(label: str) -> bool:
            return label <= cutoff_labels.get(label.partition("/")[0], "")

        def read_retained_records(_: DataFrame | None) -> DataFrame:
            cutoff_partitions_df = self._logs.read(
                lambda label: label in cutoff_labels.values()
            )
            return cutoff_partitions_df.filter(
                col("ts") >= cutoff_map[col("destination")]
            )

        if any(map(has_expired_records, self._logs.snapshot().partitions)):
            self._logs.rewrite(has_expired_records, read_retained_records)

    def compact(
        self, max_folders: int = 8, file_bytes: int = DEFAULT_FILE_BYTES
    ) -> None:
        """Compact small files in each table's partitions with more than `max_folders` appends."""
        for table in self._tables():
            table.compact(max_folders, file_bytes)

    def log_files(self) -> DataFrame:
        """Return the number of data `files` and total `bytes` per `destination` and `log_date`."""
        partition_stats = [
            dict(
                zip(
                    ("label", "files", "bytes"),
                    (label, *self._logs.files_and_bytes(names)),
                )
            )
            for label, names in self._logs.snapshot().partitions.items()
        ]
        stats_df = create_local_dataframe(
            self.root.spark, partition_stats, "label string, files bigint, bytes bigint"
        )
        return stats_df.selectExpr(
            "split_part(label, '/', 1) as destination",
            "try_cast(split_part(label, '/', 2) as date) as log_date",
            "files",
            "bytes",
        )

    def reclaimable_folders(self) -> list[str]:
        """List the unreferenced folders of expired and rewritten partitions for cleanup."""
        return [
            folder
            for table in self._tables()
            for folder in table.unreferenced_folders()
        ]

    def upload(self, stream_name: str, rows: DataFrame, dated_by: str) -> None:
        """Append rows to a stream's custom table, partitioned by the UTC date of `dated_by`."""
        table = VersionedTable(self._custom_root(stream_name), utc_date(dated_by))
        table.append(rows, dated_by=dated_by)

    def merge(
        self, stream_name: str, rows: DataFrame, dated_by: str, combine: Transform
    ) -> None:
        """Like `upload`, but `combine` merges the rows by key with those in the same partition."""
        table = VersionedTable(self._custom_root(stream_name), utc_date(dated_by))
        table.merge(rows, combine, dated_by=dated_by)

    def has_custom_table(self, stream_name: str) -> bool:
        """Return whether the stream's custom table has ever been written to."""
        return VersionedTable(self._custom_root(stream_name)).snapshot().version > 0

    def custom_table(self, stream_name: str) -> DataFrame:
        """Read a stream's custom table. Raises `FileNotFoundError` if it doesn't exist."""
        return VersionedTable(self._custom_root(stream_name)).read()

    def _tables(self) -> Iterator[VersionedTable]:
        yield self._logs
        for name in (self.root / "custom").names():
            root = self.root / "custom" / name
            if dated_by := VersionedTable(root).snapshot().notes.get("dated_by"):
                yield VersionedTable(root, utc_date(dated_by))

    def _custom_root(self, stream_name: str) -> Location:
        return self.root / "custom" / f"stream-{quote(stream_name, safe='')}"

    def _routed(self, records_df: DataFrame) -> DataFrame:
        return route_records(
            self._no_records().unionByName(records_df, allowMissingColumns=True)
        )

    def _no_records(self) -> DataFrame:
        return create_local_dataframe(self.root.spark, [], SCHEMAS["log_records"])
