"""Streaming jobs over log records: routing, late data, error rates and incidents."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, unix_micros, when

from streamgauge.functions import clock
from streamgauge.functions.conventions import dimension, has_level, is_error
from streamgauge.operators.ordered import merge_intervals
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.storage.files import Location
from streamgauge.streaming.journal import JournalledStream
from streamgauge.streaming.live_table import DEFAULT_BUCKETS, PartitionLayout, LiveTable


class LogRouter(JournalledStream):
    """Appends each non-debug record, in full and once, to a store's traces or exceptions table.

    Records are deduplicated against the store itself, so a duplicate is detected for as long as
    the original is retained. The store is located under `root` by default.
    """

    def __init__(
        self, root: Location, records: DataFrame, store: TelemetryStore | None = None
    ):
        self.store = store or TelemetryStore(root)
        super().__init__(root, records.filter(~has_level("debug")))

    def take(self, batch_df: DataFrame) -> None:
        self.store.export_once(batch_df)

    def read(self) -> DataFrame:
        """Return the stored records from the traces and exceptions tables."""
        return self.store.records()


class HourlyLogCounts(LiveTable):
    """Hourly record counts, split by whether they were exported before the grace period ended."""

    def __init__(
        self,
        root: Location,
        records: DataFrame,
        grace_seconds: int = 10 * clock.MINUTE,
        buckets: int = DEFAULT_BUCKETS,
    ):
        is_late = (
            clock.seconds_between("hour_start", "exported_at")
            > clock.HOUR + grace_seconds
        )
        stream_df = records.withColumn("hour_start", clock.utc_hour("ts")).select(
            "record_id",
            "hour_start",
            clock.seconds_between("ts", "exported_at").alias("lag_seconds"),
            when(is_late, struct(*records.columns)).alias("late_record"),
            is_late.alias("is_late"),
        )
        layout = PartitionLayout(
            "hour_start", buckets, dated_by="hour_start", entry_time="hour_start"
        )
        super().__init__(
            root, stream_df, layout, ["record_id"], set_aside=col("is_late")
        )

    def late_records(self) -> DataFrame:
        """Return the deduplicated late records from the side output, with all their columns."""
        return self.entries_set_aside().select("late_record.*")

    def fold(self, new_df: DataFrame, **notes: Any) -> None:
        updates_df = new_df.selectExpr(
            "hour_start",
            "bigint(not is_late) as on_time_records",
            "bigint(is_late) as late_records",
            "lag_seconds as max_lag_seconds",
        )
        self.table.merge(
            updates_df,
            lambda df: df.groupBy("hour_start").agg(
                F.sum("on_time_records").alias("on_time_records"),
                F.sum("late_records").alias("late_records"),
                F.max("max_lag_seconds").alias("max_lag_seconds"),
            ),
            **notes,
        )


class ErrorRateAlerts(LiveTable):
    """Sliding windows in which a notebook's error count and rate reach the alert thresholds.

    Counts are retained for all windows, since a late record can raise or clear any alert.
    """

    def __init__(
        self,
        root: Location,
        records: DataFrame,
        window: str = "10 minutes",
        slide: str = "5 minutes",
        min_errors: int = 5,
        min_rate: float = 0.2,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._window_start = F.window("ts", window, slide)["start"]
        self._is_alert = (col("errors") >= min_errors) & (col("error_rate") >= min_rate)
        stream_df = records.select(
            "record_id",
            "ts",
            dimension("notebook_name").alias("notebook_name"),
            is_error().cast("bigint").alias("errors"),
        )
        layout = PartitionLayout("notebook_name", buckets, dated_by="window_start")
        super().__init__(root, stream_df, layout, ["record_id"])

    def fold(self, new_df: DataFrame, **notes: Any) -> None:
        updates_df = new_df.select(
            "notebook_name",
            self._window_start.alias("window_start"),
            lit(1).cast("bigint").alias("records"),
            "errors",
        )
        self.table.merge(
            updates_df,
            lambda df: df.groupBy("notebook_name", "window_start").agg(
                F.sum("records").alias("records"), F.sum("errors").alias("errors")
            ),
            **notes,
        )

    def read(self) -> DataFrame:
        windows_df = self.table.read().withColumn(
            "error_rate", col("errors") / col("records")
        )
        return windows_df.filter(self._is_alert)


class ErrorBursts(LiveTable):
    """Groups a session's consecutive errors, at most `gap_seconds` apart, into one incident row.

    The table is partitioned by incident end date, because a new error can only affect incidents
    that end after it or within the gap before it.
    """

    def __init__(
        self,
        root: Location,
        records: DataFrame,
        gap_seconds: int = 2 * clock.MINUTE,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.gap_seconds = gap_seconds
        errors_df = records.filter(is_error() & isnotnull("session_id"))
        stream_df = errors_df.select("record_id", "session_id", "ts", "exception_type")
        layout = PartitionLayout("session_id", buckets, dated_by="ended_at")
        super().__init__(root, stream_df, layout, ["record_id"])

    def fold(self, new_df: DataFrame, **notes: Any) -> None:
        # Pre-aggregate: errors in the same gap-sized time bucket always belong to one incident.
        intervals_df = (
            new_df.groupBy(
                "session_id",
                clock.time_bucket_index("ts", self.gap_seconds).alias("slot"),
            )
            .agg(
                unix_micros(F.min("ts")).alias("low"),
                unix_micros(F.max("ts")).alias("high"),
                count("*").alias("errors"),
                F.min(struct("ts", "record_id", "exception_type")).alias("first"),
            )
            .drop("slot")
        )

        def merge_new_errors(existing_df: DataFrame | None) -> DataFrame:
            return self._incidents(
                intervals_df
                if existing_df is None
                else intervals_df.unionByName(_incidents_to_intervals(existing_df))
            )

        lookback_start = clock.plus_millis("ts", lit(-1_000 * self.gap_seconds))
        self.table.rewrite(
            self.layout.since(new_df, lookback_start), merge_new_errors, **notes
        )

    def _incidents(self, intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals_df,
            ["session_id"],
            gap=self.gap_seconds * clock.MICROS_PER_SECOND,
            chunk_width=clock.DAY * clock.MICROS_PER_SECOND,
            errors=F.sum,
            first=F.min,
        ).selectExpr(
            "session_id",
            "timestamp_micros(low) as started_at",
            "timestamp_micros(high) as ended_at",
            "errors",
            "first.record_id as first_record_id",
            "first.exception_type as first_exception_type",
        )


def _incidents_to_intervals(incidents_df: DataFrame) -> DataFrame:
    return incidents_df.selectExpr(
        "session_id",
        "unix_micros(started_at) as low",
        "unix_micros(ended_at) as high",
        "errors",
        """struct(
            started_at as ts, first_record_id as record_id, first_exception_type as exception_type
        ) as first""",
    )
