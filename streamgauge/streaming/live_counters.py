"""Streaming jobs on host counters: CPU alerts and heartbeat gap detection."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    struct,
    when,
)

from streamgauge.functions import clock
from streamgauge.operators import counters
from streamgauge.operators.joins import lookup
from streamgauge.operators.ordered import merge_intervals, with_preceding_aggregates
from streamgauge.storage.files import Location
from streamgauge.storage.versioned import UNDATED
from streamgauge.storage.workspace import materialize
from streamgauge.streaming.live_table import DEFAULT_BUCKETS, PartitionLayout, LiveTable


class CpuAlerts(LiveTable):
    """CPU alerts with hysteresis: they fire at a high threshold and resolve only at a lower one.

    The table is partitioned by resolution date, with open alerts last. A late sample can change
    everything after it, so `fold` reprocesses that computer's samples from that hour onwards.
    Earlier samples aren't reread: each alert stores one digest per hour, which summarizes that
    hour's samples as a single weighted sample.
    """

    def __init__(
        self,
        root: Location,
        samples_df: DataFrame,
        fire_at: float = 90,
        resolve_at: float = 70,
        buckets: int = DEFAULT_BUCKETS,
    ):
        if resolve_at >= fire_at:
            raise ValueError("an alert must resolve below the value at which it fires")
        self.fire_at = fire_at
        self.resolve_at = resolve_at
        layout = PartitionLayout("computer", buckets, dated_by="resolved_at")
        super().__init__(
            root, counters.get_cpu_readings(samples_df), layout, ["sample_id"]
        )

    def fold(self, new_df: DataFrame, **notes: Any) -> None:
        first_hour = clock.utc_hour(F.min("ts")).alias("redo_from")
        cutoffs_df = materialize(new_df.groupBy("computer").agg(first_hour))
        is_affected = self.layout.since(cutoffs_df, "redo_from")

        def recompute_alerts(existing_df: DataFrame | None) -> DataFrame:
            recent_df = self.entries(is_affected)
            samples_df = lookup(
                recent_df, cutoffs_df, ["computer"], ["sample_id"], "inner"
            ).selectExpr(
                "computer",
                "redo_from",
                "ts",
                "sample_id",
                "cpu_percent",
                "1L as weight",
            )
            replay_df = samples_df.filter("ts >= redo_from")
            if existing_df is None:
                return self._alerts(replay_df)
            alerts_df = lookup(
                existing_df, cutoffs_df, ["computer"], ["fired_sample_id"]
            )
            is_unchanged = expr(
                "redo_from is null or (resolved_at < redo_from) is true"
            )
            digests_df = alerts_df.filter(~is_unchanged).select(
                "computer", "redo_from", inline("digests")
            )
            updated_df = self._alerts(
                replay_df.unionByName(digests_df.filter("ts < redo_from"))
            )
            return updated_df.unionByName(
                alerts_df.filter(is_unchanged).drop("redo_from")
            )

        self.table.rewrite(is_affected, recompute_alerts, **notes)

    def read(self) -> DataFrame:
        return self.table.read().drop("digests")

    def _alerts(self, samples_df: DataFrame) -> DataFrame:
        """Build alerts: each low sample ends an episode, which fires at its first high sample."""
        is_low = col("cpu_percent") <= self.resolve_at
        is_high = col("cpu_percent") >= self.fire_at
        sequenced_df = with_preceding_aggregates(
            samples_df,
            ["computer"],
            order=["ts", "sample_id"],
            chunk=clock.time_bucket_index("ts", 10 * clock.MINUTE),
            episode=(F.sum, is_low.cast("bigint")),
            position=(F.sum, col("weight")),
        ).fillna(0, ["episode", "position"])
        sort_key = struct("position", "ts", "sample_id")
        hourly_df = sequenced_df.groupBy(
            "computer", "episode", clock.utc_hour("ts")
        ).agg(
            F.min(sort_key).alias("first"),
            F.min(when(is_high, sort_key)).alias("fired"),
            F.max(when(~is_low, expr("position + weight"))).alias("end"),
            F.max("cpu_percent").alias("peak"),
            F.max(when(is_low, col("ts"))).alias("resolved_at"),
        )
        return (
            hourly_df.groupBy("computer", "episode")
            .agg(
                F.min("fired").alias("fired"),
                *(F.max(name).alias(name) for name in ("end", "peak", "resolved_at")),
                collect_list(struct("first", "end", "peak")).alias("hours"),
            )
            .filter("fired is not null")
            .selectExpr(
                "fired.sample_id as fired_sample_id",
                "computer",
                "fired.ts as fired_at",
                "resolved_at",
                "end - fired.position as samples",
                "peak as peak_value",
                """transform(filter(hours, hour -> hour.end > fired.position), hour -> struct(
                    greatest(hour.first, fired).ts as ts,
                    greatest(hour.first, fired).sample_id as sample_id,
                    hour.peak as cpu_percent,
                    hour.end - greatest(hour.first, fired).position as weight
                )) as digests""",
            )
        )


class HeartbeatGaps(LiveTable):
    """Periods in which a computer sent no samples for longer than `gap_seconds`.

    The table stores each session of continuous heartbeats with the start time of the next session,
    partitioned by that start date. A new heartbeat can't change a session whose successor began
    before it. Duplicates don't affect sessions, so no deduplication ledger is needed.
    """

    def __init__(
        self,
        root: Location,
        samples_df: DataFrame,
        gap_seconds: int = 15 * clock.MINUTE,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.gap_seconds = gap_seconds
        heartbeats_df = (
            counters.flatten_samples(samples_df)
            .selectExpr("computer", "event_time as ts")
            .dropna()
        )
        super().__init__(
            root,
            heartbeats_df,
            PartitionLayout("computer", buckets, dated_by="resumed_at"),
        )

    def fold(self, new_df: DataFrame, **notes: Any) -> None:
        # Heartbeats within one time bucket of `gap_seconds` always belong to the same session.
        new_sessions_df = (
            new_df.groupBy(
                "computer",
                clock.time_bucket_index("ts", self.gap_seconds).alias("slot"),
            )
            .agg(F.min("ts").alias("alive_from"), F.max("ts").alias("silent_from"))
            .drop("slot")
        )

        def merge_sessions(existing_df: DataFrame | None) -> DataFrame:
            if existing_df is None:
                return self._fused(new_sessions_df)
            return self._fused(
                new_sessions_df.unionByName(existing_df.drop("resumed_at"))
            )

        self.table.rewrite(self.layout.since(new_df, "ts"), merge_sessions, **notes)

    def read(self) -> DataFrame:
        """Return the gaps, measuring ongoing ones up to the latest heartbeat from any computer."""
        last_sessions_df = self.table.read(lambda label: label.endswith(UNDATED))
        latest_heartbeat_ts = last_sessions_df.agg(F.max("silent_from")).scalar()
        return (
            self.table.read()
            .withColumn("until", coalesce("resumed_at", latest_heartbeat_ts))
            .filter(clock.seconds_between("silent_from", "until") > self.gap_seconds)
            .select(
                "computer",
                "silent_from",
                "resumed_at",
                clock.whole_seconds_between("silent_from", "until").alias(
                    "silent_seconds"
                ),
            )
        )

    def _fused(self, sessions_df: DataFrame) -> DataFrame:
        merged_df = merge_intervals(
            sessions_df.selectExpr(
                "computer",
                "unix_micros(alive_from) as low",
                "unix_micros(silent_from) as high",
            ),
            ["computer"],
            gap=self.gap_seconds * clock.MICROS_PER_SECOND,
            chunk_width=clock.DAY * clock.MICROS_PER_SECOND,
        ).selectExpr(
            "computer",
            "timestamp_micros(low) as alive_from",
            "timestamp_micros(high) as silent_from",
            "-low as latest_first",
        )
        return with_preceding_aggregates(
            merged_df,
            ["computer"],
            order=["latest_first"],
            chunk=-clock.time_bucket_index("alive_from", clock.DAY),
            resumed_at=(F.min, col("alive_from")),
        ).drop("latest_first")
