"""Streaming jobs over the start, progress and termination events of all streaming queries."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from streamgauge.functions import clock
from streamgauge.operators.batches import metric_columns
from streamgauge.operators.joins import lookup, union_by_name
from streamgauge.storage.files import Location
from streamgauge.streaming.live_table import DEFAULT_BUCKETS, PartitionLayout, LiveTable

_EVENT_KEY_COLUMNS = ("kind", "run_id", "batch_id")


class RunSummaries(LiveTable):
    """Maintains running totals for all runs and exposes one summary per terminated run.

    Events may arrive out of order: those arriving after a run terminates still update its summary.
    The table is partitioned by termination date, so a batch mostly rewrites only the active runs.
    """

    def __init__(
        self,
        root: Location,
        run_starts: DataFrame,
        progress: DataFrame,
        run_ends: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        events_df = _union_events(
            started=run_starts.selectExpr(
                "run_id", "ts", "query_name", "ts as started_at"
            ),
            progress=progress.select("run_id", "ts", "batch_id", *metric_columns()),
            terminated=run_ends.selectExpr(
                "run_id",
                "seen_at as ts",
                "seen_at",
                "exception_text is not null as failed",
            ),
        )
        super().__init__(
            root,
            events_df,
            PartitionLayout("run_id", buckets, dated_by="seen_at"),
            _EVENT_KEY_COLUMNS,
        )

    def fold(self, new_df: DataFrame, **notes: Any) -> None:
        attribute_columns = ("query_name", "started_at", "seen_at", "failed")
        sum_expressions = {
            "total_rows": "coalesce(cnt, 0)",
            "num_batches": "bigint(avg_value is not null)",
            "sum_of_means": "coalesce(avg_value, 0)",
        }
        increments = (
            f"{expression} as {name}" for name, expression in sum_expressions.items()
        )
        self.table.upsert(
            new_df.selectExpr("run_id", *attribute_columns, *increments),
            "run_id",
            lambda df: df.groupBy("run_id").agg(
                *(F.max(name).alias(name) for name in attribute_columns),
                *(F.sum(name).alias(name) for name in sum_expressions),
            ),
            within=self.layout.in_buckets_of(new_df),
            **notes,
        )

    def read(self) -> DataFrame:
        mean_of_means = coalesce(try_divide("sum_of_means", "num_batches"), lit(0.0))
        terminated_df = self.table.read().filter("seen_at is not null")
        return terminated_df.select(
            "run_id",
            "query_name",
            "failed",
            "total_rows",
            "num_batches",
            mean_of_means.alias("overall_avg_value"),
            clock.seconds_between("started_at", "seen_at").alias("total_time_taken"),
        )


class FirstProgress(LiveTable):
    """Joins each run start to any batches that the run reported within `within_seconds`.

    Start and progress events are retained in the ledger, so they join regardless of arrival order
    or delay. A start appears immediately as `silent` and becomes `progressing` on its first match.
    """

    def __init__(
        self,
        root: Location,
        run_starts: DataFrame,
        progress: DataFrame,
        within_seconds: int = clock.MINUTE,
        buckets: int = DEFAULT_BUCKETS,
    ):
        if not 0 < within_seconds <= clock.DAY:
            raise ValueError("progress can count as early for a day at most")
        self.within_seconds = within_seconds
        events_df = _union_events(
            started=run_starts.select("run_id", "ts", "query_id"),
            progress=progress.select("run_id", "ts", "batch_id"),
        )
        super().__init__(
            root,
            events_df,
            PartitionLayout("run_id", buckets, dated_by="started_at"),
            _EVENT_KEY_COLUMNS,
        )

    def fold(self, new_df: DataFrame, **notes: Any) -> None:
        earliest_start = clock.plus_millis("ts", lit(-1_000 * self.within_seconds))
        next_day = clock.plus_millis("ts", lit(1_000 * clock.DAY))
        is_affected = self.layout.on_days(new_df, earliest_start, "ts")
        can_match = self.layout.on_days(new_df, earliest_start, "ts", next_day)
        starts_df = (
            self.entries(is_affected)
            .filter("kind = 'started'")
            .selectExpr("run_id", "query_id", "ts as started_at")
        )
        progress_df = (
            self.entries(can_match).filter("kind = 'progress'").drop("query_id")
        )
        matched_df = lookup(
            progress_df, starts_df, ["run_id"], ["batch_id"], "inner"
        ).filter(
            clock.seconds_between("started_at", "ts").between(0, self.within_seconds)
        )
        first_batch = F.min(when(isnotnull("ts"), struct("ts", "batch_id")))
        joined_df = (
            union_by_name(starts_df, matched_df)
            .groupBy(*starts_df.columns)
            .agg(count("ts").alias("batches"), first_batch.alias("first_batch"))
        )
        self.table.rewrite(is_affected, lambda existing_df: joined_df, **notes)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "run_id",
            "query_id",
            "started_at",
            "batches as early_batches",
            "first_batch.batch_id as first_batch_id",
            "first_batch.ts as first_progress_at",
            "if(batches > 0, 'progressing', 'silent') as status",
        )


def _union_events(**events: DataFrame) -> DataFrame:
    return union_by_name(
        *(df.withColumn("kind", lit(kind)) for kind, df in events.items())
    )
