"""Streaming query runs: lifecycle, restarts, stalls and concurrency.

A query keeps its id across restarts, and each start creates a new run. Any of a run's start,
progress and end events may be missing from the telemetry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    try_divide,
    when,
)

from streamgauge.functions import clock
from streamgauge.functions.conventions import termination_status
from streamgauge.operators import batches
from streamgauge.operators.joins import lookup, union_by_name
from streamgauge.operators.ordered import merge_intervals, with_preceding_aggregates
from streamgauge.storage.workspace import materialize

# The sweep line over all runs has no partition key, so chunks must be short enough for peak load.
SWEEP_CHUNK_SECONDS = 30


def get_run_outcomes(run_ends: DataFrame, *columns: str) -> DataFrame:
    """Return one row per terminated run: `run_id`, `seen_at`, `status` and the given columns."""
    status = termination_status(col("exception_text")).alias("status")
    return run_ends.select("run_id", "seen_at", status, *columns).distinct()


def lifecycle(
    run_starts: DataFrame, progress: DataFrame, run_ends: DataFrame
) -> DataFrame:
    """Return each run's query name, status, batch totals and duration from the available events."""
    events = union_by_name(
        run_starts.select("run_id", "query_name", "ts"),
        batches.deduplicate(progress, "num_input_rows"),
        run_ends.select(
            "run_id",
            "seen_at",
            "error_class",
            termination_status(col("exception_text")).alias("status"),
        ),
    )
    return events.groupBy("run_id").agg(
        F.max("query_name").alias("query_name"),
        F.max("ts").alias("started_at"),
        F.max("seen_at").alias("ended_at"),
        coalesce(F.max("status"), lit("open")).alias("status"),
        F.max("error_class").alias("error_class"),
        count("batch_id").alias("batches"),
        coalesce(F.sum("num_input_rows"), lit(0)).alias("input_rows"),
        clock.seconds_between(F.max("ts"), F.max("seen_at")).alias("total_time_taken"),
    )


def summarize_runs(
    run_starts: DataFrame, progress: DataFrame, run_ends: DataFrame
) -> DataFrame:
    """Return each terminated run's identifiers, duration and metric totals (0 if no batches)."""
    starts = run_starts.select("run_id", "query_name", "ts").distinct()
    totals = batches.run_totals(progress)
    return (
        get_run_outcomes(run_ends, "query_id")
        .join(starts, "run_id", "left")
        .join(totals, "run_id", "left")
        .fillna(0, ["total_rows", "num_batches", "overall_avg_value"])
        .select(
            "query_name",
            "query_id",
            *totals.columns,
            clock.seconds_between("ts", "seen_at").alias("total_time_taken"),
        )
    )


def build_restart_history(run_starts: DataFrame, run_ends: DataFrame) -> DataFrame:
    """Return each started run with its restart cause and the downtime since the previous run."""
    cause = (
        when(isnull("previous"), "first_start")
        .when(isnull("previous.status"), "end_unknown")
        .when(col("previous.status") == "finished", "clean_stop")
        .when(col("previous.status") == "schema_change", "schema_change")
        .otherwise("failure")
    )
    return _get_run_attempts(run_starts, run_ends).select(
        "run_id",
        "query_id",
        col("attempt_no").cast("int"),
        col("ts").alias("started_at"),
        col("previous.run_id").alias("previous_run_id"),
        cause.alias("cause"),
        clock.seconds_between("previous.seen_at", "ts").alias("downtime_seconds"),
    )


def availability(
    run_starts: DataFrame, progress: DataFrame, run_ends: DataFrame
) -> DataFrame:
    """Compute each query's uptime, downtime after crashes, and availability ratio.

    A query is up while any of its runs is active; an open run is active until its last batch ends.
    When the last active run crashes, the query is down until its next start, or else until the
    latest timestamp in the data. Time after a clean stop is planned and excluded from both totals.
    """
    events = union_by_name(
        run_starts.selectExpr("query_id", "run_id", "ts as started_at"),
        progress.select(
            "query_id",
            "run_id",
            "ts",
            clock.plus_millis("ts", "batch_duration").alias("batch_end"),
        ),
        run_ends.selectExpr(
            "query_id", "run_id", "seen_at", "isnotnull(exception_text) crashed"
        ),
    )
    start_ts = coalesce(F.min("started_at"), F.min("ts"), F.min("seen_at"))
    intervals = materialize(
        events.groupBy("query_id", "run_id").agg(
            start_ts.alias("began"),
            greatest(start_ts, coalesce(F.max("seen_at"), F.max("batch_end"))).alias(
                "ended"
            ),
            coalesce(F.max("crashed"), lit(False)).alias("crashed"),
        )
    )
    max_ts = intervals.agg(F.max("ended")).scalar()
    # Tie-break order for equal timestamps: starts, clean stops, crashes, then the end of the data.
    start, stop, crash, end_of_data = range(4)
    end_step = f"if(crashed, {crash}, {stop})"
    transitions = intervals.selectExpr(
        "query_id",
        f"stack(2, began, {start}, 1, ended, {end_step}, -1) as (ts, step, change)",
    ).union(
        intervals.select("query_id")
        .distinct()
        .select("query_id", max_ts, lit(end_of_data), lit(0))
    )
    timeline = with_preceding_aggregates(
        transitions,
        ["query_id"],
        order=["ts", "step"],
        chunk=clock.time_bucket_index("ts", 15 * clock.MINUTE),
        active=(F.sum, col("change")),
        previous=(F.max, struct("ts", "step")),
    )
    elapsed_seconds = clock.seconds_between("previous.ts", "ts")
    was_down = expr(f"active = 0 and previous.step = {crash}")
    recovery_seconds = when(was_down & (col("step") == start), elapsed_seconds)
    uptime, downtime = (
        F.sum(when(cond, elapsed_seconds).otherwise(0))
        for cond in (col("active") > 0, was_down)
    )
    return timeline.groupBy("query_id").agg(
        count_if(col("step") == start).alias("runs"),
        count_if(col("step") == crash).alias("crashes"),
        count(recovery_seconds).alias("recoveries"),
        uptime.alias("up_seconds"),
        downtime.alias("down_seconds"),
        avg(recovery_seconds).alias("mean_recovery_seconds"),
        try_divide(uptime, uptime + downtime).alias("availability"),
    )


def group_by_root_cause(run_ends: DataFrame) -> DataFrame:
    """Group crashed runs by the class of the innermost exception and the method that threw it.

    The outer exceptions usually only report that a job was aborted.
    """
    root_cause = substring_index("exception_text", "\nCaused by: ", -1)

    def extract_or_null(pattern: str) -> Column:
        return nullif(regexp_extract(root_cause, pattern, 1), lit(""))

    crashes = run_ends.filter("exception_text is not null").select(
        "run_id",
        "query_id",
        "seen_at",
        extract_or_null(r"\A([\w.$]+)(?::|\n|\z)").alias("root_exception"),
        extract_or_null(r"\n\tat ([^\s(]+)").alias("thrown_in"),
    )
    return (
        crashes.distinct()
        .groupBy("root_exception", "thrown_in")
        .agg(
            count("*").alias("runs"),
            count_distinct("query_id").alias("queries"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.max(struct("seen_at", "run_id"))["run_id"].alias("latest_run_id"),
        )
    )


def find_crash_loops(
    run_starts: DataFrame,
    run_ends: DataFrame,
    min_runs: int = 3,
    max_downtime_seconds: int = 10 * clock.MINUTE,
) -> DataFrame:
    """Find sequences of consecutive crashed runs per query, separated by short downtimes."""
    # Each row is a crash shortly after another crash, so a loop of n runs yields n - 1 rows.
    repeat_crashes = (
        _get_run_attempts(run_starts, run_ends)
        .filter("status != 'finished' and previous.status != 'finished'")
        .filter(clock.seconds_between("previous.seen_at", "ts") <= max_downtime_seconds)
        .selectExpr(
            "query_id",
            "attempt_no as low",
            "attempt_no as high",
            "previous as opener",
            "struct(attempt_no, seen_at, error_class) as last",
            "int(status = 'schema_change') as schema_changes",
        )
    )
    loops = merge_intervals(
        repeat_crashes,
        ["query_id"],
        gap=1,
        chunk_width=batches.CHUNK_WIDTH,
        opener=F.min,
        last=F.max,
        schema_changes=F.sum,
    )
    return loops.selectExpr(
        "opener.run_id as first_run_id",
        "query_id",
        "opener.ts as started_at",
        "last.seen_at as ended_at",
        "high - low + 2 as runs",
        "schema_changes + int(opener.status = 'schema_change') as schema_changes",
        "last.error_class as last_error_class",
    ).filter(col("runs") >= min_runs)


def find_stalled_runs(
    run_starts: DataFrame,
    progress: DataFrame,
    run_ends: DataFrame,
    idle_timeout_seconds: int = 30 * clock.MINUTE,
) -> DataFrame:
    """Find started, unterminated runs idle past the timeout, as of the data's latest timestamp."""
    timestamps = union_by_name(
        run_starts.select("ts"),
        progress.select("ts"),
        run_ends.selectExpr("seen_at as ts"),
    )
    max_ts = timestamps.agg(F.max("ts")).scalar()
    events = union_by_name(
        run_starts.select(
            "run_id", "ts", struct("ts", "query_id", "query_name").alias("start")
        ),
        progress.select("run_id", "ts", "batch_id"),
        run_ends.select("run_id", "seen_at"),
    )
    stalled_runs = (
        events.groupBy("run_id")
        .agg(
            F.max("start").alias("start"),
            F.max("seen_at").alias("ended_at"),
            F.max("ts").alias("last_seen_at"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .filter("start is not null and ended_at is null")
        .select(
            "run_id", "start.*", "last_seen_at", "last_batch_id", max_ts.alias("now")
        )
        .filter(clock.seconds_between("last_seen_at", "now") > idle_timeout_seconds)
    )
    latest_starts = run_starts.groupBy("query_id").agg(
        F.max("ts").alias("latest_start")
    )
    return lookup(
        stalled_runs, latest_starts, ["query_id"], spread_by=["run_id"], costly=True
    ).select(
        "run_id",
        "query_id",
        "query_name",
        "last_seen_at",
        "last_batch_id",
        clock.whole_seconds_between("last_seen_at", "now").alias("quiet_seconds"),
        (col("latest_start") > col("ts")).alias("superseded"),
    )


def compute_peak_concurrency(run_starts: DataFrame, run_ends: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent runs for each hour in which a run starts.

    Uses a sweep line over starts (+1) and ends (-1), whose running sum is the number of active
    runs. A zero delta at the start of the hour captures runs still active from earlier hours.
    """
    runs = (
        run_starts.select("run_id", "ts")
        .distinct()
        .join(run_ends.select("run_id", "seen_at").distinct(), "run_id")
        .filter("seen_at > ts")
        .withColumn("hour", clock.utc_hour("ts"))
    )
    deltas = (
        runs.selectExpr("stack(3, ts, 1, seen_at, -1, hour, 0) as (instant, change)")
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    timeline = with_preceding_aggregates(
        deltas,
        keys=[],
        order=["instant"],
        chunk=clock.time_bucket_index("instant", SWEEP_CHUNK_SECONDS),
        before=(F.sum, col("change")),
    )
    active_runs = expr("coalesce(before, 0) + change")
    return (
        timeline.groupBy(clock.utc_hour("instant").alias("hour_start"))
        .agg(
            F.sum("starts").alias("runs_started"),
            F.max(active_runs).alias("peak_runs"),
            min_by("instant", struct(-active_runs, "instant")).alias("peak_at"),
        )
        .filter("runs_started > 0")
    )


def find_down_queries(run_starts: DataFrame, run_ends: DataFrame) -> DataFrame:
    """Return `query_id` and `failed_at` for queries whose last run crashed without a restart."""
    end = struct("seen_at", "run_id", isnotnull("exception_text").alias("crashed"))
    events = union_by_name(
        run_ends.select("query_id", end.alias("end")),
        run_starts.select("query_id", "ts"),
    )
    return (
        events.groupBy("query_id")
        .agg(F.max("end").alias("end"), F.max("ts").alias("started_at"))
        .filter("end.crashed and (started_at is null or started_at <= end.seen_at)")
        .selectExpr("query_id", "end.seen_at as failed_at")
    )


def _get_run_attempts(run_starts: DataFrame, run_ends: DataFrame) -> DataFrame:
    """Return each started run with its outcome, per-query attempt number and `previous` run."""
    starts = run_starts.select("run_id", "query_id", "ts").distinct()
    return with_preceding_aggregates(
        starts.join(get_run_outcomes(run_ends, "error_class"), "run_id", "left"),
        ["query_id"],
        order=["ts", "run_id"],
        chunk=clock.time_bucket_index("ts", 5 * clock.MINUTE),
        earlier_runs=(F.sum, lit(1)),
        previous=(F.max, struct("ts", "run_id", "status", "seen_at")),
    ).withColumn("attempt_no", expr("coalesce(earlier_runs, 0) + 1"))
