"""Root cause ranking for failed runs, based on the likelihood ratios of preceding signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    format_string,
    least,
    lit,
    log2,
    row_number,
    sequence,
    struct,
)

from streamgauge.functions import clock
from streamgauge.functions.conventions import has_level
from streamgauge.operators import batches, counters, lineage, logs, runs
from streamgauge.operators.joins import lookup, union_by_name
from streamgauge.operators.ordered import with_recent_events
from streamgauge.storage.workspace import materialize

OVERLOAD_PERCENT = 85

# Signal counts are bucketed into grades on a log2 scale: 1, 2 to 3, 4 to 7, and 8 or more.
MAX_GRADE = 3


def rank_causes(
    run_ends: DataFrame,
    progress: DataFrame,
    records: DataFrame,
    samples: DataFrame,
    sessions: DataFrame,
    lookback_seconds: int = 15 * clock.MINUTE,
    upstream_lookback_seconds: int = 6 * clock.HOUR,
) -> DataFrame:
    """Rank the likely causes of each failed run using the signals in its lookback window.

    Warnings and backlog precede many healthy runs too, so the same signals are collected for
    successful runs as a baseline. A cause's `score` is its likelihood ratio: the rate at which
    failed runs reach at least that signal grade, divided by the rate for successful runs. Failures
    without signals are 'unexplained'. Schema change stops have a known cause and are excluded.

    Upstream failures take time to propagate, so they use a separate lookback window.
    """
    outcomes = runs.get_run_outcomes(run_ends, "query_id", "session_id")
    ended_runs = materialize(outcomes.filter("status != 'schema_change'"))
    candidates = union_by_name(
        _with_recent_signals(
            _run_subjects(ended_runs, sessions),
            _run_signals(progress, records, samples),
            lookback_seconds,
        ),
        _with_upstream_failures(
            ended_runs,
            lineage.extract_lineage_edges(progress),
            upstream_lookback_seconds,
        ),
    )
    evidence = materialize(
        candidates.filter("signs > 0")
        .groupBy("run_id", "status", "subject.cause")
        .agg(F.sum("signs").alias("signs"), F.max("last_sign").alias("last_sign"))
        .withColumn("grade", least(floor(log2("signs")), lit(MAX_GRADE)))
    )
    scored = lookup(
        evidence.drop("status"),
        _likelihood_ratios(evidence, ended_runs),
        ["cause", "grade"],
        ["run_id"],
    )
    # A run has at most one row per cause, so these partitions are tiny.
    rank_window = Window.partitionBy("run_id").orderBy(desc("score"), "cause")
    return (
        ended_runs.filter("status = 'failed'")
        .join(scored, "run_id", "left")
        .select(
            "run_id",
            "query_id",
            col("seen_at").alias("failed_at"),
            row_number().over(rank_window).alias("cause_rank"),
            coalesce("cause", lit("unexplained")).alias("cause"),
            "score",
            coalesce("signs", lit(0)).alias("signs"),
            col("last_sign.ts").alias("last_sign_at"),
            col("last_sign.detail").alias("last_sign"),
        )
    )


def _subject_key(cause: str, subject_col: str) -> Column:
    """Build the `subject` join key from a cause and a dataset, computer, run or session."""
    return expr(f"struct('{cause}' as cause, string({subject_col}) as name) as subject")


def _watching(ended_runs: DataFrame, cause: str, subject_col: str) -> DataFrame:
    """Key each ended run by the subject whose recent signals could explain a failure."""
    return ended_runs.select(
        "run_id", "status", col("seen_at").alias("ts"), _subject_key(cause, subject_col)
    )


def _build_signals(
    events: DataFrame, cause: str, subject_col: str, detail: Column
) -> DataFrame:
    """Convert each event to a signal row with a subject key, timestamp and description."""
    return events.select(
        _subject_key(cause, subject_col),
        "ts",
        struct("ts", detail.alias("detail")).alias("last_sign"),
        lit(1).alias("signs"),
    )


def _with_recent_signals(
    run_subjects: DataFrame, signals: DataFrame, lookback_seconds: int
) -> DataFrame:
    return with_recent_events(
        run_subjects,
        signals,
        "subject",
        lookback_seconds,
        sums=["signs"],
        latest=["last_sign"],
    )


def _run_subjects(ended_runs: DataFrame, sessions: DataFrame) -> DataFrame:
    runs_with_host = lookup(
        ended_runs,
        sessions.select("session_id", "computer"),
        ["session_id"],
        ["run_id"],
    )
    return union_by_name(
        _watching(runs_with_host, "host_overload", "computer"),
        _watching(ended_runs, "backlog", "run_id"),
        _watching(ended_runs, "log_warnings", "session_id"),
    )


def _run_signals(
    progress: DataFrame, records: DataFrame, samples: DataFrame
) -> DataFrame:
    overloads = counters.get_cpu_readings(samples).filter(
        col("cpu_percent") >= OVERLOAD_PERCENT
    )
    overload_detail = format_string(
        "%s was at %.1f percent CPU", "computer", "cpu_percent"
    )
    lagging_batches = batches.deduplicate(progress.filter(batches.is_behind()), "ts")
    warnings = logs.deduplicate_records(
        records.filter(has_level("warning")), "session_id", "ts", "message"
    )
    return union_by_name(
        _build_signals(
            overloads.distinct(), "host_overload", "computer", overload_detail
        ),
        _build_signals(
            lagging_batches,
            "backlog",
            "run_id",
            format_string("batch %d fell behind", "batch_id"),
        ),
        _build_signals(warnings, "log_warnings", "session_id", col("message")),
    )


def _with_upstream_failures(
    ended_runs: DataFrame, edges: DataFrame, lookback_seconds: int
) -> DataFrame:
    outputs = edges.select("query_id", "sink").dropna().distinct()
    # Exclude self-loops: a query that reads its own output isn't its own upstream.
    inputs = edges.select("query_id", "source").dropna().subtract(outputs)
    consumers = lookup(ended_runs, inputs, ["query_id"], ["run_id"], "inner")
    failed_producers = lookup(
        ended_runs.filter("status = 'failed'"),
        outputs,
        ["query_id"],
        ["run_id"],
        "inner",
    )
    failure_detail = format_string(
        "query %s failed while writing %s", "query_id", "sink"
    )
    return _with_recent_signals(
        _watching(consumers, "upstream_failure", "source"),
        _build_signals(
            failed_producers.withColumnRenamed("seen_at", "ts"),
            "upstream_failure",
            "sink",
            failure_detail,
        ),
        lookback_seconds,
    )


def _likelihood_ratios(evidence: DataFrame, ended_runs: DataFrame) -> DataFrame:
    """Compute the Laplace-smoothed likelihood ratio (`score`) for each cause and grade."""

    def smoothed_rate(status: str) -> Column:
        has_status = col("status") == status
        return (count_if(has_status) + 1) / (
            ended_runs.agg(count_if(has_status)).scalar() + 2
        )

    return materialize(
        evidence.withColumn("grade", explode(sequence(lit(0), "grade")))
        .groupBy("cause", "grade")
        .agg((smoothed_rate("failed") / smoothed_rate("finished")).alias("score"))
    )
