"""Spark sessions and their users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, when

from streamgauge.functions.conventions import is_error, result_table_name
from streamgauge.operators import batches, logs, runs
from streamgauge.operators.joins import lookup, union_by_name


def find_table_name_collisions(sessions: DataFrame) -> DataFrame:
    """Return each user's result table name and how many users share it (case-insensitive)."""
    users = (
        sessions.groupBy("user_name")
        .agg(count("*").alias("sessions"))
        .withColumn("table_name", result_table_name("user_name"))
        .withColumn("folded", lower("table_name"))
    )
    user_counts = users.groupBy("folded").agg(count("*").alias("users_sharing"))
    return lookup(users, user_counts, ["folded"], spread_by=["user_name"]).select(
        "user_name", "table_name", "sessions", "users_sharing"
    )


def build_health_overview(
    sessions: DataFrame,
    records: DataFrame,
    run_starts: DataFrame,
    run_ends: DataFrame,
    progress: DataFrame,
    uploads: DataFrame,
) -> DataFrame:
    """Summarize logs, runs, input rows and uploads for each session found in any input table."""
    activity = union_by_name(
        logs.deduplicate_records(
            records, "session_id", when(is_error(), col("ts")).alias("error_at")
        ),
        run_starts.selectExpr("session_id", "run_id as started_run").distinct(),
        runs.get_run_outcomes(run_ends, "session_id"),
        batches.deduplicate(progress, "session_id", "num_input_rows"),
        uploads.select("session_id", "upload_id").distinct(),
    )
    aggregates = {
        "log_count": count("record_id"),
        "error_count": count("error_at"),
        "last_error_at": F.max("error_at"),
        "runs_started": count("started_run"),
        "runs_failed": count_if(col("status") == "failed"),
        "input_rows": F.sum("num_input_rows"),
        "uploads": count("upload_id"),
    }
    return (
        activity.filter("session_id is not null")
        .groupBy("session_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(sessions, "session_id", "full")
        .select("session_id", "user_name", "notebook_name", *aggregates)
        .fillna(0)
    )
