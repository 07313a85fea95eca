"""Jobs that report on sessions and exporter delivery quality."""

from pyspark.sql import DataFrame, SparkSession

from streamgauge.operators import exporters, sessions
from streamgauge.sources.tables import read_table, read_tables


def user_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's result table name and detect name collisions.

    Characters other than ASCII letters and digits become underscores, and table names are
    case-insensitive, so users could overwrite each other's tables. Returns one row per user.
    """
    return sessions.find_table_name_collisions(
        read_table(spark, data_dir, "app_sessions")
    )


def telemetry_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exporter lag and duplicate deliveries per feed and day.

    Covers the log, progress and counter feeds. Use the results to size the late-data grace period
    and deduplication state retention of the streaming jobs.
    """
    feed_tables = ("log_records", "query_progress", "counter_samples")
    return exporters.compute_delivery_quality(
        *read_tables(spark, data_dir, *feed_tables)
    )


def session_health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's health: its logs, runs, processed rows and uploads.

    Returns one row per session found in any table. Each table is deduplicated and aggregated
    separately, so join fan-out can't inflate the counts.
    """
    activity_tables = (
        "log_records",
        "run_starts",
        "run_ends",
        "query_progress",
        "metric_uploads",
    )
    return sessions.build_health_overview(
        *read_tables(spark, data_dir, "app_sessions", *activity_tables)
    )
