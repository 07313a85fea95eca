"""Exporter delivery metrics: telemetry lag and duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit

from streamgauge.functions import clock
from streamgauge.operators import counters
from streamgauge.operators.joins import union_by_name


def compute_delivery_quality(
    log_records: DataFrame,
    progress: DataFrame,
    samples: DataFrame,
    late_after_seconds: int = 10 * clock.MINUTE,
) -> DataFrame:
    """Compute record counts, duplicate counts and lag per feed and export date.

    Lag is the delay between event time and export time, which a grace period or watermark must
    allow for. It is null for samples without a parseable timestamp.
    """
    deliveries = union_by_name(
        _aggregate_deliveries("logs", log_records, ["record_id"], "ts"),
        _aggregate_deliveries("progress", progress, ["run_id", "batch_id"], "ts"),
        _aggregate_deliveries(
            "counters",
            counters.flatten_samples(samples, "exported_at"),
            ["sample_id"],
            "event_time",
        ),
    )
    return deliveries.groupBy("feed", "export_date").agg(
        count("*").alias("records"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        count_if(isnull("lag")).alias("undated_records"),
        count_if(col("lag") > late_after_seconds).alias("late_records"),
        avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def _aggregate_deliveries(
    feed: str, df: DataFrame, key_columns: list[str], ts_column: str
) -> DataFrame:
    """Return one row per record in the feed, with its `export_date`, `lag` and delivery `count`."""
    return (
        df.groupBy(
            *key_columns,
            clock.utc_date("exported_at").alias("export_date"),
            clock.seconds_between(ts_column, "exported_at").alias("lag"),
        )
        .count()
        .select(lit(feed).alias("feed"), "export_date", "lag", "count")
    )
