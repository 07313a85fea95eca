"""Approximate aggregations that keep a fixed-size sketch per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from streamgauge.functions import clock
from streamgauge.functions.conventions import dimension, is_error
from streamgauge.operators import batches
from streamgauge.operators.joins import is_frequent_key_candidate
from streamgauge.storage.sizing import MAX_SKETCHES
from streamgauge.storage.workspace import materialize

# Distinct counts use 2^14 registers or entries, for a standard error of 0.8 percent.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def estimate_latency_percentiles(
    progress: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate batch-duration percentiles per query name and across all queries."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("batch_duration", fractions, PERCENTILE_ACCURACY)
    columns = {
        f"p{percentile}_ms": estimates[i] for i, percentile in enumerate(percentiles)
    }
    return (
        batches.deduplicate(progress, "query_name", "batch_duration")
        .rollup("query_name")
        .agg(
            when(grouping("query_name") == 1, "all").otherwise("name").alias("scope"),
            count("*").alias("batches"),
            *(estimate.alias(name) for name, estimate in columns.items()),
        )
        .select("scope", "query_name", "batches", *columns)
    )


def estimate_dimension_cardinality(records: DataFrame) -> DataFrame:
    """Return the entry count and approximate distinct value count for each dimension.

    The sketch keeps the smallest hashes, so row order and duplicates don't affect the estimate.
    """
    # Sketches ignore empty strings, so hash the values first to count them too.
    value_hash = when(isnotnull("value"), xxhash64("value"))
    return (
        records.select(explode("dimensions").alias("dimension_key", "value"))
        .coalesce(MAX_SKETCHES)
        .groupBy("dimension_key")
        .agg(
            count("*").alias("entries"),
            count_if(isnull("value")).alias("null_entries"),
            theta_sketch_estimate(theta_sketch_agg(value_hash, SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )
    )


def find_frequent_messages(records: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return messages that make up at least `min_share` of non-null messages, with their counts.

    A frequency sketch over the message hashes yields a bounded set of candidates. A second scan
    counts only those, which avoids shuffling the many rare and long messages.
    """
    messages = records.filter("message is not null")
    is_candidate = is_frequent_key_candidate(messages, ["message"], min_share)
    # Non-candidates fall into a single null group, so they still count toward the total.
    counts = materialize(
        messages.groupBy(when(is_candidate, col("message")).alias("message")).agg(
            count("*").alias("estimated_count")
        )
    )
    total = counts.agg(F.sum("estimated_count")).scalar()
    return counts.filter(
        isnotnull("message") & (col("estimated_count") >= min_share * total)
    )


def estimate_active_sessions(records: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct sessions per notebook for each day and its trailing window.

    Builds one sketch per notebook and day, then merges it into every window containing that day.
    """
    notebook = dimension("notebook_name").alias("notebook_name")
    daily_sketches = (
        records.filter("session_id is not null")
        .coalesce(MAX_SKETCHES)
        .groupBy(notebook, clock.utc_date("ts").alias("day"))
        .agg(
            theta_sketch_agg("session_id", SKETCH_BITS).alias("active"),
            theta_sketch_agg(when(is_error(), col("session_id")), SKETCH_BITS).alias(
                "hit"
            ),
        )
    )
    same_day_sessions = when(col("age") == 0, theta_sketch_estimate("active"))
    sketch_columns = {"sessions": "active", "error_sessions": "hit"}
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(trailing_days)))))
        .groupBy("notebook_name", date_add("day", "age").alias("log_date"))
        .agg(
            F.max(same_day_sessions).alias("sessions_1d"),
            *(
                theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS)).alias(
                    f"{name}_{trailing_days}d"
                )
                for name, sketch in sketch_columns.items()
            ),
        )
        .filter("sessions_1d is not null")
    )
