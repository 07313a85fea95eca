"""Per-query linear regression that predicts batch duration from input row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from streamgauge.operators import batches


def fit_durations(progress: DataFrame, min_batches: int = 10) -> DataFrame:
    """Fit each query's intercept (`overhead_ms`) and slope (`ms_per_row`) by ordinary least squares.

    The regression uses mergeable aggregates, so all queries are fitted in a single `groupBy`.
    """
    duration_col = "batch_duration"
    size_col = "num_input_rows"
    durations_vary = F.min(duration_col) < F.max(duration_col)
    return (
        batches.deduplicate(progress, "query_id", duration_col, size_col)
        .groupBy("query_id")
        .agg(
            count("*").alias("batches"),
            regr_intercept(duration_col, size_col).alias("overhead_ms"),
            regr_slope(duration_col, size_col).alias("ms_per_row"),
            when(durations_vary, regr_r2(duration_col, size_col)).alias("r_squared"),
            (F.min(size_col) < F.max(size_col)).alias("sizes_vary"),
        )
        .filter((col("batches") >= min_batches) & col("sizes_vary"))
        .drop("sizes_vary")
    )
