"""Outlier detection for observed batch metrics against a per-query baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    nullifzero,
    percentile_approx,
    try_divide,
)

from streamgauge.operators import batches
from streamgauge.operators.joins import lookup
from streamgauge.storage.workspace import materialize

# Convert median and mean absolute deviations to standard deviations, assuming normality.
MEDIAN_ABS_DEVIATION_SCALE = 1.4826
MEAN_ABS_DEVIATION_SCALE = 1.2533


def flag_outliers(
    progress: DataFrame,
    metric_name: str = batches.METRIC_NAME,
    z_threshold: float = 3.5,
    min_batches: int = 12,
) -> DataFrame:
    """Flag outlier batches by the robust z-score (`score`) of `avg_value` within each query.

    Scores use the median and the median absolute deviation (MAD), both robust to outliers. If the
    MAD is 0 because most values are identical, the mean absolute deviation is used instead. A
    batch is an outlier if its absolute score exceeds `z_threshold`. Scores are null for queries
    with a constant value or fewer than `min_batches` measured batches. Medians are approximate
    for large groups.
    """
    metrics = materialize(
        batches.observed_metrics(progress, metric_name).filter("avg_value is not null")
    )

    def join_query_stats(query_stats: DataFrame) -> DataFrame:
        return lookup(
            metrics, materialize(query_stats), ["query_id"], ["run_id", "batch_id"]
        )

    medians = (
        metrics.groupBy("query_id")
        .agg(
            percentile_approx("avg_value", 0.5).alias("usual_value"),
            count("*").alias("n"),
        )
        .filter(col("n") >= min_batches)
    )
    deviation = col("avg_value") - col("usual_value")
    scale = coalesce(
        nullifzero(percentile_approx(F.abs(deviation), 0.5))
        * MEDIAN_ABS_DEVIATION_SCALE,
        avg(F.abs(deviation)) * MEAN_ABS_DEVIATION_SCALE,
    )
    z_score = try_divide(deviation, "spread")
    baselines = (
        join_query_stats(medians)
        .groupBy("query_id", "usual_value")
        .agg(scale.alias("spread"))
    )
    return join_query_stats(baselines).select(
        *metrics.columns,
        "usual_value",
        z_score.alias("score"),
        (F.abs(z_score) > z_threshold).alias("is_outlier"),
    )
