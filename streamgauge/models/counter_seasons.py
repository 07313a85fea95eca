"""Fit seasonal baselines per counter and hour of day, and flag anomalous samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from streamgauge.functions.clock import hour_of_day
from streamgauge.operators.joins import lookup

_SEASONAL_KEYS = ["counter_name", "hour_of_day"]


def fit_baselines(valid_samples: DataFrame, min_samples: int = 10) -> DataFrame:
    """Compute the mean and standard deviation per counter and UTC hour of day, across computers."""
    return (
        valid_samples.withColumn("hour_of_day", hour_of_day("event_time"))
        .groupBy(*_SEASONAL_KEYS)
        .agg(
            count("*").alias("samples"),
            avg("counter_value").alias("mean"),
            F.min("counter_value").alias("lowest"),
            F.max("counter_value").alias("highest"),
            stddev_samp("counter_value").alias("spread"),
        )
        .filter(col("samples") >= min_samples)
        # Clamp the mean: a constant counter has zero variance, so any rounding error would flag it.
        .selectExpr(
            *_SEASONAL_KEYS,
            "least(greatest(mean, lowest), highest) as expected_value",
            "spread"
        )
    )


def flag_anomalies(
    valid_samples: DataFrame, baselines: DataFrame, z_threshold: float = 3
) -> DataFrame:
    """Add each sample's expected value, and flag those over `z_threshold` standard deviations away."""
    samples_with_hour = valid_samples.withColumn(
        "hour_of_day", hour_of_day("event_time")
    )
    abs_deviation = F.abs(col("counter_value") - col("expected_value"))
    return lookup(
        samples_with_hour, baselines, _SEASONAL_KEYS, spread_by=["sample_id"]
    ).select(
        "sample_id",
        "computer",
        "counter_name",
        "counter_value",
        "expected_value",
        "spread",
        (abs_deviation > z_threshold * col("spread")).alias("is_anomaly"),
    )
