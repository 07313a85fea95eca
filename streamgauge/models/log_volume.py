"""Hourly log volume forecasting based on daily seasonality."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds

from streamgauge.functions import clock
from streamgauge.operators import logs
from streamgauge.storage.workspace import materialize

HOURS_PER_DAY = 24

# Candidate smoothing weights, applied to each of the two adjacent hours.
SMOOTHING_CHOICES = (0.0, 0.1, 0.2, 0.3)


def forecast_volume(
    records: DataFrame, start: datetime, history_days: int = 7, horizon_days: int = 7
) -> DataFrame:
    """Return hourly forecast and actual record counts from `start`, which must be on the hour.

    Only records before `start` are used for training. Spark aggregates them to hourly counts, and
    the seasonal profile is fitted to those `24 * history_days` values.
    """
    history_start = start - timedelta(days=history_days)
    end = start + timedelta(days=horizon_days)
    start_hour = int(start.timestamp()) // clock.HOUR
    counts = materialize(
        logs.deduplicate_records(
            records.filter((col("ts") >= history_start) & (col("ts") < end)), "ts"
        )
        .groupBy(
            (clock.time_bucket_index("ts", clock.HOUR) - start_hour).alias(
                "hours_ahead"
            )
        )
        .count()
    )
    history = np.zeros(history_days * HOURS_PER_DAY)
    for hours_ahead, count in counts.filter("hours_ahead < 0").collect():
        history[hours_ahead] = count
    seasonality = fit_daily_seasonality(history.reshape(history_days, HOURS_PER_DAY))

    hours_ahead = col("hours_ahead")
    hours = records.sparkSession.range(horizon_days * HOURS_PER_DAY, numPartitions=1)
    return (
        hours.toDF("hours_ahead")
        .join(counts, "hours_ahead", "left")
        .select(
            timestamp_seconds((hours_ahead + start_hour) * clock.HOUR).alias(
                "hour_start"
            ),
            coalesce("count", lit(0)).alias("actual_records"),
            lit(seasonality.tolist())[hours_ahead % HOURS_PER_DAY].alias(
                "forecast_records"
            ),
        )
    )


def fit_daily_seasonality(counts: np.ndarray) -> np.ndarray:
    """Estimate the expected count for each hour of the day from a (days, hours) matrix.

    Sessions are few and long, so raw hourly means are noisy. Smoothing over adjacent hours helps,
    unless jobs run at fixed times. The smoothing weight is selected by leave-one-day-out
    cross-validation.
    """
    leave_one_out_means = (counts.sum(axis=0) - counts) / max(len(counts) - 1, 1)
    best_weight = min(
        SMOOTHING_CHOICES,
        key=lambda w: np.abs(_smooth(leave_one_out_means, w) - counts).mean(),
    )
    return _smooth(counts.mean(axis=0), best_weight)


def _smooth(values: np.ndarray, weight: float) -> np.ndarray:
    neighbour_sum = np.roll(values, 1, axis=-1) + np.roll(values, -1, axis=-1)
    return (1 - 2 * weight) * values + weight * neighbour_sum
