"""Observed metrics that a streaming query reports with every micro-batch."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from streamgauge.operators.batches import METRIC_NAME


def count_and_mean(value_col: Column | str) -> dict[str, Column]:
    """Return the standard per-batch metrics: the row count and the mean of `value_col`."""
    return {"cnt": count("*"), "avg_value": avg(value_col)}


def observe_metrics(
    df: DataFrame, metrics: dict[str, Column], name: str = METRIC_NAME
) -> DataFrame:
    """Attach named aggregates to `df` as per-batch observed metrics, leaving its rows unchanged.

    Filters are not pushed down through an observation: placed before a filter it measures the
    input rows, and after it the rows that pass. Aggregates that need a shuffle, such as exact
    distinct counts, raise `ValueError` here, before the query starts.
    """
    try:
        return df.observe(
            name, *(metric.alias(field) for field, metric in metrics.items())
        )
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("INVALID_OBSERVED_METRICS"):
            raise
        raise ValueError(
            f"metric {name!r} can't be measured on running rows; use an approximate aggregate"
        ) from error
