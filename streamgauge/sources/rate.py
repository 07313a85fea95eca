"""A rate source stream for testing monitoring without input data."""

from pyspark.sql import DataFrame, SparkSession

DEFAULT_ROWS_PER_SECOND = 100


def counting_stream(
    spark: SparkSession, rows_per_second: int = DEFAULT_ROWS_PER_SECOND
) -> DataFrame:
    """Return an unbounded stream of `value` 0, 1, 2, ..., each with its generation `timestamp`."""
    return (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
