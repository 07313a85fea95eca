"""Scratch folders on shared cluster storage, for results that must survive executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from streamgauge.storage.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """A place that no other run uses, inside the folder named by `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It then works in a temporary folder that
    goes away with the process.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        root = _local_root().name
    return Location(spark, root) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer an accurate size for planning later joins.
    """
    folder = new_folder(rows.sparkSession, "work")
    folder.write_rows(rows, *partition_cols)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect small aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_cols))
    return materialized_df, observation.get


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="streamgauge-", ignore_cleanup_errors=True
    )
