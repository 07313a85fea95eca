"""Run NumPy and Arrow code inside Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import streamgauge
from streamgauge.storage.sizing import repartition_if_small
from streamgauge.storage.workspace import new_folder

# Processing a text batch allocates roughly 30 times its size in arrays.
TEXT_BYTES_PER_BATCH = 3 * 2**20

# Spark's default batches of up to 64 MB would be held both off-heap and in the Python worker.
_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `work` with `mapInArrow`, even on executors that don't have this library installed."""
    prepare_session(rows.sparkSession)
    return rows.mapInArrow(partial(_run_and_release_memory, work), schema)


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `work` to batches of whole rows that hold a few megabytes of `text` each."""
    return map_partitions(
        rows, lambda batches: map(work, text_batches(batches)), schema
    )


def text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that none exceeds `TEXT_BYTES_PER_BATCH` by more than one text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        batch_indices = (np.cumsum(sizes) - sizes) // TEXT_BYTES_PER_BATCH
        _, starts, counts = np.unique(
            batch_indices, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_few_files(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` only if the table is small and has too few files to use all cores."""
    has_few_files = (
        len(rows.inputFiles()) < rows.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_if_small(rows, key) if has_few_files else rows


@cache
def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, 2 * TEXT_BYTES_PER_BATCH)
    _ship_library(spark)


def _run_and_release_memory(
    work: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run `work`, then free unused Arrow memory so reused workers don't retain their peak usage."""
    yield from work(batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Zip the library to shared storage and add it to the executors' import path."""
    package = Path(streamgauge.__file__).parent
    if not package.is_dir():
        return  # Already imported from an archive submitted with the application.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for file in package.rglob("*.py"):
            archive.writestr(
                file.relative_to(package.parent).as_posix(), file.read_bytes()
            )
    folder = new_folder(spark, "code")
    target = folder / f"{folder.name}.zip"
    target.publish_bytes(content.getvalue())
    spark.sparkContext.addPyFile(target.uri)
