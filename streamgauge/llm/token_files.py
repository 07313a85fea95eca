"""Write a corpus as bit-packed token ids for a training data loader, and read it back."""

from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from streamgauge.llm.bit_packing import PackedReader, PackedWriter, bits_for
from streamgauge.llm.encoder import Encoder
from streamgauge.llm.shared_files import create_file, open_file
from streamgauge.llm.tasks import (
    Batches,
    map_partitions,
    shuffle_partition_count,
    text_batches,
)
from streamgauge.storage.files import Location

MANIFEST_SCHEMA = "file string, documents bigint, tokens bigint, start bigint"

_IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, folder: Location, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids in ascending `doc_id` order.

    Creates `folder` with one `bit_packing` file per range partition and a Parquet `manifest`
    table that records each file's start offset in the global token stream.
    Null text is treated as empty, and rows with a null id are dropped. Rows with duplicate ids are
    all written, ordered by text hash, because a data mix repeats documents intentionally.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = bits_for(max(_get_encoder(definition).vocabulary_size, end_id + 1))
    folder.make_new_folder()
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .dropna(subset="doc_id")
        .withColumn("split", spark_partition_id())
        .withColumn("version", xxhash64("text"))
        .repartitionByRange(
            shuffle_partition_count(spark), "doc_id", "version", "split"
        )
        .sortWithinPartitions("doc_id", "version")
        .select("doc_id", "text")
    )
    write = partial(
        _write_file, folder.uri, spark.sparkContext.broadcast(definition), bits, end_id
    )
    files = map_partitions(
        sorted_docs, write, "file string, documents bigint, tokens bigint"
    )
    start = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    (folder / "manifest").write_rows(files.withColumn("start", start))


def read_token_files(folder: Location) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
    """
    spark = folder.spark
    files = spark.read.schema(MANIFEST_SCHEMA).parquet((folder / "manifest").path)
    return map_partitions(
        files.repartitionByRange(shuffle_partition_count(spark), "file"),
        partial(_read_files, folder.uri),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per worker so that tasks share its cache."""
    return Encoder(definition)


def _write_file(
    folder_uri: str, definition: Broadcast, bits: int, end_id: int, batches: Batches
) -> Batches:
    batches = text_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _get_encoder(definition.value)
    name = f"part-{TaskContext.get().partitionId():08d}.tok"
    with create_file(f"{folder_uri}/{name}") as stream:
        writer = PackedWriter(stream, bits)
        for batch in chain([first_batch], batches):
            writer.append(
                batch["doc_id"].to_numpy(), *encoder.encode(batch["text"], end_id)
            )
        writer.finish()
    yield pa.record_batch(
        {"file": [name], "documents": [writer.documents], "tokens": [writer.tokens]}
    )


def _read_files(folder_uri: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder_uri}/{entry['file']}") as file:
            reader = PackedReader(file)
            _, starts = np.unique(
                reader.bounds[:-1] // _IDS_PER_BATCH, return_index=True
            )
            for start, end in zip(starts, [*starts[1:], len(reader.doc_ids)]):
                bounds = reader.bounds[start : end + 1]
                ids = np.split(
                    reader.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": pa.array(
                            [doc_tokens.tobytes() for doc_tokens in ids], pa.binary()
                        ),
                    }
                )
