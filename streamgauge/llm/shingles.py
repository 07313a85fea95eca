"""Build word shingle sets and the per-document profiles used by the set similarity join."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from streamgauge.llm.arrays import lengths_to_offsets, to_list_array, window_hashes
from streamgauge.llm.tasks import Batches, map_partitions, map_texts, text_batches
from streamgauge.llm.words import Words
from streamgauge.storage.sizing import MAX_SKETCHES, estimated_bytes

# Maximum number of hash buckets for shingle counts. Each bucket costs four bytes per task.
MAX_HASH_BUCKETS = 2**24

# Minimum prefix overlap between two similar sets, provided they have that many shingles.
MIN_SHARED_SHINGLES = 2

BITMAP_COLUMNS = ["bits_0", "bits_1", "bits_2", "bits_3"]

_BUCKETS_PER_SLICE = 2**12


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    bounds = words.bounds.tolist()
    return [
        (
            _sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else window_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(bounds, bounds[1:])
    ]


def build_set_profiles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build a compact profile of each document's shingle set.

    `size` is the shingle count and `fingerprint` is a 128-bit hash of the set. `prefix` holds the
    rarest shingles, and `list_lengths` estimates the total length of their posting lists. The
    bitmap stores the parity of the shingle count in each of 256 hash buckets.
    """
    counts = _count_shingles(docs, width)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(counts)
    profile = partial(
        _profile_batch, width, threshold, broadcast_counts, int(np.median(counts))
    )
    schema = "doc_id long, size int, fingerprint binary, prefix array<long>, list_lengths long"
    return map_texts(
        docs, profile, ", ".join([schema, *map("{} bigint".format, BITMAP_COLUMNS)])
    )


def build_full_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each `doc_id` with its sorted shingle hashes serialised as bytes in `shingles`."""
    return map_texts(
        docs, partial(_build_full_sets_batch, width), "doc_id bigint, shingles binary"
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def _hash_buckets(shingles: np.ndarray, cells: int) -> np.ndarray:
    return shingles.view(np.int64) & (cells - 1)


def _count_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sum shingle document frequencies per hash bucket, aggregating slices in parallel."""
    cells = min(
        MAX_HASH_BUCKETS,
        2 ** (estimated_bytes(docs) // 128 + _BUCKETS_PER_SLICE).bit_length(),
    )
    count = partial(_count_partition_shingles, width, cells)
    schema = "slice int, counts binary"
    slices = map_partitions(docs.select("text").coalesce(MAX_SKETCHES), count, schema)
    totals = slices.groupBy("slice").applyInArrow(_sum_slices, schema).toArrow()
    counts = np.zeros((cells // _BUCKETS_PER_SLICE, _BUCKETS_PER_SLICE), np.uint32)
    for row in totals.to_pylist():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return counts.ravel()


def _count_partition_shingles(width: int, cells: int, batches: Batches) -> Batches:
    counts = np.zeros(cells, np.uint32)
    for batch in text_batches(batches):
        shingles = np.concatenate(shingle_sets(batch["text"], width))
        np.add.at(counts, _hash_buckets(shingles, cells), np.uint32(1))
    if counts.any():
        slices = [part.tobytes() for part in counts.reshape(-1, _BUCKETS_PER_SLICE)]
        yield pa.record_batch(
            {"slice": np.arange(len(slices), dtype=np.int32), "counts": slices}
        )


def _sum_slices(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_BUCKETS_PER_SLICE, np.uint64)
    for batch in batches:
        for counts in batch["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint32)
    saturated = np.minimum(total, 2**32 - 1).astype(np.uint32)
    yield pa.record_batch(
        {"slice": pa.array([key[0]]), "counts": [saturated.tobytes()]}
    )


def _profile_batch(
    width: int,
    threshold: Fraction,
    counts: Broadcast,
    usual_count: int,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in sets], np.int32)
    prefixes, list_lengths = [], []
    for shingles in sets:
        frequencies = counts.value[_hash_buckets(shingles, len(counts.value))]
        prefix_length = (
            len(shingles) - ceil(threshold * len(shingles)) + MIN_SHARED_SHINGLES
        )
        rarest = np.argsort(frequencies, kind="stable")[:prefix_length]
        prefixes.append(shingles[rarest].view(np.int64))
        list_lengths.append(
            np.maximum(frequencies[rarest].astype(np.int64) - usual_count, 1).sum()
        )
    bit_indices = (np.concatenate(sets) >> np.uint64(56)).view(np.int64)
    doc_indices = np.repeat(np.arange(len(sets)), sizes)
    parities = (
        np.bincount(doc_indices * 256 + bit_indices, minlength=256 * len(sets)) & 1
    )
    bitmaps = np.packbits(parities).view(np.int64).reshape(len(sets), -1)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "prefix": to_list_array(
                np.concatenate(prefixes), lengths_to_offsets(list(map(len, prefixes)))
            ),
            "list_lengths": np.array(list_lengths, np.int64),
            **dict(zip(BITMAP_COLUMNS, np.ascontiguousarray(bitmaps.T))),
        }
    )


def _build_full_sets_batch(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = [shingles.tobytes() for shingles in shingle_sets(batch["text"], width)]
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "shingles": pa.array(sets, pa.binary())}
    )
