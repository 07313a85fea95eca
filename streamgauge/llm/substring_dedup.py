"""Exact substring deduplication by counting word windows in minimiser buckets.

A window's minimiser is the smallest hash of its word n-grams, so identical windows have the same
minimiser and land in the same bucket. Consecutive windows usually share a minimiser and are
shuffled as one string, a super-k-mer (Deorowicz et al., "KMC 2", 2015). This keeps the shuffle at
about three times the text size, whereas individual windows would multiply it by the window width.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from streamgauge.llm.arrays import (
    to_list_array,
    runs,
    window_hashes,
    sliding_window_min,
)
from streamgauge.llm.steps import store
from streamgauge.llm.tables import deduplicate_by_key
from streamgauge.llm.tasks import (
    Batches,
    map_partitions,
    map_texts,
    repartition_if_few_files,
    shuffle_partition_count,
    text_batches,
)
from streamgauge.llm.words import Words

MINIMISER_WORDS = 4

# Target number of words per bucket. Each bucket is counted in memory by a single task.
BUCKET_WORDS = 800_000

# The skew threshold scales with the corpus so that at most this many minimisers are broadcast.
MAX_SKEWED_MINIMISERS = 2**22

_MAX_TRACKED_WINDOWS = 100_000

# A run of consecutive windows in a document. Known duplicates are shuffled without their text.
_RUN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("first", "<i4"), ("windows", "<i4"), ("repeats", "?")]
)

_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint, text string,
    removed array<struct<first: bigint, beyond: bigint>>"""


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, skew_threshold: int = 50_000
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared byte for byte. All occurrences are removed,
    including repeats within a document. Returns `doc_id`, `n_words`, `n_removed`, `text` (the
    remaining words joined by single spaces) and `removed` (zero-based word index ranges).

    A minimiser that would add more than `skew_threshold` words to its bucket, such as one from
    boilerplate, is treated as skewed: its windows are partitioned by their own hash instead.
    Skew handling and map-side duplicate counting only redistribute work; results are unaffected.

    Null text has no words. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if window_words < 2:
        raise ValueError("a window needs two words at least")
    spark = docs.sparkSession
    docs = repartition_if_few_files(
        deduplicate_by_key(docs, "doc_id", "text"), "doc_id"
    )
    buckets, skewed = _plan_buckets(docs, window_words, skew_threshold)
    partition = partial(
        _partition_windows, window_words, buckets, spark.sparkContext.broadcast(skewed)
    )
    spans = (
        map_partitions(docs, partition, "bucket bigint, runs binary, packed binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_rows: _find_repeated_spans(bucket_rows, window_words),
            "doc_id bigint, first int, beyond int",
        )
        .groupBy("doc_id")
        .agg(
            collect_list("first").alias("firsts"),
            collect_list("beyond").alias("beyonds"),
        )
    )
    return map_texts(
        docs.join(store(spans).rows, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA
    )


def first_occurrences(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's first occurrence. Whitespace must be normalised.

    Windows are sorted by hash, and matches are then verified byte for byte, one run at a time.
    On a hash collision, the sort is retried with a new seed.
    """
    for seed in count():
        hashes = window_hashes(words.hashes(seed), width)[starts]
        order = np.argsort(hashes)
        group_starts, group_sizes = runs(np.arange(len(order)), hashes[order])
        first_indices = np.empty_like(order)
        first_indices[order] = np.repeat(
            np.minimum.reduceat(order, group_starts), group_sizes
        )
        is_duplicate = first_indices != np.arange(len(first_indices))
        duplicates = starts[is_duplicate]
        originals = starts[first_indices[is_duplicate]]
        run_starts, lengths = runs(duplicates, duplicates - originals)
        run_words = lengths + width - 1
        if words.slices(duplicates[run_starts], run_words) == words.slices(
            originals[run_starts], run_words
        ):
            return first_indices


def _plan_buckets(
    docs: DataFrame, width: int, skew_threshold: int
) -> tuple[int, np.ndarray]:
    """Return the bucket count for the corpus and a sorted array of its skewed minimisers."""
    compute_loads = partial(_minimiser_loads, width)
    loads = store(map_texts(docs, compute_loads, "minimiser bigint, words bigint")).rows
    total_words = loads.agg(F.sum("words")).first()[0] or 0
    skewed = (
        loads.groupBy("minimiser")
        .agg(F.sum("words").alias("words"))
        .filter(
            col("words") > max(skew_threshold, total_words // MAX_SKEWED_MINIMISERS)
        )
    )
    buckets = max(
        4 * shuffle_partition_count(docs.sparkSession), total_words // BUCKET_WORDS
    )
    return buckets, np.sort(
        skewed.select("minimiser").toArrow()["minimiser"].to_numpy()
    )


def _minimisers(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    ngram_size = min(MINIMISER_WORDS, width)
    minima = sliding_window_min(
        window_hashes(words.hashes(), ngram_size), width - ngram_size + 1
    )
    return minima[starts].view(np.int64)


def _minimiser_loads(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.split(batch["text"])
    starts = words.window_starts(width)
    minimisers = _minimisers(words, starts, width)
    run_starts, lengths = runs(starts, minimisers)
    return pa.record_batch(
        {"minimiser": minimisers[run_starts], "words": lengths + width - 1}
    )


def _partition_windows(
    width: int, buckets: int, crowded: Broadcast, batches: Batches
) -> Batches:
    """Count windows within each batch and emit each distinct window to its bucket."""
    emit_counts: dict[bytes, int] = {}
    for batch in text_batches(batches):
        words = Words.split(Words.split(batch["text"]).joined())
        starts = words.window_starts(width)
        first_indices = first_occurrences(words, starts, width)
        is_repeated = np.bincount(first_indices)[first_indices] > 1
        should_emit = first_indices == np.arange(len(first_indices))
        keys = _minimisers(words, starts, width)
        skewed = np.flatnonzero(_is_skewed(keys, starts, crowded.value) & should_emit)
        if len(skewed):
            keys[skewed] = window_hashes(words.hashes(), width)[starts[skewed]].view(
                np.int64
            )
            redundant = skewed[
                _already_emitted_twice(words.slices(starts[skewed], width), emit_counts)
            ]
            is_repeated[redundant], should_emit[redundant] = True, False

        doc_ids = batch["doc_id"].to_numpy()
        run_starts, lengths = runs(starts[is_repeated])
        repeated_runs = _build_run_metadata(
            words, doc_ids, starts[is_repeated][run_starts], lengths, repeats=True
        )
        starts = starts[should_emit]
        keys = keys[should_emit]
        run_starts, lengths = runs(starts, keys)
        candidate_runs = _build_run_metadata(
            words, doc_ids, starts[run_starts], lengths, repeats=False
        )
        yield _pack_bucket_rows(
            np.concatenate((keys[run_starts], repeated_runs["doc_id"])) % buckets,
            np.concatenate((candidate_runs, repeated_runs)),
            words.slices(starts[run_starts], lengths + width - 1)
            + [b""] * len(repeated_runs),
        )


def _is_skewed(
    minimisers: np.ndarray, starts: np.ndarray, crowded: np.ndarray
) -> np.ndarray:
    run_starts, lengths = runs(starts, minimisers)
    left, right = (
        np.searchsorted(crowded, minimisers[run_starts], side)
        for side in ("left", "right")
    )
    return np.repeat(left < right, lengths)


def _already_emitted_twice(
    windows: list[bytes], emit_counts: dict[bytes, int]
) -> np.ndarray:
    """Flag windows this task has already emitted twice, enough for their bucket to see a repeat."""
    if len(emit_counts) > _MAX_TRACKED_WINDOWS:
        emit_counts.clear()
    previous_counts = [emit_counts.get(window, 0) for window in windows]
    emit_counts.update((window, n + 1) for window, n in zip(windows, previous_counts))
    return np.array(previous_counts) >= 2


def _build_run_metadata(
    words: Words,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    repeats: bool,
) -> np.ndarray:
    doc_indices = words.owners(starts)
    fields = (
        doc_ids[doc_indices],
        starts - words.bounds[doc_indices],
        lengths,
        np.full(len(starts), repeats),
    )
    return np.asarray(np.rec.fromarrays(fields, _RUN_DTYPE))


def _pack_bucket_rows(
    buckets: np.ndarray, metadata: np.ndarray, texts: list[bytes]
) -> pa.RecordBatch:
    """Pack run metadata and compressed run texts into one row per bucket."""
    order = np.argsort(buckets, kind="stable")
    bucket_starts, sizes = runs(np.arange(len(order)), buckets[order])
    metadata, texts = metadata[order], [texts[i] for i in order.tolist()]
    parts = list(map(slice, bucket_starts.tolist(), (bucket_starts + sizes).tolist()))
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]],
            "runs": pa.array([metadata[part].tobytes() for part in parts], pa.binary()),
            "packed": pa.array(
                [compress(b"\n".join(texts[part])) for part in parts], pa.binary()
            ),
        }
    )


def _find_repeated_spans(bucket_rows: pa.Table, width: int) -> pa.Table:
    """Return the word spans covered by the repeated windows in one bucket."""
    metadata = np.frombuffer(b"".join(bucket_rows["runs"].to_pylist()), _RUN_DTYPE)
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, bucket_rows["packed"].to_pylist()
    )
    words = Words.split(
        pa.array(b"\n".join(decompressed).split(b"\n"), pa.large_binary())
    )
    starts = words.window_starts(width)
    first_indices = first_occurrences(words, starts, width)
    repeated_starts = starts[np.bincount(first_indices)[first_indices] > 1]
    metadata_indices = words.owners(repeated_starts)
    run_starts, lengths = runs(repeated_starts, metadata_indices)
    repeated_runs = metadata[metadata_indices[run_starts]]
    repeated_runs["first"] += (
        repeated_starts[run_starts] - words.bounds[metadata_indices[run_starts]]
    )
    repeated_runs["windows"] = lengths
    spans = np.concatenate((repeated_runs, metadata[metadata["repeats"]]))
    start = spans["first"].copy()
    n_windows = spans["windows"]
    return pa.table(
        {
            "doc_id": spans["doc_id"].copy(),
            "first": start,
            "beyond": start + n_windows + (width - 1),
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.split(batch["text"])

    def count_boundaries(column: pa.ListArray) -> np.ndarray:
        sizes = column.value_lengths().fill_null(0).to_numpy()
        positions = column.flatten().to_numpy() + np.repeat(words.bounds[:-1], sizes)
        return np.bincount(positions, minlength=len(words.starts) + 1)

    is_covered = (
        np.cumsum(
            count_boundaries(batch["firsts"]) - count_boundaries(batch["beyonds"])
        )[:-1]
        > 0
    )
    removed = np.flatnonzero(is_covered)
    doc_indices = words.owners(removed)
    run_starts, lengths = runs(removed, doc_indices)
    span_starts = removed[run_starts] - words.bounds[doc_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + lengths], ["first", "beyond"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(doc_indices, minlength=len(batch)),
            "text": words.joined(~is_covered),
            "removed": to_list_array(
                spans, np.searchsorted(removed[run_starts], words.bounds)
            ),
        }
    )
