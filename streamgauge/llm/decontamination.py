"""Detect benchmark contamination: documents containing exact or lightly edited benchmark items."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from streamgauge.llm.arrays import lengths_to_offsets, concat_ranges, window_hashes
from streamgauge.llm.cgk import Walks, WindowTable, find_closest_substring
from streamgauge.llm.steps import store
from streamgauge.llm.tasks import map_texts, repartition_if_few_files
from streamgauge.llm.words import Words

# Items are bucketed by length in powers of this ratio. Each bucket uses one window width.
_WIDTH_RATIO = 1.3

# Per-item overhead of the index keys when sizing blocks, in equivalent bytes of text.
_BYTES_PER_ITEM = 200

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item_id", "edits", "end_word"], pa.int64())
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.95,
    min_words: int = 5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `edits` and `end_word` for each item found in a document.

    Words are case-insensitive runs of letters and digits. A document span matches an item if their
    word-level edit distance is at most `edit_share` of the item's length. Item-sized windows are
    embedded and hashed (see `cgk`) with enough repetitions to reach `recall` at the maximum edit
    distance. Recall is higher for closer matches, and exact matches are always found. Every match
    is verified. The closest one is reported, with its exclusive end offset in words.

    The benchmark is indexed in blocks of about `block_bytes`, each requiring one shuffle-free pass
    over the documents. Null texts never match. Items shorter than `min_words` are skipped because
    they would match everywhere. Rows are searched independently, regardless of their ids.
    """
    if not (0 <= edit_share <= 0.3 and 0 < recall < 1 and min_words >= 2):
        raise ValueError(
            "expected edit_share from 0 to 0.3, recall below 1 and min_words from 2"
        )
    spark = docs.sparkSession
    docs = repartition_if_few_files(
        docs.select(col("doc_id").cast("bigint"), "text"), "doc_id"
    )
    items = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = ceil(total_bytes / block_bytes)
    schema = ", ".join(f"{name} bigint" for name in _MATCH_SCHEMA.names)

    def find_block_matches(block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        index = spark.sparkContext.broadcast(
            ItemIndex(block_items, edit_share, recall, min_words)
        )
        matches = store(map_texts(docs, partial(_search, index), schema)).rows
        index.unpersist()
        return matches

    return reduce(DataFrame.union, map(find_block_matches, range(n_blocks)))


class ItemIndex:
    """A hash index over one block of benchmark items, for approximate substring search."""

    def __init__(
        self, items: pa.Table, edit_share: float, recall: float, min_words: int
    ):
        words = Words.folded(items["text"].combine_chunks())
        self._item_ids = items["item_id"].to_pylist()
        self._bounds = words.bounds
        self._hashes = words.hashes()
        self._max_edits = np.floor(words.counts * edit_share + 1e-9).astype(int)
        self._known_pairs = np.zeros(
            2 ** (16 * len(self._hashes) + 2**16).bit_length(), bool
        )
        self._known_pairs[self._pair_cells(self._hashes)] = True
        length_buckets = defaultdict(list)
        for item in np.flatnonzero(words.counts >= min_words):
            length = words.bounds[item + 1] - words.bounds[item]
            length_buckets[floor(log(length, _WIDTH_RATIO))].append(item)
        self._classes = []
        for bucket in map(np.array, length_buckets.values()):
            width = int(words.counts[bucket].min())
            max_edits = int(self._max_edits[bucket].max())
            walks = Walks.for_recall(
                width, min(max_edits, ceil(width * edit_share)), recall
            )
            table = WindowTable(
                walks, self._hashes[words.bounds[bucket, None] + np.arange(width)]
            )
            self._classes.append((bucket, max_edits, walks, table))

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the benchmark matches in a batch with `doc_id` and `text` columns."""
        words = Words.folded(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        hashes, closest = words.hashes(), {}
        for doc, item, start, stop in self._stretches(words, hashes):
            pattern = self._hashes[self._bounds[item] : self._bounds[item + 1]]
            edits, match_end = find_closest_substring(
                pattern.tolist(), hashes[start:stop].tolist()
            )
            if edits < closest.get((doc, item), [self._max_edits[item] + 1])[0]:
                closest[doc, item] = edits, start + match_end - words.bounds[doc]
        rows = [
            (doc_ids[doc], self._item_ids[item], *hit)
            for (doc, item), hit in closest.items()
        ]
        records = [dict(zip(_MATCH_SCHEMA.names, row)) for row in rows]
        return pa.RecordBatch.from_pylist(records, _MATCH_SCHEMA)

    def _pair_cells(self, hashes: np.ndarray) -> np.ndarray:
        return window_hashes(hashes, 2).view(np.int64) & (len(self._known_pairs) - 1)

    def _stretches(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return a candidate span (document, item, start, stop) per cluster of hash collisions."""
        hits = np.unique(
            np.concatenate([np.empty(0, np.int64), *self._collisions(hashes)])
        )
        items, positions = np.divmod(hits, 2**32)
        docs = words.owners(positions)
        margin = 2 * self._max_edits[items]
        starts = np.maximum(positions - margin, words.bounds[docs])
        stops = np.minimum(
            positions + np.diff(self._bounds)[items] + margin, words.bounds[docs + 1]
        )
        is_new_span = np.ones(len(hits), bool)
        is_new_span[1:] = (items[1:] != items[:-1]) | (starts[1:] >= stops[:-1])
        columns = (
            docs[is_new_span],
            items[is_new_span],
            starts[is_new_span],
            stops[np.roll(is_new_span, -1)],
        )
        return zip(*(column.tolist() for column in columns))

    def _collisions(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield `item << 32 | window start` for windows that share a hash key with an item.

        An edit changes at most two word bigrams, so windows with too few benchmark bigrams cannot
        match and are filtered out before embedding.
        """
        max_width = max((walks.width for _, _, walks, _ in self._classes), default=1)
        padded = np.pad(hashes, (0, max_width))
        cum_hits = lengths_to_offsets(
            self._known_pairs[self._pair_cells(padded)]
        ).astype(np.int32)
        for bucket, max_edits, walks, table in self._classes:
            n_bigrams = walks.width - 1
            is_candidate = (
                cum_hits[n_bigrams : n_bigrams + len(hashes)] - cum_hits[: len(hashes)]
                >= n_bigrams - 2 * max_edits
            )
            starts = np.flatnonzero(is_candidate)
            for offset in range(0, len(starts), walks.batch_windows):
                chunk = starts[offset : offset + walks.batch_windows]
                windows = padded[concat_ranges(chunk, np.full(len(chunk), walks.width))]
                query_idx, table_idx = table.collisions(windows.reshape(len(chunk), -1))
                yield bucket[table_idx] << 32 | chunk[query_idx]


def _search(index: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    return index.value.search(batch)
