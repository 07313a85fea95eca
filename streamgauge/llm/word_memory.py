"""Cache the token ids of words in flat arrays, using about 50 bytes per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_REMEMBERED_BYTES = 48 * 2**20

# Per-entry overhead: hash, row index, usage count and two offsets.
_ENTRY_BYTES = 24


class WordCache:
    """A least-frequently-used (LFU) cache of token ids that calls `encode` only on misses."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.int32)
        self._sorted_hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def ids_of(self, words: pa.Array, hashes: np.ndarray) -> pa.ListArray:
        """Return the token ids of `words`, which must be distinct.

        Entries are looked up by hash, then compared by word to guard against hash collisions.
        """
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        positions = np.searchsorted(self._sorted_hashes, hashes)
        hits = np.flatnonzero(positions < len(self._rows))
        hits = hits[self._sorted_hashes[positions[hits]] == hashes[hits]]
        is_match = pc.equal(
            self._words.take(self._rows[positions[hits]]), words.take(sort_order[hits])
        )
        hits = hits[is_match.to_numpy(zero_copy_only=False)]
        misses = np.delete(np.arange(len(words)), hits)

        row_indices = np.empty(len(words), np.int32)
        row_indices[sort_order[hits]] = self._rows[positions[hits]]
        row_indices[sort_order[misses]] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._append(words.take(sort_order[misses]))
            self._sorted_hashes = np.insert(
                self._sorted_hashes, positions[misses], hashes[misses]
            )
            self._rows = np.insert(
                self._rows, positions[misses], row_indices[sort_order[misses]]
            )
        self._uses[row_indices] += 1
        token_ids = self._ids.take(row_indices)
        if self._bytes() > MAX_REMEMBERED_BYTES:
            self._keep_most_used()
        return token_ids

    def _append(self, words: pa.Array) -> None:
        self._ids = pa.concat_arrays([self._ids, self._encode(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.pad(self._uses, (0, len(words)))

    def _bytes(self) -> int:
        arrays = (self._words, self._ids, self._uses, self._sorted_hashes, self._rows)
        return sum(array.nbytes for array in arrays)

    def _keep_most_used(self) -> None:
        """Evict the least frequently used words until the cache fits in half its memory limit.

        Usage counts are then halved so that new words can compete with older entries.
        """
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
        )
        usage_order = np.argsort(-self._uses, kind="stable")
        keep_mask = np.zeros(len(usage_order), bool)
        keep_mask[usage_order] = (
            np.cumsum(sizes[usage_order] + _ENTRY_BYTES) <= MAX_REMEMBERED_BYTES // 2
        )
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask] // 2
        index_mask = keep_mask[self._rows]
        self._sorted_hashes = self._sorted_hashes[index_mask]
        self._rows = np.cumsum(keep_mask, dtype=np.int32)[self._rows[index_mask]] - 1
