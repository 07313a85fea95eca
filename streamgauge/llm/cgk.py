"""Locality-sensitive hashing for the edit distance between windows of hashed words.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit determined by the step and symbol decides whether to
advance. Walks misaligned by an edit resynchronize, so a small edit distance gives a small Hamming
distance. Sampling a few steps of a walk then yields a hash on which similar sequences often collide.
"""

from collections.abc import Sequence

import numpy as np

from streamgauge.llm.arrays import concat_ranges

SAMPLED_STEPS = 4
KEYS_PER_WALK = 8

# A walk advances with probability 1/2 at each step, so it needs about two steps per symbol.
_STEPS_PER_SYMBOL = 2
_SYMBOLS_IN_MEMORY = 2**21
_RECALL_TRIALS = 500


class Walks:
    """Seeded random walks over fixed-width windows, and the steps sampled from each walk."""

    def __init__(self, width: int, count: int, seed: int = 0):
        rng = np.random.default_rng([seed, width])
        steps = _STEPS_PER_SYMBOL * width
        self.width, self.count = width, count
        self._coins = rng.integers(
            2**64, size=(steps, count, 1), dtype=np.uint64
        ) | np.uint64(1)
        shape = SAMPLED_STEPS, count * KEYS_PER_WALK
        self._factors = rng.integers(
            2**64, size=(*shape, 1), dtype=np.uint64
        ) | np.uint64(1)
        # Use stratified sampling over a span of the walk so that samples cover different symbols.
        spans = rng.uniform(min(steps, 4 * SAMPLED_STEPS), steps, shape[1])
        fractions = (
            np.arange(SAMPLED_STEPS)[:, None] + rng.random(shape)
        ) / SAMPLED_STEPS
        self._sampled = (rng.uniform(0, steps - spans) + fractions * spans).astype(int)

    @classmethod
    def for_recall(cls, width: int, num_edits: int, recall: float) -> "Walks":
        """Create enough walks to reach the target recall on windows with `num_edits` random edits."""
        rng = np.random.default_rng([width, num_edits])
        windows = rng.integers(1, 2**64, (_RECALL_TRIALS, width + num_edits), np.uint64)
        edited = np.array(
            [_apply_random_edits(window, width, num_edits, rng) for window in windows],
            np.uint64,
        )
        walks = cls(width, 2)
        while (walks.keys(windows[:, :width]) == walks.keys(edited)).any(
            axis=0
        ).mean() < recall:
            walks = cls(width, walks.count * 3 // 2)
        return walks

    @property
    def batch_windows(self) -> int:
        """Number of windows to embed per batch."""
        return max(1, _SYMBOLS_IN_MEMORY // self._coins.size)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the symbol for each (step, walk, window), or 0 past the end of the window."""
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(np.arange(len(windows)) * (self.width + 1), (self.count, 1))
        embedded = np.empty((len(self._coins), *positions.shape), np.uint64)
        for step, multipliers in enumerate(self._coins):
            embedded[step] = symbols[positions]
            positions += (embedded[step] * multipliers >> np.uint64(63)).view(np.int64)
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute all LSH keys for the windows, with one column per window."""
        walk_ids = np.arange(self._sampled.shape[1]) // KEYS_PER_WALK
        batches = np.split(
            windows, range(self.batch_windows, len(windows), self.batch_windows)
        )
        samples = (self.embed(batch)[self._sampled, walk_ids] for batch in batches)
        return np.hstack([(sample * self._factors).sum(axis=0) for sample in samples])


class WindowTable:
    """LSH index of windows, used to look up candidate matches for query windows."""

    def __init__(self, walks: Walks, windows: np.ndarray):
        keys = walks.keys(windows).ravel()
        order = np.argsort(keys)
        self._walks, self._keys = walks, keys[order]
        self._owners = (order % len(windows)).astype(np.int32)

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the distinct (query, stored) window pairs that share a key."""
        keys = self._walks.keys(windows).ravel()
        starts = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys.take(starts, mode="clip") == keys)
        counts = np.searchsorted(self._keys, keys[hits], "right") - starts[hits]
        query_indices = np.repeat(hits % len(windows), counts)
        stored_indices = self._owners[concat_ranges(starts[hits], counts)]
        return np.divmod(np.unique(query_indices << 32 | stored_indices), 2**32)


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of `text` closest to `pattern`.

    Uses Myers' bit-parallel algorithm (1999), which encodes each column of the edit distance matrix
    as bit vectors of positive and negative vertical deltas (`vp`, `vn`). `hp` and `hn` hold the
    horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    last_bit = len(pattern) - 1
    vp = full_mask = 2**distance - 1
    vn, best = 0, (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _apply_random_edits(
    window: np.ndarray, width: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return the first `width` symbols after random insertions, deletions and substitutions."""
    symbols = window.tolist()
    for position, op in zip(
        rng.integers(width, size=num_edits), rng.integers(3, size=num_edits)
    ):
        symbols[position : position + (op > 0)] = [int(rng.integers(1, 2**63))] * int(
            op < 2
        )
    return symbols[:width]
