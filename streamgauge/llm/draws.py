"""Deterministic sampling that each task can reproduce for its own shards without coordination."""

from collections.abc import Iterator

import numpy as np

from streamgauge.llm.arrays import concat_ranges, mix64

_FEISTEL_ROUNDS = 6


def split_quotas(
    quotas: np.ndarray, n_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in `shard_range` with the source and within-source index of its samples.

    Shards are bisected recursively, and the left half gets a multivariate hypergeometric sample
    of the counts. Shard sizes differ by at most one, and every quota is met exactly.
    """
    total = int(quotas.sum())

    def split_range(
        start: int, stop: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        if stop <= shard_range.start or start >= shard_range.stop:
            return
        if stop - start == 1:
            yield start, np.repeat(np.arange(len(counts)), counts), concat_ranges(
                offsets, counts
            )
            return
        mid = (start + stop) // 2
        left_size = total * mid // n_shards - total * start // n_shards
        rng = np.random.default_rng([seed, start, stop])
        left_counts = multivariate_hypergeometric(rng, counts, left_size)
        yield from split_range(start, mid, offsets, left_counts)
        yield from split_range(mid, stop, offsets + left_counts, counts - left_counts)

    return split_range(0, n_shards, np.zeros_like(quotas), quotas)


def multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample `size` items without replacement and return the count per category.

    NumPy's sampler requires fewer than a billion items. Larger populations are split with a
    binomial draw, which gives a uniform subset of about half. Sampling continues within that
    subset if it is large enough; otherwise it takes the whole subset and continues in the rest.
    """
    sampled = np.zeros_like(counts)
    while counts.sum() >= 10**9:
        subset = rng.binomial(counts, 0.5)
        if subset.sum() >= size:
            counts = subset
        else:
            sampled = sampled + subset
            counts = counts - subset
            size = size - int(subset.sum())
    return sampled + rng.multivariate_hypergeometric(counts, size)


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through the pseudorandom permutation of `range(size)` defined by its key.

    A Feistel network permutes up to the next power of four; out-of-range values are cycle-walked.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    keys = mix64(keys.astype(np.uint64) + np.uint64(1))
    values = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            round_hash = mix64(right + keys[pending] + np.uint64(round_idx << 40))
            left, right = right, left ^ (round_hash & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)
