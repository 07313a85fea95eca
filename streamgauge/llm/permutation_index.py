"""Approximate nearest neighbour search using a pivot-based permutation index.

Nearby vectors rank a fixed set of pivots similarly (Amato and Savino, "Approximate Similarity
Search in Metric Spaces Using Inverted Files", 2008). Each vector is added to the posting lists of
its nearest pivots, with their ranks. A query reads the posting lists of its own nearest pivots,
selects candidates by Spearman's footrule distance, and reranks only those by exact distance.

The index is sharded by id rather than spatially, so clusters and duplicate vectors cannot cause
task skew. Each task searches a partition of the stored shards for one block of queries, so neither
side is collected to the driver, and shards are never shuffled after they are built.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    mode,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from streamgauge.llm.steps import store
from streamgauge.llm.tables import deduplicate_by_key
from streamgauge.llm.tasks import (
    Batches,
    map_partitions,
    prepare_session,
    shuffle_partition_count,
)

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
SHARDS_PER_TASK = 64

# Keep files small: each shard is a multi-megabyte row, and Parquet I/O buffers many rows per file.
_SHARDS_PER_FILE = 4

_SHARD_SCHEMA = """
    shard bigint, ids binary, vectors binary, list_bounds binary, members binary, ranks binary"""


@dataclass(frozen=True)
class PermutationIndex:
    """Persisted index shards and the pivots used to build them."""

    shards: DataFrame
    shard_count: int
    pivots: Broadcast
    depth: int

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 1024, nearest_pivots: int = 96
    ) -> "PermutationIndex":
        """Index `filter_valid_vectors(vectors)`, sampling the pivots from them by id hash."""
        prepare_session(vectors.sparkSession)
        vectors = filter_valid_vectors(vectors)
        shard_count = max(1, ceil(vectors.count() / SHARD_VECTORS))
        sample = (
            vectors.orderBy(xxhash64("vec_id", lit("pivot")))
            .limit(max_pivots)
            .toArrow()
        )
        points = (
            np.unique(_to_matrix(sample["embedding"]), axis=0)
            if sample
            else np.empty((0, 0))
        )
        pivots = vectors.sparkSession.sparkContext.broadcast(points)
        depth = min(nearest_pivots, len(points))
        file_count = max(
            shuffle_partition_count(vectors.sparkSession),
            ceil(shard_count / _SHARDS_PER_FILE),
        )
        shards = _group_by_id_hash(
            vectors, "shard", shard_count, min(file_count, shard_count)
        ).applyInArrow(
            lambda rows: _build_inverted_index(rows, pivots.value, depth), _SHARD_SCHEMA
        )
        return cls(store(shards).rows, shard_count, pivots, depth)

    def search(
        self, queries: DataFrame, k: int = 10, rerank_share: float = 0.05
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        Each shard reranks the `rerank_share` fraction of its vectors closest by footrule distance,
        with a minimum of `4 * k`. The score is the double-precision Euclidean distance, with ties
        broken by lowest id. Self-matches by id are excluded, and invalid queries return no rows.
        """
        queries = filter_valid_vectors(queries, self.pivots.value.shape[1])
        block_count = max(1, ceil(queries.count() / BLOCK_QUERIES))
        blocks = _group_by_id_hash(queries, "block", block_count, block_count).agg(
            collect_list(struct("vec_id", "embedding")).alias("queries")
        )
        partition_count = max(
            ceil(self.shard_count / SHARDS_PER_TASK),
            ceil(shuffle_partition_count(queries.sparkSession) / block_count),
        )
        # Without the hint, Spark treats a side with so few rows as small and collects it to the driver.
        pairs = self.shards.coalesce(partition_count).crossJoin(
            blocks.hint("shuffle_replicate_nl")
        )
        candidates = map_partitions(
            pairs,
            partial(_search_shards, self.pivots, self.depth, k, rerank_share),
            "query_id bigint, vec_id bigint, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)

    def share_for_recall(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        max_probes: int = 200,
    ) -> float:
        """Find a `rerank_share` that reaches the target `recall` on a sample of the queries."""
        sample_queries = store(
            queries.orderBy(xxhash64("vec_id")).limit(max_probes)
        ).rows

        def collect_neighbours(share: float) -> set:
            return set(
                self.search(sample_queries, k, share)
                .select("query_id", "vec_id")
                .collect()
            )

        ground_truth, share = collect_neighbours(1.0), 1 / 32
        while share < 1 and len(
            collect_neighbours(share) & ground_truth
        ) < recall * len(ground_truth):
            share *= 2
        return share


def filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Return `vec_id` and `embedding` for non-zero vectors that contain only finite values.

    Vector length must match `dimensions`, which defaults to the most common length. Rows with a
    null id are dropped, and the rest are deduplicated by id.
    """
    valid = deduplicate_by_key(vectors, "vec_id", "embedding").filter(
        """forall(embedding, x -> x is not null and abs(x) < double('infinity'))
        and exists(embedding, x -> x != 0)"""
    )
    if dimensions is None:
        dimensions = valid.agg(mode(size("embedding"), deterministic=True)).first()[0]
    return valid.filter(size("embedding") == lit(dimensions))


def _group_by_id_hash(
    vectors: DataFrame, name: str, bucket_count: int, partitions: int
) -> GroupedData:
    """Group vectors into buckets by id hash, distributing the buckets evenly across partitions."""
    bucket = pmod(xxhash64("vec_id"), bucket_count).cast("int")
    return (
        vectors.withColumn(name, bucket).repartitionById(partitions, name).groupBy(name)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(embeddings.to_numpy(zero_copy_only=False)).astype(np.float64)


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each point's `depth` nearest pivots, nearest first."""
    relative_distances = (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.argsort(relative_distances, axis=1)[:, :depth].copy()


def _build_inverted_index(rows: pa.Table, pivots: np.ndarray, depth: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    points = _to_matrix(rows["embedding"])
    pivot_indices = _nearest_pivots(points, pivots, depth).ravel()
    order = np.argsort(pivot_indices, kind="stable")
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "vectors": points,
        "list_bounds": np.searchsorted(
            pivot_indices[order], np.arange(len(pivots) + 1)
        ),
        "members": (order // depth).astype(np.min_scalar_type(len(rows))),
        "ranks": (order % depth).astype(np.min_scalar_type(depth)),
    }
    serialized = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"shard": rows["shard"][:1].cast(pa.int64()), **serialized})


def _search_shards(
    pivots: Broadcast, depth: int, k: int, rerank_share: float, batches: Batches
) -> Batches:
    """Yield each query's top `k` neighbours across all shards in this partition."""
    shard_block_pairs = (
        {name: batch[name][row_index] for name in batch.column_names}
        for batch in batches
        for row_index in range(len(batch))
    )
    for _, block_pairs in groupby(
        shard_block_pairs, lambda pair: pair["block"].as_py()
    ):
        queries = []
        for pair in block_pairs:
            queries = queries or _build_block_queries(
                pair["queries"], pivots.value, depth
            )
            _search_shard(pair, queries, depth, k, rerank_share)
        results = (
            (np.full(len(query.ids), query.query_id), query.ids, query.scores)
            for query in queries
        )
        columns = list(map(np.concatenate, zip(*results)))
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


class _Query:
    """Search state for one query: its vector, posting list indices and running top-k results."""

    def __init__(self, query_id: int, point: np.ndarray, pivot_indices: np.ndarray):
        self.query_id = query_id
        self.point = point
        self.lists = pivot_indices
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def keep_nearest(self, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        mask = scores <= (self.scores[-1] if 0 < k == len(self.scores) else np.inf)
        if mask.any():
            ids = np.append(self.ids, ids[mask])
            scores = np.append(self.scores, scores[mask])
            top_k = np.lexsort((ids, scores))[:k]
            self.ids, self.scores = ids[top_k], scores[top_k]


def _build_block_queries(
    block: pa.ListScalar, pivots: np.ndarray, depth: int
) -> list[_Query]:
    query_ids, embeddings = block.values.flatten()
    points = _to_matrix(embeddings)
    return list(
        map(
            _Query, query_ids.to_numpy(), points, _nearest_pivots(points, pivots, depth)
        )
    )


def _search_shard(
    shard: dict[str, pa.Scalar],
    queries: list[_Query],
    depth: int,
    k: int,
    rerank_share: float,
) -> None:
    def read_array(name: str, dtype: type | np.dtype) -> np.ndarray:
        return np.frombuffer(shard[name].as_py(), dtype)

    ids = read_array("ids", np.int64)
    list_lengths = np.diff(read_array("list_bounds", np.int64))
    members = read_array("members", np.min_scalar_type(len(ids)))
    ranks = read_array("ranks", np.min_scalar_type(depth))
    vectors = read_array("vectors", np.float64).reshape(len(ids), -1)
    rerank_count = min(len(ids), max(4 * k, ceil(rerank_share * len(ids))))
    # A pivot missing from either ranking is assigned rank `depth` there. A shared pivot reduces the
    # footrule distance by twice the smaller of its two weights, where weight is `depth - rank`.
    weights = np.zeros((len(list_lengths), len(ids)), ranks.dtype)
    weights[np.repeat(np.arange(len(list_lengths)), list_lengths), members] = (
        depth - ranks
    )
    query_weights = (
        np.arange(depth, 0, -1).astype(ranks.dtype).repeat(len(ids)).reshape(depth, -1)
    )
    positions = np.arange(len(ids))
    sum_dtype = np.min_scalar_type(depth * (depth + 1) // 2)
    for query in queries:
        overlap = weights.take(query.lists, axis=0)
        similarity = np.minimum(overlap, query_weights, out=overlap).sum(
            axis=0, dtype=sum_dtype
        )
        sort_keys = positions - similarity.astype(np.int64) * len(ids)
        candidates = np.argpartition(sort_keys, rerank_count - 1)[:rerank_count]
        candidates = candidates[ids[candidates] != query.query_id]
        diffs = vectors.take(candidates, axis=0)
        diffs -= query.point
        query.keep_nearest(
            ids[candidates], np.sqrt(np.square(diffs, out=diffs).sum(axis=1)), k
        )
