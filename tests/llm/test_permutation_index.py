"""Tests for permutation index recall against brute-force nearest neighbour search."""

from math import inf, nan

import numpy as np
import pytest

from streamgauge.llm import permutation_index
from streamgauge.llm.permutation_index import PermutationIndex
from streamgauge.sources.tables import create_local_dataframe
from tests.llm.corpora import make_dirty_data
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def make_embeddings_df(spark, vectors):
    rows = [{"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)]
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_VECTORS", 1_500)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 50)
    points = (
        np.random.default_rng(3)
        .normal(size=(4_000, 32))
        .astype(np.float32)
        .astype(float)
    )
    points[::3] = points[0]
    vectors_df = make_embeddings_df(spark, points.tolist())
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index = PermutationIndex.build(vectors_df)
    scan_fraction = index.share_for_recall(queries_df)
    results = collect_sorted_tuples(index.search(queries_df, 10, scan_fraction))

    assert scan_fraction <= 0.25 and len(results) == 800
    distances = {
        i: np.linalg.norm(points - points[i], axis=1) for i in range(0, 4_000, 50)
    }
    assert [row[3] for row in results] == pytest.approx(
        [distances[row[0]][row[2]] for row in results]
    )
    unique_query_rows = [row for row in results if row[0] % 3]
    in_top_k = [
        score <= np.sort(distances[query_id])[10] + 1e-12
        for query_id, *_, score in unique_query_rows
    ]
    assert np.mean(in_top_k) >= 0.9
    assert [row[2] for row in results if row[0] == 0] == list(range(3, 33, 3))
    assert [row[2] for row in results if row[0] == 150] == list(range(0, 30, 3))


def test_search_over_many_shards_avoids_broadcast_and_explode(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(permutation_index, "SHARD_VECTORS", 8)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 4)
    points = np.random.default_rng(5).integers(1, 5, size=(600, 4)).astype(float)
    vectors_df = make_embeddings_df(spark, points.tolist())
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), 10, 1.0
    )

    expected = []
    for query_id in range(0, 600, 50):
        distances = np.linalg.norm(points - points[query_id], axis=1).tolist()
        nearest = sorted(
            (score, i) for i, score in enumerate(distances) if i != query_id
        )[:10]
        expected += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(nearest, 1)
        ]
    assert sorted(map(tuple, result_df.collect())) == expected
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Final Plan" in plan and "Broadcast" not in plan and "explode" not in plan


def test_invalid_vectors_are_excluded(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = make_dirty_data(
        make_embeddings_df(spark, [[1.0, 0.0], [4.0, 4.0], [-2.0, 4.0], *invalid]),
        "vec_id",
    )
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id != 2")
    )
    assert_same_rows(
        result_df, [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (1, 1, 0, 5.0), (1, 2, 2, 6.0)]
    )
