"""Test that source mixing meets its targets exactly and shuffles blocks uniformly across shards."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from streamgauge.llm.draws import multivariate_hypergeometric, permute, split_quotas
from streamgauge.llm.jobs import rotating_weights
from streamgauge.llm.mixing import capped_targets, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_dirty_data,
    words_of,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples


def test_redistributes_excess_quota_from_capped_sources():
    sizes = {"large": 870, "middle": 120, "tiny": 10, "empty": 0, "unwanted": 0}
    weights = {"large": 2, "middle": 2, "tiny": 3, "empty": 1}
    assert list(capped_targets(sizes, weights, 1, 3).values()) == [610, 360, 30, 0, 0]
    assert list(capped_targets(sizes, weights, 9, 3).values()) == [2_610, 360, 30, 0, 0]
    assert capped_targets({"a": 5, "b": 5}, {"a": 1, "b": 2}, 1, 3)["a"] == Fraction(
        10, 3
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1_000])
def test_permute_is_bijective(size):
    permuted = permute(np.arange(size), np.full(size, size), np.full(size, 7))
    assert sorted(permuted) == list(range(size))


def test_shards_exhaust_quotas_regardless_of_task_assignment():
    quotas = np.array([700, 0, 3, 298])
    all_shards = list(split_quotas(quotas, 7, range(7), seed=1))
    draws = sorted(
        pair for _, sources, indices in all_shards for pair in zip(sources, indices)
    )
    assert draws == [
        (source, index) for source in range(4) for index in range(quotas[source])
    ]
    assert {len(sources) for _, sources, _ in all_shards} == {143}
    ((_, _, single_shard_indices),) = split_quotas(quotas, 7, range(4, 5), seed=1)
    assert single_shard_indices.tolist() == all_shards[4][2].tolist()


@pytest.mark.parametrize("scale", [100, 10**10])
def test_draws_match_hypergeometric_mean_and_variance(scale):
    rng = np.random.default_rng(14)
    counts = np.array([3, 7]) * scale
    draws = np.array(
        [multivariate_hypergeometric(rng, counts, 4 * scale) for _ in range(2_000)]
    )
    variance = 4 * scale * 0.3 * 0.7 * 0.6
    assert set(draws.sum(axis=1)) == {4 * scale}
    assert draws[:, 0].mean() == pytest.approx(1.2 * scale, abs=0.1 * variance**0.5)
    assert draws[:, 0].var() == pytest.approx(variance, rel=0.15)


def test_mix_contains_all_sampled_words_and_meets_targets(spark):
    generator = TextGenerator(15)
    texts = [
        generator.spaced(generator.words(generator.randint(1, 150))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    sources = ["B", *(generator.choice(["a", "a", "a", "é", None]) for _ in texts[1:])]
    docs_df = documents(spark, texts, sources)
    mix = mix_sources(
        make_dirty_data(docs_df), rotating_weights, block_words=32, blocks_per_shard=40
    )
    allocations = {row["doc_id"]: row for row in collect_dicts(mix.taken())}
    assert len(allocations) == len(texts)
    assert all(
        allocations[i]["size"] == len(words_of(text)) for i, text in enumerate(texts)
    )

    sizes, totals, targets = Counter(), Counter(), {}
    for row in allocations.values():
        assert row["taken"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
        totals[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    remaining = sizes.total() - 3 * sizes["B"]
    expected = {
        "B": 3 * sizes["B"],
        "a": remaining / 3,
        "é": remaining / 2,
        None: remaining / 6,
    }
    assert targets == pytest.approx(expected)
    assert all(
        abs(totals[source] - target) <= 0.5 for source, target in targets.items()
    )

    spans = collect_dicts(mix.texts(docs_df))
    output_positions = set()
    input_positions = set()
    for span in spans:
        start, count = span["first_word"], span["n_words"]
        assert (
            span["text"].split(" ")
            == words_of(texts[span["doc_id"]])[start : start + count]
        )
        output_positions |= {
            (span["shard"], span["position"], span["offset"] + i) for i in range(count)
        }
        input_positions |= {
            (span["doc_id"], span["epoch"], start + i) for i in range(count)
        }
    assert len(output_positions) == len(input_positions) == totals.total()

    repartitioned_mix = mix_sources(
        docs_df.repartition(5), rotating_weights, block_words=32, blocks_per_shard=40
    )
    assert collect_sorted_tuples(repartitioned_mix.pieces) == collect_sorted_tuples(
        mix.pieces
    )
