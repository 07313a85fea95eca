"""Test that the Jaccard join produces the same groups as brute-force pairwise comparison."""

from fractions import Fraction

import pytest

from streamgauge.llm import candidate_lists, forest, jaccard_join, steps
from streamgauge.llm.jaccard_join import choose_size_boundary, similarity_groups
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, make_dirty_data
from tests.support.compare import collect_sorted_tuples


def corpus():
    """Build near-duplicate clusters and chains of varied text length, many near each threshold."""
    generator, texts = TextGenerator(12), []
    for size in (2, 4, 7, 12, 22, 30, 45, 80, 200, 3_000):
        base = chained = generator.words(size)
        for _ in range(7):
            chained = generator.edited(chained, 1 + size // 90)
            extended = base + generator.words(generator.randint(0, 2 + size // 6))
            edited = generator.edited(base, generator.randint(0, 1 + size // 40))
            texts += map(generator.spaced, (chained, extended, edited))
    boilerplate = generator.words(120)
    texts += [
        " ".join(generator.edited(boilerplate, generator.randint(0, 3))).upper()
        for _ in range(90)
    ]
    return generator.sample(texts, len(texts)) + EDGE_CASE_TEXTS


def get_group_rows(docs_df, *args):
    return collect_sorted_tuples(similarity_groups(docs_df, *args).drop("same_set_id"))


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(3, 0.9, None), (5, 0.8, 0), (3, 0.9, 10**6), (1, 0.3, 25)],
)
def test_groups_are_independent_of_size_boundary(spark, width, threshold, boundary):
    texts = corpus()
    actual = get_group_rows(
        make_dirty_data(documents(spark, texts)), width, threshold, boundary
    )
    assert actual == plain.similarity_groups(texts, width, threshold)


def test_skewed_candidate_lists_preserve_groups(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(jaccard_join, "CROWDED_PAIRS", 4)
    monkeypatch.setattr(candidate_lists, "TILE_MEMBERS", 5)
    monkeypatch.setattr(candidate_lists, "UNSALTED_PAIRS", 0)
    monkeypatch.setattr(forest, "LINKS_PER_TASK", 300)
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", -1)
    texts = corpus()
    assert get_group_rows(documents(spark, texts), 3, 0.9) == plain.similarity_groups(
        texts, 3, 0.9
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(f"w{i}" for i in range(count)) for count in (100, 90, 80)]
    assert get_group_rows(documents(spark, texts), 1, 0.9) == [
        (0, 100, 0),
        (1, 90, 0),
        (2, 80, 2),
    ]


def test_size_boundary_grows_with_list_length_but_stays_bounded(spark):
    def get_boundary(list_length):
        sets_df = spark.range(1, 500).selectExpr(
            "id as size",
            "sequence(1, id div 10 + 2) as prefix",
            f"{list_length} * (id div 10 + 2) as list_lengths",
        )
        return choose_size_boundary(sets_df, Fraction(9, 10))

    assert get_boundary(1) < get_boundary(4) < get_boundary(1_000) < 100
