"""Test that line deduplication removes the same lines as brute-force pairwise comparison."""

import math
import re
from itertools import product

import pytest
from pyspark.sql.functions import udf

from streamgauge.llm import candidate_lists, line_dedup, steps
from streamgauge.llm.line_dedup import remove_similar_lines
from streamgauge.sources.tables import create_local_dataframe
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, make_dirty_data
from tests.support.compare import collect_sorted_tuples


def corpus():
    generator, lines = TextGenerator(13), ["", " ", "\r"] * 5
    for size in (1, 3, 5, 9, 14, 30, 70, 75, 130, 280, 900):
        base = generator.words(size)
        edit_counts = (generator.randint(0, 2 + size // 5) for _ in range(14))
        lines += [
            generator.spaced(generator.edited(base, count)) for count in edit_counts
        ]
    footer = generator.text(12)
    lines += [f"{footer} {generator.text(generator.randint(0, 4))}" for _ in range(120)]
    generator.shuffle(lines)
    return [
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1])
def test_removes_near_duplicates_of_earlier_lines(spark, threshold):
    texts = corpus()
    result_df = remove_similar_lines(
        make_dirty_data(documents(spark, texts)), threshold
    )
    assert collect_sorted_tuples(result_df) == plain.without_similar_lines(
        texts, threshold
    )


@pytest.mark.parametrize("family_lines", [2, 10**6])
def test_line_grouping_and_tiling_preserve_results(
    spark, monkeypatch, no_broadcast, family_lines
):
    monkeypatch.setattr(line_dedup, "FAMILY_LINES", family_lines)
    for module in (line_dedup, candidate_lists):
        monkeypatch.setattr(module, "TILE_MEMBERS", 3)
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", -1)
    texts = corpus()
    result_df = remove_similar_lines(documents(spark, texts))
    assert collect_sorted_tuples(result_df) == plain.without_similar_lines(texts, 0.8)


def test_removed_lines_still_match_later_lines_without_python_udfs(
    spark, monkeypatch, capsys
):
    def explain_and_store(df):
        df.explain()
        return steps.store(df)

    monkeypatch.setattr(line_dedup, "store", explain_and_store)
    texts = ["a b c d\n\nd c b a e", "a b c d e f\na b c"]
    result_df = explain_and_store(remove_similar_lines(documents(spark, texts))).rows
    assert collect_sorted_tuples(result_df) == [
        (0, 3, 1, "a b c d\n"),
        (1, 2, 1, "a b c"),
    ]
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
    # Projecting the frequency table as a separate column would copy it into every row.
    assert "Subquery" in plans and not re.search(
        r"Subquery \S+ \[id=#\d+\] AS table", plans
    )


def test_counting_and_ranking_share_one_scan_and_leave_nothing_cached(spark):
    read_count = spark.sparkContext.accumulator(0)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    count_reads = udf(lambda text: read_count.add(1) or text)
    generator = TextGenerator(5)
    cached_before = set(get_cached_rdds())
    texts = [f"{generator.text(20)}\n{generator.text(30)}" for _ in range(10)]
    result_df = remove_similar_lines(
        documents(spark, texts).withColumn("text", count_reads("text"))
    )
    assert read_count.value == len(texts)
    assert set(get_cached_rdds()) <= cached_before
    assert collect_sorted_tuples(result_df) == plain.without_similar_lines(texts, 0.8)


@pytest.mark.parametrize("threshold", [0.8, 0.25])
def test_finds_matches_across_size_bands(spark, monkeypatch, threshold):
    monkeypatch.setattr(line_dedup, "BANDED_LINES", 0)
    for module in (line_dedup, candidate_lists):
        monkeypatch.setattr(module, "TILE_MEMBERS", 3)
    texts = corpus()
    for size in (8, 9, 16, 19, 32, 39, 64, 75, 128, 155, 256, 512, 1024, 1275):
        min_overlap = math.ceil(size * threshold)
        for prefix_length, order in product(
            (min_overlap - 1, min_overlap, size - 1), (1, -1)
        ):
            words = [f"{len(texts)}.{i}" for i in range(size)]
            texts += [" ".join(words), " ".join(words[:prefix_length])][::order]
    result_df = remove_similar_lines(documents(spark, texts), threshold)
    assert collect_sorted_tuples(result_df) == plain.without_similar_lines(
        texts, threshold
    )


def test_keeps_first_occurrence_with_extreme_doc_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    texts = {
        min_id: "x\na b\nb\ta",
        -1: "a b",
        max_id - 1: "y\nc d",
        max_id: "d c c\na b",
    }
    rows = [dict(doc_id=doc_id, text=text) for doc_id, text in texts.items()]
    result_df = remove_similar_lines(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )
    expected = [
        (min_id, 3, 1, "x\na b"),
        (-1, 1, 1, ""),
        (max_id - 1, 2, 0, "y\nc d"),
        (max_id, 2, 2, ""),
    ]
    assert sorted(collect_sorted_tuples(result_df)) == expected
