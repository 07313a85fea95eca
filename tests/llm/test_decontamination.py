"""Tests for exact and fuzzy matching of benchmark items in documents. All items are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamgauge.llm.cgk import find_closest_substring
from streamgauge.llm.decontamination import ItemIndex, find_benchmark_matches
from streamgauge.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, make_dirty_data
from tests.llm.plain import edit_distances
from tests.support.compare import collect_sorted_tuples


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    pattern=st.lists(st.integers(0, 3), min_size=1, max_size=80),
    text=st.lists(st.integers(0, 3), max_size=90),
)
def test_closest_substring_matches_brute_force(pattern, text):
    distances = edit_distances(pattern, text, free_start=True)
    assert find_closest_substring(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    ("edit_share", "least_recall"), [(0, 1), (0.1, 0.99), (0.2, 0.95), (0.35, 0.9)]
)
def test_search_meets_min_recall_without_false_positives(edit_share, least_recall):
    generator = TextGenerator(16)
    items = [generator.words(generator.randint(8, 70)) for _ in range(300)]
    docs = [
        generator.words(generator.randrange(20))
        + generator.edited(item, int(edit_share * len(item)))
        + generator.words(generator.randrange(3))
        for item in items
    ]
    index = ItemIndex(
        pa.table({"item_id": range(300), "text": map(" ".join, items)}), 0.2, 0.95, 5
    )
    matches = index.search(
        pa.record_batch({"doc_id": range(300), "text": map(" ".join, docs)})
    )
    actual = {
        (row["doc_id"], row["item_id"], row["edits"]) for row in matches.to_pylist()
    }
    distances = [
        min(edit_distances(item, doc, free_start=True))
        for item, doc in zip(items, docs)
    ]
    expected = {
        (i, i, edits) for i, edits in enumerate(distances) if 5 * edits <= len(items[i])
    }
    assert actual <= expected and len(actual) >= least_recall * len(expected) > 0


@pytest.mark.parametrize("block_bytes", [10**6, 1_000])
def test_matches_items_at_any_position_ignoring_case(spark, block_bytes):
    generator = TextGenerator(17)
    short_item = generator.text(20)
    long_item = generator.text(45)
    items = [short_item, long_item, None, "", "of the", short_item]
    halves = [
        " ".join(part) for part in (short_item.split()[:10], short_item.split()[10:])
    ]
    texts = [
        f"{generator.text(40_000)} {long_item}",
        short_item.upper().replace(" ", "!! "),
        *halves,
        " ".join(reversed(long_item.split())),
        *EDGE_CASE_TEXTS,
    ]
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(items)]
    benchmark_df = create_local_dataframe(
        spark, rows * 2, "item_id bigint, text string"
    )
    matches_df = find_benchmark_matches(
        make_dirty_data(documents(spark, texts)), benchmark_df, block_bytes=block_bytes
    )
    suffix_matches = [(doc_id, 1, 0, 40_045) for doc_id in (None, 0, 0)]
    assert collect_sorted_tuples(matches_df) == [
        *suffix_matches,
        (1, 0, 0, 20),
        (1, 5, 0, 20),
    ]
