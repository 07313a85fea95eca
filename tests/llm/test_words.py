"""Tests that byte-level word splitting matches Python string splitting."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streamgauge.llm import tasks
from streamgauge.llm.arrays import window_hashes, sliding_window_min
from streamgauge.llm.tables import deduplicate_by_key
from streamgauge.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of
from tests.support.compare import collect_sorted_tuples

deterministic_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab \n\t\x00é🐢", max_size=70),
        max_size=6,
    )
)
def test_word_splitting_and_hashing(texts):
    words = Words.split(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.joined().to_pylist() == [" ".join(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in range(12)
    ]
    assert len(set(Words.split(pa.array(variants)).hashes())) == len(variants)


def test_normalisation_folds_case_and_strips_punctuation():
    words = Words.folded(pa.array(["«Größe», GRÖSSE—it’s 2nd_try!", None]))
    assert words.strings().to_pylist() == ["grösse", "grösse", "it", "s", "2nd", "try"]


@deterministic_settings
@given(st.lists(st.sampled_from([3, 2**63 + 12_345]), max_size=40), st.integers(1, 13))
def test_sliding_window_hashes_and_minimums(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    array = np.array(values, np.uint64)
    hashes = window_hashes(array, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert sliding_window_min(array, width).tolist() == list(map(min, windows))


def test_batches_are_split_by_size_on_row_boundaries(monkeypatch):
    monkeypatch.setattr(tasks, "TEXT_BYTES_PER_BATCH", 4)
    batch = pa.record_batch({"text": ["abc", None, "defghijkl", "m", ""]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in tasks.text_batches([batch, batch.slice(0, 0)])
    ]
    assert chunks == [["abc", None, "defghijkl"], ["m", ""]]


def test_deduplicate_by_key_keeps_max_value(spark):
    pairs = [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
    df = spark.createDataFrame(pairs, "id int, v string")
    assert collect_sorted_tuples(deduplicate_by_key(df, "id", "v")) == [
        (1, "b"),
        (2, None),
    ]
