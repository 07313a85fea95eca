"""Tests for substring deduplication against a pure-Python reference that counts every window."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from streamgauge.llm import substring_dedup
from streamgauge.llm.substring_dedup import first_occurrences, remove_repeated_passages
from streamgauge.llm.words import Words
from streamgauge.session import default_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_dirty_data,
    words_of,
)
from tests.support.compare import collect_dicts


def corpus():
    generator = TextGenerator(2)
    passages = [generator.words(count) for count in (5, 6, 34, 35, 36, 90)]
    word_lists = (
        generator.words(generator.randrange(50))
        + generator.choice(passages)
        + generator.words(generator.randrange(9))
        for _ in range(70)
    )
    repeated_passage = generator.words(40)
    long_passage = generator.words(30_000)
    texts = list(map(generator.spaced, word_lists))
    texts += [
        " ".join(repeated_passage * 2),
        "\n".join(long_passage),
        " ".join(long_passage[777:850]),
    ]
    return [*texts, *EDGE_CASE_TEXTS, texts[0]]


def find_duplicate_positions(texts, width):
    docs = list(map(words_of, texts))
    windows = [
        [tuple(doc[i : i + width]) for i in range(len(doc) - width + 1)] for doc in docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        for doc_windows in windows
    ]


@pytest.mark.parametrize(("width", "crowded_words"), [(35, 50_000), (35, 150), (2, 20)])
def test_removes_all_duplicate_windows(spark, width, crowded_words):
    texts = corpus()
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        docs_df = make_dirty_data(documents(spark, texts))
        results = collect_dicts(remove_repeated_passages(docs_df, width, crowded_words))
    results.sort(key=lambda row: row["doc_id"])
    for row, text, removed in zip(
        results, texts, find_duplicate_positions(texts, width), strict=True
    ):
        words = words_of(text)
        assert row["text"] == " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert {i for span in row["removed"] for i in range(*span.values())} == removed


def test_distinguishes_windows_with_hash_collisions(monkeypatch):
    original_hash_fn = substring_dedup.window_hashes
    hash_fns = iter(
        [lambda *args: original_hash_fn(*args) * np.uint64(0), original_hash_fn]
    )
    monkeypatch.setattr(
        substring_dedup, "window_hashes", lambda *args: next(hash_fns)(*args)
    )
    words = Words.split(pa.array(["a b c a b", "b c"]))
    assert first_occurrences(words, words.window_starts(2), 2).tolist() == [
        0,
        1,
        2,
        0,
        1,
    ]
