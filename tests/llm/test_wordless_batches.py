"""Tests for non-empty tables whose texts are all null, empty or whitespace-only."""

import pytest

from streamgauge.llm.decontamination import find_benchmark_matches
from streamgauge.llm.jaccard_join import similarity_groups
from streamgauge.llm.jobs import packed_token_digests, rotating_weights
from streamgauge.llm.mixing import mix_sources
from streamgauge.llm.quality import QualityModel
from streamgauge.llm.substring_dedup import remove_repeated_passages
from streamgauge.llm.toxicity import ToxicityModel
from tests.llm.corpora import documents
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def docs(spark):
    return documents(spark, [None, "", " \n"])


def test_deduplication_preserves_blank_documents(docs):
    assert collect_sorted_tuples(remove_repeated_passages(docs)) == [
        (i, 0, 0, "", []) for i in range(3)
    ]
    assert collect_sorted_tuples(similarity_groups(docs)) == [
        (i, 0, i, i) for i in range(3)
    ]


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_models_fit_on_blank_documents(docs, model):
    labels_df = docs.selectExpr(
        "doc_id", "int(doc_id = 1) as quality", "int(doc_id = 1) as toxic"
    )
    scored_df = model.fit(docs, labels_df).score(docs)
    assert (
        collect_sorted_tuples(scored_df.selectExpr("score between 0 and 0.5"))
        == [(True,)] * 3
    )


def test_blank_documents_yield_no_matches_no_words_and_only_eos_token(docs):
    assert find_benchmark_matches(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ).isEmpty()
    mix_stats_df = mix_sources(docs, rotating_weights).taken()
    assert (
        collect_sorted_tuples(mix_stats_df.select("size", "target", "taken"))
        == [(0, 0.0, 0)] * 3
    )
    stored_df = packed_token_digests(docs).select("doc_id", "start", "n_tokens")
    assert collect_sorted_tuples(stored_df) == [(i, i, 1) for i in range(3)]
