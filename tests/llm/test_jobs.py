"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import base64
import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from streamgauge.llm import jobs
from streamgauge.llm.steps import store
from streamgauge.llm.tables import SCHEMAS, read_corpus_table
from streamgauge.plans.expected_sql import load_expected_sql
from tests.llm import plain
from tests.llm.corpora import make_dirty_data
from tests.support.compare import assert_matches_query, collect_dicts


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.warc_round_trip,
        jobs.substring_dedup,
        jobs.nearest_neighbours,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.near_duplicate_groups,
        jobs.line_dedup,
        jobs.source_mixing,
        jobs.benchmark_contamination,
        jobs.token_packing,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("job", [jobs.substring_dedup, jobs.near_duplicate_groups])
def test_jobs_match_reference_sql(spark, sample_dir, job):
    actual = job(spark, sample_dir).toArrow()
    assert_matches_query(actual, load_expected_sql(job), sample_dir, ["documents"])


def test_warc_round_trip_preserves_all_pages(spark, sample_dir, tmp_path):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    duplicates_df = pages_df.selectExpr(
        "-1 - page_id", "url", "if(page_id > 9, html, null)"
    )
    pages_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    first_ids, expected = {}, {}
    for page in sorted(
        read_table_rows(tmp_path, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_ids[payload])
            if payload in first_ids
            else ("response", None)
        )
        first_ids.setdefault(payload, page["page_id"])
        expected[page["page_id"]] = (len(payload), digest, *type_and_ref)
    actual = jobs.warc_round_trip(spark, str(tmp_path)).collect()
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}

    def find_nearest(query_id):
        candidates = vectors.keys() - {query_id}
        return sorted(
            candidates, key=lambda i: np.linalg.norm(vectors[i] - vectors[query_id])
        )[:10]

    expected = {
        (qid, vec_id)
        for qid in vectors
        if qid % 100 == 0
        for vec_id in find_nearest(qid)
    }
    result_df = jobs.nearest_neighbours(spark, sample_dir)
    actual = {(row.query_id, row.vec_id) for row in result_df.collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.quality_scores, "quality", 3, 1), (jobs.toxicity_scores, "toxic", 5, 0)],
)
def test_classifiers_predict_held_out_labels(
    spark, sample_dir, job, label, folds, fold
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(sample_dir, "labels")
    }
    result = job(spark, sample_dir).collect()
    assert len(result) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in result
    )
    eval_pairs = [
        (true_labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    ]
    recalls = [
        np.mean([pred == cls for true, pred in eval_pairs if true == cls])
        for cls in (0, 1)
    ]
    assert np.mean(recalls) >= 0.85


def test_flags_contaminated_documents_with_few_false_positives(spark, sample_dir):
    items = [
        item["text"].casefold() for item in read_table_rows(sample_dir, "benchmark")
    ]
    docs = read_table_rows(sample_dir, "documents")
    texts = {doc["doc_id"]: doc["text"].casefold() for doc in docs}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = jobs.benchmark_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(docs)
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 2
    )


def test_each_pipeline_stage_consumes_previous_output(spark, sample_dir):
    docs_df = make_dirty_data(read_corpus_table(spark, sample_dir, "documents"))
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, sample_dir)).rows
        results.append(sorted(collect_dicts(docs_df), key=lambda row: row["doc_id"]))
    filtered, deduplicated, decontaminated, mixed, tokenized = results

    filtered_ids = {doc["doc_id"] for doc in filtered}
    labels = read_table_rows(sample_dir, "labels")
    assert (
        np.mean([(row["doc_id"] in filtered_ids) == row["quality"] for row in labels])
        >= 0.98
    )
    groups = plain.similarity_groups([doc["text"] for doc in filtered], 5, 0.8)
    assert (
        deduplicated
        == [filtered[i] for i, _, group in groups if i == group]
        != filtered
    )
    items = [item["text"] for item in read_table_rows(sample_dir, "benchmark")]
    expected_docs = [
        doc for doc in deduplicated if not any(item in doc["text"] for item in items)
    ]
    assert decontaminated == expected_docs != deduplicated
    assert all(doc in decontaminated for doc in mixed)
    assert 1 < max(Counter(doc["doc_id"] for doc in mixed).values()) <= 3
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE)
    )
    for doc, row in zip(mixed, tokenized, strict=True):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        assert (row["doc_id"], row["ids_crc32"]) == (doc["doc_id"], zlib.crc32(ids))
