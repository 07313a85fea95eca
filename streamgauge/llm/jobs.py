"""Preconfigured jobs that run each corpus operator on the full tables in a data directory."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, sha2, struct

from streamgauge.llm.decontamination import find_benchmark_matches
from streamgauge.llm.jaccard_join import similarity_groups
from streamgauge.llm.line_dedup import remove_similar_lines
from streamgauge.llm.mixing import Source, Weights, mix_sources
from streamgauge.llm.permutation_index import PermutationIndex
from streamgauge.llm.quality import QualityModel
from streamgauge.llm.steps import store
from streamgauge.llm.substring_dedup import remove_repeated_passages
from streamgauge.llm.tables import read_corpus_table
from streamgauge.llm.token_files import read_token_files, write_token_files
from streamgauge.llm.toxicity import ToxicityModel
from streamgauge.llm.warc import read_warc, write_warc
from streamgauge.operators.joins import lookup
from streamgauge.storage.workspace import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    output_dir = new_folder(spark, "warc")
    write_warc(
        pages.selectExpr("page_id", "url", "cast(html as binary) as payload"),
        output_dir,
    )
    records = store(
        read_warc(output_dir, split_bytes=4 * 2**20).selectExpr(
            "cast(headers['page-id'] as bigint) as page_id",
            "record_type",
            "coalesce(refers_to, record_id) as response_id",
            "cast(length(payload) as bigint) as payload_bytes",
            "payload_digest",
        )
    ).rows
    responses = records.filter("record_type = 'response'")
    revisits = lookup(
        records.filter("record_type = 'revisit'").select(
            "page_id", "record_type", "response_id"
        ),
        responses.withColumnRenamed("page_id", "refers_to").drop("record_type"),
        ["response_id"],
        ["page_id"],
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and hash each document's remaining text."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), 35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, after calibrating for recall."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 100 = 0")
    index = PermutationIndex.build(vectors)
    return index.search(queries, 10, index.share_for_recall(queries, 10))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, with a third of the labels held out from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, folds=3)
    return _select_predictions(
        QualityModel.fit(docs, labels.filter(~held_out)).score(docs), held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of all documents, with a fifth of the labels held out from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, folds=5)
    return _select_predictions(
        ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs), held_out
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return similarity_groups(read_corpus_table(spark, data_dir, "documents"), 3, 0.9)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a token similarity of at least 0.8 to an earlier line."""
    return remove_similar_lines(read_corpus_table(spark, data_dir, "documents"), 0.8)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2 and 3, and report the number of words sampled per document."""
    mix = mix_sources(read_corpus_table(spark, data_dir, "documents"), rotating_weights)
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and closest match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min(struct("edits", "item_id")).alias("closest")
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items is not null as contaminated",
            "coalesce(n_items, 0) as n_items",
            "closest.item_id",
            "closest.edits",
        )
    )


def token_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and checksum each document's stored tokens."""
    return packed_token_digests(read_corpus_table(spark, data_dir, "documents"))


def rotating_weights(sources: Sequence[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def packed_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new work directory and read back each document's offset and checksum.

    The tokenizer file is loaded from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    output_dir = new_folder(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    packed_docs = read_token_files(output_dir)
    return packed_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
