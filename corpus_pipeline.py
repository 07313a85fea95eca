"""Five-stage pipeline that turns raw documents into packed token ids.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last return rows from their input with the same schema, and return no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode

from streamgauge.llm.decontamination import find_benchmark_matches
from streamgauge.llm.jaccard_join import similarity_groups
from streamgauge.llm.jobs import packed_token_digests, rotating_weights
from streamgauge.llm.mixing import mix_sources
from streamgauge.llm.quality import QualityModel
from streamgauge.llm.steps import store
from streamgauge.llm.tables import (
    deduplicate_documents,
    read_corpus_table,
    exclude_documents,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 on a model trained on the labelled data in `sf_dir`.

    Also drops null and empty texts and rows with a null id, and deduplicates by id.
    """
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    docs = deduplicate_documents(docs)
    return exclude_documents(
        docs, QualityModel.fit(*training_tables).score(docs).filter("score < 0.5")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    Keeps null and empty texts, drops rows with a null id, and deduplicates by id.
    """
    docs = deduplicate_documents(docs)
    return exclude_documents(
        docs, similarity_groups(docs, 5, 0.8).filter("component_id != doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Keeps null and empty texts, drops rows with a null id, and deduplicates by id.
    """
    docs = deduplicate_documents(docs)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 1, 2 and 3, with at most three copies of each.

    Texts are never truncated: a source's partially sampled copy is kept if at least half of it is
    sampled. Drops texts with no words and rows with a null id, and deduplicates the input by id.
    """
    docs = deduplicate_documents(docs)
    sampled = mix_sources(docs, rotating_weights).taken().filter("taken > 0")
    num_copies = F.round(col("taken") / col("size")).cast("int")
    sampled_ids = store(
        sampled.select(explode(array_repeat("doc_id", num_copies)).alias("doc_id"))
    )
    return docs.join(sampled_ids.join_side(), "doc_id").select(docs["*"])


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write packed token files, then read back and return each document's position and checksum.

    Treats null texts as empty and drops rows with a null id. Duplicate rows are all written.
    """
    return packed_token_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).rows
    return docs
