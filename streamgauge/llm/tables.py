"""Corpus table schemas and the key handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json, xxhash64

from streamgauge.llm.steps import store

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder with at least the `SCHEMAS` columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key` (cast to bigint) and `columns`, keeping one row per non-null key.

    Among duplicates, the row with the greatest values is kept. The duplicate check reads only
    the key column, so a table with unique keys avoids a full shuffle.
    """
    selected = df.select(col(key).cast("bigint").alias(key), *columns)
    return _max_row_per_key(selected, key, struct(*columns))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Like `deduplicate_by_key`, but preserve all columns. Keep the row with the greatest text."""
    return _max_row_per_key(docs, "doc_id", struct("text", to_json(struct("*"))))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `doc_id`, preserving all columns of `docs`."""
    ids = store(excluded.select("doc_id").distinct()).join_side()
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "anti")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning `doc_id`, `text` and a 0/1 `label`.

    Labels other than 0 and 1 are ignored, and a document with both is labelled 1.
    """
    valid_labels = (
        labels.filter(col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(column).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return deduplicate_by_key(docs, "doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )


def _max_row_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    non_null = df.filter(col(key).isNotNull())
    if non_null.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null
    return (
        non_null.groupBy(key)
        .agg(max_by(struct("*"), order_by).alias("row"))
        .select("row.*")
    )
