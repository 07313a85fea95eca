"""Data lineage derived from the source and sink descriptions in progress records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, explode_outer, expr

from streamgauge.functions import clock
from streamgauge.functions.conventions import extract_dataset_path
from streamgauge.operators import graphs
from streamgauge.operators.joins import lookup, union_by_name
from streamgauge.storage.workspace import materialize


def extract_lineage_edges(progress: DataFrame) -> DataFrame:
    """Return each query's distinct (`source`, `sink`) datasets, with null for a missing dataset.

    Batches repeat the same descriptions, so the result is much smaller than the input. It is
    materialized because every graph job reads it several times.
    """
    descriptions = progress.select(
        "query_id",
        col("sink.description").alias("sink"),
        explode_outer("sources.description"),
    ).distinct()
    edges = descriptions.select(
        "query_id",
        extract_dataset_path(col("col")).alias("source"),
        extract_dataset_path(col("sink")).alias("sink"),
    )
    return materialize(edges)


def compute_freshness(progress: DataFrame) -> DataFrame:
    """Return when rows were last written to each dataset and whether a query has read it since.

    Writes use the batch end time and reads use the batch start time. Each source and sink uses
    its own row count, falling back to the batch's input row count if unknown. `age_seconds` is
    relative to the end of the latest batch across all queries.
    """

    def has_rows(count_column: str) -> Column:
        return expr(f"if({count_column} >= 0, {count_column}, num_input_rows) > 0")

    batch_end = clock.plus_millis("ts", "batch_duration")
    writes = progress.filter(has_rows("sink.num_output_rows"))
    reads = progress.withColumn("one", explode("sources")).filter(
        has_rows("one.num_input_rows")
    )
    accesses = union_by_name(
        writes.select("query_id", "sink.description", batch_end.alias("written_at")),
        reads.selectExpr("query_id", "one.description", "ts as read_at"),
    )
    written_at = F.max("written_at")
    read_at = F.max("read_at")
    latest_batch_end = progress.agg(F.max(batch_end)).scalar()
    return (
        accesses.groupBy(
            extract_dataset_path(col("description")).alias("dataset"), "query_id"
        )
        .agg(written_at.alias("written_at"), read_at.alias("read_at"))
        .filter("dataset is not null")
        .groupBy("dataset")
        .agg(
            count("written_at").alias("writers"),
            count("read_at").alias("readers"),
            written_at.alias("last_written_at"),
            read_at.alias("last_read_at"),
            coalesce(written_at > read_at, written_at.isNotNull()).alias(
                "has_unread_rows"
            ),
        )
        .withColumn(
            "age_seconds",
            clock.whole_seconds_between("last_written_at", latest_batch_end),
        )
    )


def compute_transitive_closure(progress: DataFrame) -> DataFrame:
    """Return every (`upstream`, `downstream`) dataset pair with the minimum `hops` between them."""
    edges = extract_lineage_edges(progress).selectExpr("source", "sink as target")
    return graphs.shortest_paths(edges).selectExpr(
        "source as upstream", "target as downstream", "hops"
    )


def find_downstream_queries(
    failed_queries: DataFrame, progress: DataFrame
) -> DataFrame:
    """Find the queries that depend, directly or transitively, on each failed query's output.

    Datasets are kept as separate graph nodes to avoid a cross product of each dataset's writers
    and readers.
    """
    query, source, sink = (
        f"named_struct('is_query', {name == 'query_id'}, 'name', {name})"
        for name in ("query_id", "source", "sink")
    )
    edges = (
        extract_lineage_edges(progress)
        .selectExpr(f"stack(2, {source}, {query}, {query}, {sink}) as (source, target)")
        .filter("source.name is not null and target.name is not null")
    )
    distances = graphs.compute_distances_from(
        failed_queries.selectExpr(f"{query} as origin"), edges
    )
    affected_queries = distances.filter("node.is_query and hops > 0").selectExpr(
        "origin.name as query_id",
        "node.name as affected_query_id",
        "int(hops div 2) as hops",
    )
    return lookup(
        affected_queries, failed_queries, ["query_id"], spread_by=["affected_query_id"]
    ).withColumnRenamed("query_id", "failed_query_id")


def group_connected_queries(progress: DataFrame) -> DataFrame:
    """Group queries connected by shared datasets, returning each query's group and group size.

    Each query is linked only to the minimum query ID (the anchor) of each of its datasets, which
    yields the same connected components as linking all pairs.
    """
    query_datasets = extract_lineage_edges(progress).selectExpr(
        "query_id", "stack(2, source, sink) as dataset"
    )
    anchors = (
        query_datasets.dropna()
        .groupBy("dataset")
        .agg(F.min("query_id").alias("anchor"))
    )
    edges = lookup(
        query_datasets, anchors, ["dataset"], spread_by=["query_id"], how="inner"
    )
    components = graphs.components(
        edges.selectExpr("query_id as source", "anchor as target")
    )
    # Count each dataset once by attributing it to its anchor query.
    members = materialize(
        union_by_name(
            query_datasets.select("query_id"),
            anchors.withColumnRenamed("anchor", "query_id"),
        )
        .groupBy("query_id")
        .agg(count("dataset").alias("datasets"))
        .join(components.withColumnRenamed("node", "query_id"), "query_id", "left")
        .selectExpr("query_id", "coalesce(component, query_id) as group_id", "datasets")
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_queries"), F.sum("datasets").alias("group_datasets")
    )
    return lookup(members, group_sizes, ["group_id"], spread_by=["query_id"]).select(
        "query_id", "group_id", "group_queries", "group_datasets"
    )
