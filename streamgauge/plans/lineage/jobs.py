"""Jobs on the lineage graph built from the sources and sinks in `query_progress`."""

from pyspark.sql import DataFrame, SparkSession

from streamgauge.operators import lineage, runs
from streamgauge.sources.tables import read_table, read_tables


def dataset_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the dataset lineage graph.

    Each batch adds edges from its sources to its sink. Returns one row per upstream/downstream
    dataset pair, with the shortest path length in hops. Cycles are supported.
    """
    return lineage.compute_transitive_closure(
        read_table(spark, data_dir, "query_progress")
    )


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each dataset's last write, and whether it has been read since.

    Returns one row per dataset that had rows read or written, with its writer and reader counts.
    A stale dataset with readers suggests a failed writer; an unread one suggests a failed reader.
    """
    return lineage.compute_freshness(read_table(spark, data_dir, "query_progress"))


def failure_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query that is down after a failure, find all queries that depend on it.

    A query is down if its latest run crashed and it hasn't restarted. Returns one row per down
    query and direct or transitive downstream query, with the shortest path length.
    """
    down_queries_df = runs.find_down_queries(
        *read_tables(spark, data_dir, "run_starts", "run_ends")
    )
    return lineage.find_downstream_queries(
        down_queries_df, read_table(spark, data_dir, "query_progress")
    )


def lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queries that share datasets into connected components that must be migrated together.

    Returns one row per query. Each group is identified by its lowest query id and includes its
    query and dataset counts.
    """
    return lineage.group_connected_queries(
        read_table(spark, data_dir, "query_progress")
    )
