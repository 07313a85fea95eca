"""Catalog registration for the result of each user's latest ingest."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_user
from pyspark.sql.types import StructType

from streamgauge.functions.conventions import result_table_name
from streamgauge.storage.files import Location


def get_user_table_name(spark: SparkSession) -> str:
    """Return the result table name for the current user."""
    return (
        spark.range(1, numPartitions=1)
        .select(result_table_name(current_user()))
        .first()[0]
    )


def drop_result_table(spark: SparkSession, table_name: str) -> bool:
    """Drop the table registered by a previous ingest and return whether the name is available.

    Ingests register external tables, so dropping one deletes no files. A managed table with the
    same name is left untouched, since dropping it would delete user data.
    """
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        return False
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": table_name})
    return True


def register_result_table(
    table_name: str, folder: Location, schema: StructType, table_format: str = "parquet"
) -> bool:
    """Register the folder as an external table. Return False if the name can't be reused."""
    is_available = drop_result_table(folder.spark, table_name)
    if is_available:
        folder.spark.catalog.createTable(
            table_name, path=folder.path, source=table_format, schema=schema
        )
    return is_available
