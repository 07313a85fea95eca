"""Plain append-only Parquet tables for immutable, single-writer results."""

from pyspark.sql import DataFrame

from streamgauge.storage.files import Location


def append_table(df: DataFrame, folder: Location, *partition_columns: str) -> DataFrame:
    """Append the rows, partitioned by the given columns, and return the full table."""
    # Rebalancing gives small partitions one file each, and splits large ones over many tasks.
    output_df = df.hint("rebalance", *partition_columns) if partition_columns else df
    folder.write_rows(output_df, *partition_columns, mode="append")
    return folder.spark.read.schema(df.schema).parquet(folder.path).select(*df.columns)
