"""Materialize intermediate results between the steps of an operator."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from streamgauge.operators.joins import lookup
from streamgauge.session import default_settings
from streamgauge.storage.workspace import materialize_with_metrics

# Broadcast threshold for tables of a few numeric columns. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000

# A step's shuffle files are no longer needed once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class MaterializedRows(NamedTuple):
    """A DataFrame persisted to shared storage to survive executor loss, and its row count."""

    rows: DataFrame
    size: int

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small. For fixed-width rows only."""
        return broadcast_if_small(self.rows, self.size)

    def looked_up_by(
        self, facts: DataFrame, key: str, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to this table, broadcasting it if small and salting hot keys otherwise."""
        if self.size <= MAX_BROADCAST_ROWS:
            return facts.join(self.join_side(), key, how)
        return lookup(facts, self.rows, [key], [spread_by], how)


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if `size`, measured in narrow rows, is at most `MAX_BROADCAST_ROWS`."""
    return broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def store(rows: DataFrame) -> MaterializedRows:
    """Compute the rows once, into a table under `spark.checkpoint.dir`."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        materialized, metrics = materialize_with_metrics(rows, size=count("*"))
    return MaterializedRows(materialized, metrics["size"])
