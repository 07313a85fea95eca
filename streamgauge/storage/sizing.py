"""DataFrame size estimates for broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame

# Below this many stored bytes per core, a table's few row groups would leave most cores idle.
SMALL_BYTES_PER_CORE = 8 * 2**20

# Each scan task sends its sketch of a group to a single merge task. Sketch scans are coalesced to
# this many tasks so that the merge cost doesn't grow with the table.
MAX_SKETCHES = 10_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame, which is derived from its file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table across all cores before expensive per-row work, only if it is small."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(rows) < cores * SMALL_BYTES_PER_CORE
    return rows.repartition(cores, key) if is_small else rows
