"""Backfill a live table from the archive, stopping and restarting the stream partway through."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from streamgauge.plans.periods import WEEKLY_CUTOFFS
from streamgauge.sources.replay import Replay, delivery_number
from streamgauge.sources.tables import read_table
from streamgauge.storage.sizing import estimated_bytes
from streamgauge.storage.workspace import new_folder
from streamgauge.streaming.journal import JournalledStream
from streamgauge.streaming.live_table import LiveTable

# The arrival timestamp column of each table.
ARRIVAL_TIMES = {
    "log_records": "exported_at",
    "counter_samples": "exported_at",
    "query_progress": "exported_at",
    "run_starts": "ts",
    "run_ends": "seen_at",
}

# A backfilled table's bucket count scales with the archive size, capped at MAX_BUCKETS.
BYTES_PER_BUCKET = 2**31
MAX_BUCKETS = 1024


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    job_class: type[JournalledStream],
    cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS,
    **tables: Sequence[str],
) -> DataFrame:
    """Replay each table's given columns, split by arrival time, into `job_class(root, *streams)`.

    The job is stopped after the first delivery. A new instance, which shares only the root
    directory with it, then processes each remaining delivery as one micro-batch.
    """
    folder = new_folder(spark, "backfill")
    archive = {name: read_table(spark, data_dir, name) for name in tables}
    replays = [
        Replay(
            df,
            delivery_number(ARRIVAL_TIMES[name], cutoffs),
            folder / name,
            tables[name],
        )
        for name, df in archive.items()
    ]
    buckets = min(
        MAX_BUCKETS, 1 + sum(map(estimated_bytes, archive.values())) // BYTES_PER_BUCKET
    )
    options = {"buckets": buckets} if issubclass(job_class, LiveTable) else {}

    def deliver_next_batch() -> bool:
        return sum(replay.deliver_next() for replay in replays) > 0

    def start_job() -> JournalledStream:
        deliver_next_batch()
        return job_class(
            folder / "job", *(replay.stream() for replay in replays), **options
        )

    start_job().drain()
    resumed_job = start_job()
    resumed_job.drain(feed=deliver_next_batch)
    return resumed_job.read()
