"""Process the rows of each micro-batch in a batch job, without a callback from Spark.

A stateless stream appends its rows to a journal. Whenever batches commit, the job processes only
their files and then checkpoints its position. A crash between those two steps replays the files,
so processing must be idempotent.
"""

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from streamgauge.storage.files import Location
from streamgauge.storage.history import VersionHistory
from streamgauge.streaming.file_log import FileLog
from streamgauge.streaming.monitor import QueryMonitor

# The journal is partitioned by micro-batch start time, in epoch milliseconds.
_BATCH_STAMP_COLUMN = "batch_stamp"


class JournalledStream(ABC):
    """A journal-backed streaming job. A new instance on the same `root` resumes the last one."""

    def __init__(self, root: Location, stream_df: DataFrame):
        self.root = root
        self.monitor = QueryMonitor(root / "events", after_batches=self.refresh)
        self._stream = stream_df
        self._taken = VersionHistory(root / "taken")

    @abstractmethod
    def take(self, batch_df: DataFrame) -> None:
        """Merge the rows of newly committed micro-batches into the result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def drain(self, feed: Callable[[], bool] | None = None) -> None:
        """Process all available input, plus any that `feed` adds, then stop."""
        self.monitor.drain(self._writer(), feed)
        self.refresh()

    def run_for(self, seconds: float) -> None:
        """Process live input for `seconds`, then stop."""
        self.monitor.run_for(self._writer(), seconds)
        self.refresh()

    def refresh(self) -> None:
        """Process the journal files committed since the last refresh."""
        version, last_batch_ms = self._position()
        log = FileLog(self.root / "journal" / "_spark_metadata")
        paths = log.latest_paths(
            lambda entry: _parse_batch_stamp(entry["path"]) > last_batch_ms
        )
        if paths or not version:
            self.take(self.root.spark.read.schema(self._stream.schema).parquet(*paths))
            self._taken.publish(
                version + 1, max(map(_parse_batch_stamp, paths), default=0)
            )

    def _position(self) -> tuple[int, int]:
        """Return the checkpoint version and the timestamp of the last processed batch."""
        version = self._taken.latest_version()
        return version, self._taken.read(version) if version else 0

    def _writer(self) -> DataStreamWriter:
        if time.time() * 1_000 <= self._position()[1]:
            raise RuntimeError(
                "this host's clock is behind the job, so batches would be skipped"
            )
        return (
            self._stream.withColumn(
                _BATCH_STAMP_COLUMN, unix_millis(current_timestamp())
            )
            .writeStream.format("parquet")
            .partitionBy(_BATCH_STAMP_COLUMN)
            .option("path", (self.root / "journal").path)
            .option("checkpointLocation", (self.root / "checkpoint").path)
        )


def _parse_batch_stamp(path: str) -> int:
    return int(re.search(rf"/{_BATCH_STAMP_COLUMN}=(\d+)/[^/]*$", path)[1])
