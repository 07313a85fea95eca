"""Replay of archived rows into a landing folder, for backfills and recovery testing.

Rows are neither added nor modified. They are redelivered in batches (deliveries) so that jobs
that watch a landing folder can run on historical data.
"""

from collections import deque
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, replace

from streamgauge.sources.landing import (
    TIMESTAMP_OPTIONS,
    UNLIMITED_FILE_AGE_OPTIONS,
    LandingFolder,
)
from streamgauge.storage.files import Location

# Compressed text files aren't splittable across tasks, so cap their size.
_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": "250000", **TIMESTAMP_OPTIONS}


def delivery_number(ts_column: str, cutoffs: Sequence[datetime]) -> Column:
    """Bucket timestamps into deliveries: 1 before the first cutoff, 2 until the second, etc."""
    return sum(((col(ts_column) >= cutoff).cast("int") for cutoff in cutoffs), lit(1))


def split_into_deliveries(
    rows: DataFrame, ts_column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Return one DataFrame per delivery, using range filters that allow predicate pushdown."""
    lower_bounds = [lit(True), *(col(ts_column) >= cutoff for cutoff in cutoffs)]
    upper_bounds = [*(col(ts_column) < cutoff for cutoff in cutoffs), lit(True)]
    return [
        rows.filter(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def restore_lines(lines_df: DataFrame, folder: Location) -> LandingFolder:
    """Write the bodies of archived lines to line-delimited text files in a single batch."""
    # JSON treats LF and CR alike, but only LF would split the record across lines.
    single_line_body = replace("body", lit("\n"), lit("\r"))
    # Readers strip a byte order mark only from a file's first line; a leading space preserves it.
    bodies_df = lines_df.select(regexp_replace(single_line_body, r"\A\uFEFF", " $0"))
    folder.write_rows(bodies_df, file_format="text", **_OPTIONS)
    return LandingFolder(folder)


class Replay:
    """Replays rows one delivery at a time, partitioned by an integer `delivery` expression.

    All deliveries are staged in one parallel write. Each is then moved to the landing folder with
    a single rename, so a stream picks up all of its files in one micro-batch.
    """

    file_format = "parquet"

    def __init__(
        self,
        rows: DataFrame,
        delivery: Column,
        folder: Location,
        columns: Sequence[str] = ("*",),
    ):
        deliveries_df = rows.select(*columns, delivery.alias("delivery"))
        self.landing = folder / "landing"
        self.schema = deliveries_df.drop("delivery").schema
        self.delivered: list[int] = []
        self._waiting = folder / "waiting"
        self._waiting.write_rows(
            deliveries_df, "delivery", file_format=self.file_format, **_OPTIONS
        )
        delivery_ids = (int(name.partition("=")[2]) for name in self._waiting.names())
        self.pending = deque(sorted(delivery_ids))
        self.landing.make_folder()

    def deliver_next(self) -> bool:
        """Move the next pending delivery to the landing folder. Return False if none remain."""
        if not self.pending:
            return False
        delivery_id = self.pending.popleft()
        (self._waiting / f"delivery={delivery_id}").move_to(
            self.landing / f"delivery-{delivery_id}"
        )
        self.delivered.append(delivery_id)
        return True

    def stream(self) -> DataFrame:
        """Read the landing folder as a stream."""
        reader = self.landing.spark.readStream.schema(self.schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.load(
            self.landing.path, self.file_format, recursiveFileLookup=True
        )


class LineReplay(Replay):
    """Replays raw lines as JSON files, wrapping each in an envelope of its archived columns."""

    file_format = "json"

    @property
    def source(self) -> LandingFolder:
        """The landing folder that receives the replayed lines."""
        return LandingFolder(self.landing, envelope=self.schema.toDDL())
