"""Tables maintained incrementally from a stream, with support for late-arriving rows.

A windowed streaming aggregation must drop rows older than its watermark and evict its state. A
live table does neither. New records are deduplicated through a ledger and then merged into the
table. Both are partitioned by a hash bucket of the key and by date, so the cost of a micro-batch
depends on the keys and dates it touches rather than on the size of the history.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from streamgauge.functions.clock import utc_date
from streamgauge.storage.files import Location
from streamgauge.storage.ledger import DeduplicationLedger
from streamgauge.storage.versioned import UNDATED, VersionedTable
from streamgauge.streaming.journal import JournalledStream

DEFAULT_BUCKETS = 8

_ASIDE = "aside"

PartitionPredicate = Callable[[str], bool]


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme with partitions named `<hash bucket of the key>/<date>`.

    The date comes from the `dated_by` column for table rows and `entry_time` for ledger records.
    """

    key: str
    buckets: int
    dated_by: str
    entry_time: str = "ts"

    def label(self, time_col: Column | str) -> Column:
        """Return the partition name for a row's key and the given timestamp."""
        return concat_ws("/", self._bucket(), _day_label(time_col))

    def in_buckets_of(self, df: DataFrame) -> PartitionPredicate:
        """Return a predicate matching all partitions of the buckets present in `df`."""
        min_dates = self._first_days(df, self.entry_time)
        return lambda partition_name: partition_name.partition("/")[0] in min_dates

    def since(self, df: DataFrame, time_col: Column | str) -> PartitionPredicate:
        """Return a predicate matching each bucket in `df` from its earliest date onward."""
        min_dates = self._first_days(df, time_col)

        def is_affected(partition_name: str) -> bool:
            bucket, _, day = partition_name.partition("/")
            return bucket in min_dates and day >= min_dates[bucket]

        return is_affected

    def on_days(self, df: DataFrame, *time_cols: Column | str) -> PartitionPredicate:
        """Return a predicate matching the partitions that `df` maps to for any of `time_cols`."""
        partitions_df = df.select(
            explode(array(*map(self.label, time_cols)))
        ).distinct()
        partition_names = {
            partition_name for (partition_name,) in partitions_df.collect()
        }
        return lambda partition_name: partition_name in partition_names

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), self.buckets).cast("string")

    def _first_days(self, df: DataFrame, time_col: Column | str) -> dict[str, str]:
        return dict(
            df.groupBy(self._bucket()).agg(_day_label(F.min(time_col))).collect()
        )


class LiveTable(JournalledStream):
    """A table under `root`, updated from a stream that is deduplicated on `dedup_keys`.

    Without deduplication keys the ledger is unused, and `fold` itself must be idempotent. Records
    matching `set_aside` are stored in separate ledger partitions as a side output.
    """

    def __init__(
        self,
        root: Location,
        stream_df: DataFrame,
        layout: PartitionLayout,
        dedup_keys: Sequence[str] = (),
        set_aside: Column | bool = False,
    ):
        super().__init__(root, stream_df)
        self.layout = layout
        self.table = VersionedTable(root / "table", layout.label(layout.dated_by))
        if self.table.snapshot().notes.get("buckets", layout.buckets) != layout.buckets:
            raise ValueError(
                f"the table at {root.path} was laid out in another number of buckets"
            )
        partition_col = concat_ws(
            "/", layout.label(layout.entry_time), when(lit(set_aside), _ASIDE)
        )
        self._ledger = DeduplicationLedger(
            VersionedTable(root / "ledger", partition_col),
            dedup_keys,
            layout.entry_time,
        )

    @abstractmethod
    def fold(self, new_df: DataFrame, **notes: Any) -> None:
        """Merge new records into the table in a single commit, with `notes` as its metadata."""

    def take(self, batch_df: DataFrame) -> None:
        def merge_batch(new_df: DataFrame, **notes: Any) -> None:
            self.fold(new_df, buckets=self.layout.buckets, **notes)

        if self._ledger.identity:
            self._ledger.pass_on(batch_df, self.table, merge_batch)
        else:
            merge_batch(batch_df)

    def read(self) -> DataFrame:
        """Return the table as of the latest commit."""
        return self.table.read()

    def entries(
        self, partition_filter: PartitionPredicate = lambda partition_name: True
    ) -> DataFrame:
        """Return the deduplicated records in the ledger partitions that match the filter."""
        return self._ledger.records.read(partition_filter)

    def entries_set_aside(self) -> DataFrame:
        """Return the side output: the records that matched `set_aside`."""
        return self.entries(lambda partition_name: partition_name.endswith(_ASIDE))


def _day_label(time_col: Column | str) -> Column:
    return coalesce(utc_date(time_col).cast("string"), lit(UNDATED))
