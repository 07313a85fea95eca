"""Maintain running totals from input batches that may be late, duplicated or overlapping."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from streamgauge.functions.clock import utc_date
from streamgauge.operators import batches, counters
from streamgauge.storage.files import Location
from streamgauge.storage.ledger import DeduplicationLedger
from streamgauge.storage.versioned import Transform, VersionedTable


@dataclass(frozen=True)
class RunningTotals:
    """Aggregates each record into a table exactly once, even if it is redelivered.

    `as_updates` converts records to table rows, and `combine` aggregates those rows by key.
    Set `moving_key` to that key if an update can move a row to another partition. Duplicates of a
    record share its `exported_at`, whose date partitions the deduplication ledger.
    """

    table: VersionedTable
    identity: Sequence[str]
    as_updates: Transform
    combine: Transform
    moving_key: str | None = None

    def apply(self, batch_df: DataFrame) -> None:
        """Merge previously unseen records into the affected partitions."""
        ledger_table = VersionedTable(
            self.table.root / "ledger", utc_date("exported_at")
        )
        DeduplicationLedger(ledger_table, self.identity, "exported_at").pass_on(
            batch_df, self.table, self._merge
        )

    def _merge(self, new_records: DataFrame, **metadata: Any) -> None:
        if self.moving_key:
            self.table.upsert(
                self.as_updates(new_records), self.moving_key, self.combine, **metadata
            )
        else:
            self.table.merge(self.as_updates(new_records), self.combine, **metadata)


def query_status(root: Location) -> RunningTotals:
    """Track each query's latest state and totals from progress records.

    The table is partitioned by the query's last activity date.
    """
    table = VersionedTable(root, utc_date("last_ts"))
    return RunningTotals(
        table,
        ["run_id", "batch_id"],
        batches.status_updates,
        batches.combine_status,
        "query_id",
    )


def counter_hours(root: Location) -> RunningTotals:
    """Track the hourly rollup of host counters from valid samples with a `delivery` number."""
    table = VersionedTable(root, utc_date("hour_start"))
    return RunningTotals(
        table, ["sample_id"], counters.hourly_updates, counters.combine_hours
    )
