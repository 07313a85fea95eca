"""Deduplication of records from at-least-once exporters, however late the duplicates arrive.

Duplicates share a timestamp, so they land in the same partition of a table partitioned by it.
Only the partitions that a batch touches are scanned, and deduplication state never expires.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from streamgauge.operators.dedup import drop_copies
from streamgauge.storage.versioned import VersionedTable

# A ledger partition is compacted once it has more than this many folders.
MAX_FOLDERS = 16


def filter_new_rows(
    df: DataFrame, table: VersionedTable, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per key not yet in the table. Duplicates must have the same `time_col`."""
    deduped_df = drop_copies(df, key_cols)
    if not table.snapshot().partitions:
        return deduped_df
    micros = unix_micros(time_col)
    labels, *bounds = df.agg(
        collect_set(table.label), F.min(micros), F.max(micros)
    ).first()
    min_ts, max_ts = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    affected_labels = set(labels)
    existing_df = table.read(lambda label: label in affected_labels)
    candidates_df = existing_df.filter(
        col(time_col).between(min_ts, max_ts) | isnull(time_col)
    )
    join_condition = [
        deduped_df[name].eqNullSafe(candidates_df[name]) for name in key_cols
    ]
    return deduped_df.join(candidates_df, join_condition, "anti")


@dataclass(frozen=True)
class DeduplicationLedger:
    """Tracks seen rows in `records` so that each key reaches a target table exactly once."""

    records: VersionedTable
    identity: Sequence[str]
    time: str

    def pass_on(
        self, batch_df: DataFrame, target: VersionedTable, merge_fn: Callable
    ) -> None:
        """Append the batch's new records to the ledger and call `merge_fn(new_df, **notes)` once.

        `merge_fn` must commit the notes together with its change to the target. If it fails, the
        next call retries it first.
        """
        self._fold_latest(target, merge_fn)
        new_df = filter_new_rows(batch_df, self.records, self.identity, self.time)
        staged = self.records.stage(new_df)
        if staged or not target.snapshot().version:
            entry_no = self.records.snapshot().notes.get("entry_no", 0) + 1
            self.records.commit_staged(
                staged, new_df.schema, entry_no=entry_no, latest=staged
            )
            self._fold_latest(target, merge_fn)
            self.records.compact(MAX_FOLDERS)

    def _fold_latest(
        self, target: VersionedTable, merge_fn: Callable[..., None]
    ) -> None:
        snapshot = self.records.snapshot()
        if snapshot.notes.get("entry_no") != target.snapshot().notes.get("entry_no"):
            new_df = self.records.read_folders(
                snapshot.notes["latest"], snapshot.schema
            )
            merge_fn(new_df, entry_no=snapshot.notes["entry_no"])
