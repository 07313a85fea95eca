"""A partitioned Parquet table with atomic commits.

Overwriting Parquet partitions in place loses rows if the job fails midway. Instead, Spark writes
each change to a new folder, and a small manifest then lists the folders that make up the table.
Unaffected partitions aren't rewritten, and no file is ever deleted.
"""

import random
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from itertools import count
from math import ceil
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    pmod,
)
from pyspark.sql.types import StructType

from streamgauge.storage.files import Location
from streamgauge.storage.history import VersionHistory

# Rows whose partition value is null get this label. It sorts after all dates.
UNDATED = "undated"

DEFAULT_FILE_BYTES = 128 * 2**20

_PARTITION_LABEL_COLUMN = "partition_label"
_MAX_BACKOFF_SECONDS = 2.0

# When a partition is compacted into several files, this many consecutive rows stay together.
_ROWS_PER_RUN = 4096

Transform = Callable[[DataFrame], DataFrame]

# Maps each partition label to its folders, relative to the table root.
PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class Snapshot:
    """One table version: its schema, folders by partition label, and commit metadata (`notes`)."""

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    partitions: PartitionFolders = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table at `root`, partitioned by the `partition` expression, usually a date.

    Write methods accept `notes`: metadata committed atomically with the rows, such as the input
    offset. Appends and compactions may run concurrently; any other rewrite raises
    `FileExistsError` and changes nothing if another writer commits first.
    """

    def __init__(self, root: Location, partition: Column | None = None):
        self.root = root
        self.label = coalesce(lit(partition).cast("string"), lit(UNDATED))
        self._history = VersionHistory(root / "versions")

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, or version 0 if nothing has been written yet."""
        version = self._history.latest_version()
        if not version:
            return Snapshot()
        manifest = self._history.read(version)
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(version, schema, manifest["partitions"], manifest["notes"])

    def read(self, predicate: Callable[[str], bool] = lambda label: True) -> DataFrame:
        """Read the partitions matching `predicate`. Later commits don't affect the result."""
        base = self.snapshot()
        if not base.version:
            raise FileNotFoundError(f"no table at {self.root.path}")
        return self.read_folders(
            _filter_partitions(base.partitions, predicate), base.schema
        )

    def read_folders(self, folders: PartitionFolders, schema: StructType) -> DataFrame:
        """Read the rows in the given table folders."""
        paths = [(self.root / name).path for name in _names(folders)]
        return self.root.spark.read.schema(schema).parquet(*paths)

    def append(self, rows: DataFrame, part: Column | None = None, **notes: Any) -> None:
        """Append rows. New columns are added to the schema and read as null for existing rows.

        Each integer `part` value is written to its own files, as if appended separately.
        """
        self.commit_staged(self.stage(rows, part), rows.schema, **notes)

    def stage(self, rows: DataFrame, part: Column | None = None) -> PartitionFolders:
        """Write rows to folders not yet visible to readers (the first phase of `append`)."""
        # Rebalancing gives small partitions one file each, and splits large ones over many tasks.
        return self._write(
            self._labelled(rows, part).hint("rebalance", _PARTITION_LABEL_COLUMN),
            uuid4().hex,
        )

    def commit_staged(
        self, staged: PartitionFolders, schema: StructType, **notes: Any
    ) -> None:
        """Commit staged folders (the second phase of `append`)."""
        self._commit_in_turn({}, staged, schema, notes)

    def rewrite(
        self,
        predicate: Callable[[str], bool],
        transform: Callable[[DataFrame | None], DataFrame],
        **notes: Any,
    ) -> None:
        """Replace the matching partitions with `transform(rows)`, passing None if none match."""
        base = self.snapshot()
        replaced = _filter_partitions(base.partitions, predicate)
        rows = transform(self.read_folders(replaced, base.schema) if replaced else None)
        self._commit(base, replaced, self.stage(rows), rows.schema, notes)

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        """Replace all rows."""
        self.rewrite(lambda label: True, lambda existing_df: rows, **notes)

    def merge(self, rows: DataFrame, merge_fn: Transform, **notes: Any) -> None:
        """Merge rows into their partitions; `merge_fn` reduces new and existing rows by key."""
        self._merge(rows, merge_fn, lambda: rows, notes)

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        merge_fn: Transform,
        within: Callable[[str], bool] = lambda label: True,
        **notes: Any,
    ) -> None:
        """Like `merge`, but a key may change partition, e.g. when partitioning by last activity.

        Scans the keys in the candidate partitions selected by `within` to find those to rewrite.
        """
        keys_df = rows.select(key).distinct()
        self._merge(
            rows, merge_fn, lambda: self.read(within).join(keys_df, key, "semi"), notes
        )

    def compact(
        self, max_folders: int = 8, file_bytes: int = DEFAULT_FILE_BYTES
    ) -> None:
        """Compact partitions with more than `max_folders` folders into files of about `file_bytes`.

        Skips partitions whose files average at least half that size, or that have no new data
        since their last compaction. Rows appended concurrently are preserved in their own files.
        """
        base = self.snapshot()
        prefix = f"compact-{file_bytes}-"
        file_counts = {}
        for label, names in base.partitions.items():
            if len(names) > max_folders and not all(prefix in name for name in names):
                num_files, total_bytes = self.files_and_bytes(names)
                if num_files > ceil(2 * total_bytes / file_bytes):
                    file_counts[label] = ceil(total_bytes / file_bytes)
        if not file_counts:
            return
        replaced = _filter_partitions(
            base.partitions, lambda label: label in file_counts
        )
        run_hash = expr(
            f"xxhash64(_metadata.file_path, _metadata.row_index div {_ROWS_PER_RUN})"
        )
        count_map = map_from_arrays(
            lit(list(file_counts)), lit(list(file_counts.values()))
        )
        existing_df = self.read_folders(replaced, base.schema)
        labelled_df = self._labelled(existing_df, pmod(run_hash, count_map[self.label]))
        compacted_df = labelled_df.repartition(
            sum(file_counts.values()), _PARTITION_LABEL_COLUMN
        )
        written = self._write(compacted_df, prefix + uuid4().hex)
        self._commit_in_turn(replaced, written, base.schema, {})

    def files_and_bytes(self, folder_names: Collection[str]) -> tuple[int, int]:
        """Return the number of data files in the given folders and their total size in bytes."""
        folder_stats = [(self.root / name).files_and_bytes() for name in folder_names]
        return sum(files for files, _ in folder_stats), sum(
            size for _, size in folder_stats
        )

    def unreferenced_folders(self) -> list[str]:
        """List folders not in the current version, safe to delete if no job is using the table."""
        referenced = set(_names(self.snapshot().partitions))
        write_ids = (self.root / "data").names()
        written = (
            name
            for write_id in write_ids
            for name in _names(self._folders_of(write_id))
        )
        return [(self.root / name).path for name in written if name not in referenced]

    def _merge(
        self,
        rows: DataFrame,
        merge_fn: Transform,
        get_affected_rows: Callable[[], DataFrame],
        notes: dict[str, Any],
    ) -> None:
        affected_labels = set()
        if self.snapshot().partitions:
            affected_labels = set(
                get_affected_rows().agg(collect_set(self.label)).first()[0]
            )
        self.rewrite(
            lambda label: label in affected_labels,
            lambda df: merge_fn(rows if df is None else rows.unionByName(df)),
            **notes,
        )

    def _labelled(self, rows: DataFrame, part: Column | None) -> DataFrame:
        part_number = coalesce(lit(part), lit(0))
        return rows.withColumn(
            _PARTITION_LABEL_COLUMN, concat_ws("~", part_number, self.label)
        )

    def _write(self, labelled_df: DataFrame, write_id: str) -> PartitionFolders:
        (self.root / "data" / write_id).write_rows(labelled_df, _PARTITION_LABEL_COLUMN)
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> PartitionFolders:
        folders: PartitionFolders = {}
        for name in (self.root / "data" / write_id).names():
            label = unquote(name.partition("=")[2]).partition("~")[2]
            folders.setdefault(label, []).append(f"data/{write_id}/{name}")
        return folders

    def _commit_in_turn(
        self,
        replaced: PartitionFolders,
        written: PartitionFolders,
        schema: StructType,
        notes: Mapping[str, Any],
    ) -> None:
        """Commit, retrying on conflict. Skip if another writer replaced any of the same folders."""
        for attempt in count():
            base = self.snapshot()
            if not set(_names(replaced)) <= set(_names(base.partitions)):
                return
            try:
                return self._commit(base, replaced, written, schema, notes)
            except FileExistsError:
                time.sleep(
                    random.uniform(
                        0, min(0.02 * (attempt + 1) ** 2, _MAX_BACKOFF_SECONDS)
                    )
                )

    def _commit(
        self,
        base: Snapshot,
        replaced: PartitionFolders,
        written: PartitionFolders,
        schema: StructType,
        notes: Mapping[str, Any],
    ) -> None:
        removed = set(_names(replaced))
        partitions = {
            label: [
                name for name in base.partitions.get(label, []) if name not in removed
            ]
            + written.get(label, [])
            for label in sorted(base.partitions | written)
        }
        manifest = {
            "schema": _merge_schemas(base.schema, schema).jsonValue(),
            "partitions": {
                label: names for label, names in partitions.items() if names
            },
            "notes": {**base.notes, **notes},
        }
        self._history.publish(base.version + 1, manifest)


def _filter_partitions(
    folders: PartitionFolders, predicate: Callable[[str], bool]
) -> PartitionFolders:
    return {label: names for label, names in folders.items() if predicate(label)}


def _names(folders: PartitionFolders) -> list[str]:
    return [name for names in folders.values() for name in names]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    types = {column.name: column.dataType.simpleString() for column in existing}
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if types.get(column.name, incoming_type) != incoming_type:
            raise TypeError(
                f"column {column.name} is {types[column.name]}, not {incoming_type}"
            )
    return StructType(
        [*existing, *(column for column in incoming if column.name not in types)]
    )
