"""Test that versioned table commits are atomic and work folders use shared storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, pmod

from streamgauge.sinks.parquet import append_table
from streamgauge.storage.history import VersionHistory
from streamgauge.storage.versioned import VersionedTable
from streamgauge.storage.workspace import SHARED_FOLDER_SETTING, materialize, new_folder
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def table(spark, folder):
    """Create a table of IDs 0 to 3, each with an amount of 1, partitioned by ID parity."""
    versioned_table = VersionedTable(folder / "table", col("id") % 2)
    versioned_table.append(make_amounts_df(spark, 0, 4))
    return versioned_table


def make_amounts_df(spark, start, end):
    return spark.range(start, end).withColumn("amount", lit(1).cast("bigint"))


def summed(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_partitions(spark, table):
    before = table.snapshot()
    pre_merge_df = table.read()
    table.merge(make_amounts_df(spark, 3, 4), summed)
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 1), (2, 1), (3, 2)]
    assert collect_sorted_tuples(pre_merge_df) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert table.snapshot().partitions["0"] == before.partitions["0"]
    assert table.unreferenced_folders() == [
        (table.root / before.partitions["1"][0]).path
    ]


def test_upsert_moves_row_and_skips_unaffected_partitions(spark, folder):
    table = VersionedTable(folder, col("amount"))
    table.append(spark.range(1, 4).withColumn("amount", col("id")))
    before = table.snapshot().partitions
    table.upsert(make_amounts_df(spark, 0, 2), "id", summed)
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 2), (2, 2), (3, 3)]
    assert table.unreferenced_folders() == [(folder / before["1"][0]).path]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_amounts_df(spark, 0, 100).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)
    assert table.read().count() == 4


def test_rewrite_conflict_preserves_concurrent_append(spark, table):
    def append_during_rewrite(existing_df):
        table.append(make_amounts_df(spark, 4, 5))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite(lambda partition: True, append_during_rewrite)
    assert table.read().count() == 5


def test_concurrent_commits_preserve_all_rows(spark, folder):
    num_writers, num_appends = 6, 10
    barrier = Barrier(num_writers)

    def write(writer_id):
        table = VersionedTable(folder / "shared")
        for i in range(writer_id * num_appends, (writer_id + 1) * num_appends):
            df = spark.range(i, i + 1)
            staged = table.stage(df)
            barrier.wait(timeout=120)
            table.commit_staged(staged, df.schema)

    with ThreadPoolExecutor(num_writers) as pool:
        list(pool.map(write, range(num_writers)))
    assert collect_sorted_tuples(VersionedTable(folder / "shared").read()) == [
        (i,) for i in range(60)
    ]


def test_compaction_targets_file_size_and_is_idempotent(spark, folder):
    table = VersionedTable(folder)
    df = spark.range(60_000).selectExpr("xxhash64(id) as id")
    table.append(df, part=pmod("id", 20))
    num_files, total_bytes = table.files_and_bytes(
        *table.snapshot().partitions.values()
    )
    for _ in range(2):
        table.compact(max_folders=0, file_bytes=total_bytes // 3 + 1)
    assert (num_files, len(table.read().inputFiles()), table.snapshot().version) == (
        20,
        3,
        2,
    )
    assert table.read().count() == 60_000 and df.exceptAll(table.read()).isEmpty()


@pytest.mark.parametrize("rival", ["append", "compaction"])
def test_compaction_does_not_lose_or_duplicate_concurrent_writes(
    spark, table, monkeypatch, rival
):
    table.append(make_amounts_df(spark, 4, 6))
    other_writer = VersionedTable(table.root, col("id") % 2)
    original_read = table.read_folders

    def read_after_concurrent_commit(folders, schema):
        other_writer.append(make_amounts_df(spark, 6, 8))
        if rival == "compaction":
            other_writer.compact(max_folders=1)
        return original_read(folders, schema)

    monkeypatch.setattr(table, "read_folders", read_after_concurrent_commit)
    table.compact(max_folders=1)
    assert collect_sorted_tuples(other_writer.read()) == collect_sorted_tuples(
        make_amounts_df(spark, 0, 8)
    )
    assert len(other_writer.read().inputFiles()) == (4 if rival == "append" else 2)


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(spark.range(4, 5).withColumn("note", lit("new")))
    assert collect_sorted_tuples(table.read().filter("id >= 3")) == [
        (3, 1, None),
        (4, None, "new"),
    ]
    with pytest.raises(TypeError, match="amount"):
        table.append(spark.range(1).withColumn("amount", lit("one")))


def test_compaction_preserves_rows_and_commit_metadata(spark, table):
    table.append(make_amounts_df(spark, 4, 5), consumed=5)
    table.compact(max_folders=1)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_amounts_df(spark, 0, 5)
    )
    assert [len(names) for names in table.snapshot().partitions.values()] == [1, 1]
    assert table.snapshot().notes == {"consumed": 5}


def test_history_finds_latest_version_and_rejects_overwrites(folder):
    history = VersionHistory(folder / "history")
    for version in range(20):
        assert history.latest_version() == version
        history.publish(version + 1, {"after": version})
    with pytest.raises(FileExistsError):
        history.publish(3, {})
    assert history.read(3) == {"after": 2}


def test_lines_are_read_backwards_across_buffer_boundaries(folder, monkeypatch):
    monkeypatch.setattr("streamgauge.storage.files._READ_BYTES", 3)
    (folder / "lines").publish_text("żółw 🐢\n\na\nlast one")
    assert list((folder / "lines").lines_backwards()) == [
        "last one",
        "a",
        "",
        "żółw 🐢",
    ]


def test_parquet_table_keeps_schema_when_empty_and_supports_appends(spark, folder):
    assert append_table(
        make_amounts_df(spark, 0, 0), folder / "plain", "id"
    ).columns == ["id", "amount"]
    append_table(make_amounts_df(spark, 0, 2), folder / "plain", "id")
    assert (
        append_table(make_amounts_df(spark, 1, 3), folder / "plain", "id").count() == 4
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


def test_shared_folder_is_required_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda key, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_folder(session, "work")
