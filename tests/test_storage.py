"""Test table storage, the data lake layout and scratch space."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, list_data_files, day, make_df
from tillhouse.sources.csv_file import read_csv_file, write_csv_file
from tillhouse.sources.extracts import get_extract_table
from tillhouse.sources.files import ManagedFolder
from tillhouse.sources.schemas import BIGINT, DATE, STRING, TRANSACTIONS, schema
from tillhouse.sources.scratch import materialize, get_scratch_root, short_lived
from tillhouse.sources.table import (
    BY_DAY,
    MissingColumnsError,
    Table,
    partition_by_hash,
)

NOTES_SCHEMA = schema(key=STRING, size=BIGINT, utc_date=DATE)
FIRST, SECOND, THIRD = (day(f"2023-01-0{number}") for number in (1, 2, 3))
STORED_ROWS = [("a", 1, FIRST), ("b", 2, SECOND), (None, 3, THIRD), ("d", 4, THIRD)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    notes_table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA, BY_DAY)
    notes_table.overwrite(make_df(spark, NOTES_SCHEMA, STORED_ROWS))
    return notes_table


def test_missing_table_reads_as_empty_but_read_checked_raises(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "absent"), NOTES_SCHEMA, BY_DAY)
    assert missing_table.read().dtypes == [
        ("key", "string"),
        ("size", "bigint"),
        ("utc_date", "date"),
    ]
    assert missing_table.read().isEmpty() and missing_table.partitions() == []
    with pytest.raises(FileNotFoundError):
        missing_table.read_checked()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
@pytest.mark.parametrize("partitioning", [None, BY_DAY, partition_by_hash("key", 4)])
def test_round_trip_preserves_rows_and_schema(
    spark, tmp_path, partitioning, file_format
):
    notes_table = Table(
        spark,
        str(tmp_path / "notes"),
        NOTES_SCHEMA,
        partitioning,
        file_format=file_format,
    )
    notes_table.overwrite(make_df(spark, NOTES_SCHEMA, STORED_ROWS))
    assert (
        notes_table.read_checked().schema == notes_table.file_schema() == NOTES_SCHEMA
    )
    assert_rows_equal(notes_table.read(), STORED_ROWS)


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    existing_files = list_data_files(table.path)
    table.replace_partitions(make_df(spark, NOTES_SCHEMA, [("e", 5, THIRD)]))
    assert_rows_equal(table.read(), [*STORED_ROWS[:2], ("e", 5, THIRD)])
    assert {
        name for name in existing_files if str(THIRD) not in name
    } <= list_data_files(table.path)


def test_overwrite_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(make_df(spark, NOTES_SCHEMA, [("e", 5, THIRD)]))
    assert_rows_equal(table.read(), [("e", 5, THIRD)])


def test_read_scans_only_requested_partitions(table):
    df = table.read([SECOND, day("2030-01-01")])
    assert_rows_equal(df, [STORED_ROWS[1]])
    assert len(df.inputFiles()) == 1


def test_merge_moves_keys_across_partitions_and_can_empty_a_partition(spark, table):
    unchanged_files = {
        name for name in list_data_files(table.path) if str(FIRST) in name
    }
    updates_df = make_df(spark, NOTES_SCHEMA, [("b", 20, THIRD), (None, 30, THIRD)])
    table.merge(
        updates_df, ["key"], retired=make_df(spark, NOTES_SCHEMA, [STORED_ROWS[1]])
    )
    assert_rows_equal(
        table.read(),
        [STORED_ROWS[0], ("b", 20, THIRD), (None, 30, THIRD), STORED_ROWS[3]],
    )
    assert unchanged_files <= list_data_files(table.path)
    assert not list_data_files(f"{table.path}.merge")


def test_compact_preserves_rows_and_writes_one_file_per_partition(spark, table):
    table.append(make_df(spark, NOTES_SCHEMA, STORED_ROWS))
    table.compact()
    assert_rows_equal(table.read(), STORED_ROWS * 2)
    assert len(list_data_files(table.path)) == 3


def test_lake_can_be_used_as_read_only_extract_source(spark, tiny_lake):
    root = str(Path(tiny_lake.bronze_root).parent)
    staging_table = get_extract_table(spark, root, "transaction_log_stage")
    assert staging_table.read_checked().count() == 4
    with pytest.raises(PermissionError):
        staging_table.overwrite(make_df(spark, TRANSACTIONS, []))
    with pytest.raises(FileNotFoundError):
        get_extract_table(spark, f"{root}/elsewhere", "users")


def test_merge_interrupted_during_commit_is_recovered(spark, table, monkeypatch):
    def truncate_partition_and_fail(self, df):
        df.drop("utc_date").limit(0).write.parquet(
            f"{self.path}/utc_date={THIRD}", "overwrite"
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_put_in_place", truncate_partition_and_fail)
        table.merge(
            make_df(spark, NOTES_SCHEMA, [("d", 40, THIRD)]), ["key"], batch_id=7
        )
    assert_rows_equal(table.read(), STORED_ROWS[:2])

    assert_rows_equal(table.read_for_merge(), [*STORED_ROWS[:3], ("d", 40, THIRD)])
    assert table.has_merged(7) and not table.has_merged(8)


@pytest.mark.parametrize("write", [Table.overwrite, Table.replace_partitions])
def test_interrupted_merge_is_not_replayed_over_newer_writes(
    spark, table, monkeypatch, write
):
    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_put_in_place", fail_commit)
        table.merge(make_df(spark, NOTES_SCHEMA, [("d", 40, THIRD)]), ["key"])
    write(table, make_df(spark, NOTES_SCHEMA, [*STORED_ROWS, ("e", 5, THIRD)]))
    table.append(make_df(spark, NOTES_SCHEMA, [("f", 6, THIRD)]))
    assert_rows_equal(table.read(), [*STORED_ROWS, ("e", 5, THIRD), ("f", 6, THIRD)])


def test_append_once_completes_partially_written_batch_idempotently(
    spark, table, monkeypatch
):
    original_append = Table.append
    batch = [("a", 1, FIRST), ("a", 1, FIRST), ("e", 1, THIRD)]

    def append_one_row_and_fail(self, df, **options):
        original_append(self, df.filter("key = 'a'").limit(1), **options)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", append_one_row_and_fail)
        table.append_once(make_df(spark, NOTES_SCHEMA, batch), 3)
    for _ in range(2):
        table.append_once(
            make_df(spark, NOTES_SCHEMA, batch).withColumn("size", F.lit(9)),
            3,
            ["size"],
        )
    assert_rows_equal(
        table.read(), [*STORED_ROWS, ("a", 1, FIRST), ("a", 9, FIRST), ("e", 9, THIRD)]
    )


def test_append_ignores_temporary_files_from_aborted_write(spark, table):
    partition_dir = Path(table.path, f"utc_date={FIRST}")
    stale_temp_dir = Path(
        table.path, "_temporary/0/task_202301010000_0001_m_000000", partition_dir.name
    )
    shutil.copytree(partition_dir, stale_temp_dir.with_name(f"utc_date={SECOND}"))
    table.append(make_df(spark, NOTES_SCHEMA, [("e", 5, THIRD)]))
    assert_rows_equal(table.read(), [*STORED_ROWS, ("e", 5, THIRD)])


def test_missing_column_raises_unless_optional(table):
    evolved_table = replace(
        table, schema=schema(key=STRING, colour=STRING, utc_date=DATE)
    )
    with pytest.raises(MissingColumnsError, match="colour"):
        evolved_table.read_checked()
    assert_rows_equal(
        replace(evolved_table, optional=("colour",)).read_checked([FIRST]),
        [("a", None, FIRST)],
    )


@pytest.mark.parametrize(
    "folder, partition_by", [("2023/first", []), ("", ["utc_date"])]
)
def test_staging_table_supports_nested_and_partitioned_layouts(
    spark, lake, folder, partition_by
):
    df = make_df(spark, TRANSACTIONS, [{"order_id": "W1", "utc_date": FIRST}])
    path = f"{lake.stage_root}/transaction_log/{folder}"
    df.withColumn("extra", F.lit(1)).write.partitionBy(*partition_by).parquet(path)
    assert lake.stage("transaction_log").read_checked().collect() == df.collect()


def test_unknown_table_raises_with_table_name(lake):
    with pytest.raises(ValueError, match="Unknown table 'orders'"):
        lake.bronze("orders")


def test_csv_export_sorts_rows_writes_null_literal_and_overwrites_existing_file(
    spark, tmp_path
):
    path = tmp_path / "gold" / "notes.csv"
    write_csv_file(make_df(spark, NOTES_SCHEMA, []), str(path), ["size"])
    assert path.read_text() == "key,size,utc_date\n"

    write_csv_file(
        make_df(spark, NOTES_SCHEMA, STORED_ROWS[:1:-1]), str(path), ["size"]
    )
    assert path.read_text() == "key,size,utc_date\nnull,3,2023-01-03\nd,4,2023-01-03\n"
    assert_rows_equal(read_csv_file(spark, str(path), NOTES_SCHEMA), STORED_ROWS[2:])


def test_intermediate_results_are_materialized_in_shared_checkpoint_dir(spark):
    root = get_scratch_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())
    with short_lived(spark) as materialize_temp:
        files = [
            Path(file.removeprefix("file://"))
            for file in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
