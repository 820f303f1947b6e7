"""Test what erasure and compaction rewrite or preserve, including on reruns. Emails are fake."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    list_data_files,
    day,
    run_duckdb,
    make_df,
    rows_read_by_stage,
    sorted_rows,
)
from tests.tiny_shop import FETCH_DAY, hit, order, user
from tillhouse.plans import compaction, dimensions
from tillhouse.plans.erasure import erase_closed_accounts
from tillhouse.plans.fetch import write_to_stage
from tillhouse.plans.queries import bronze_compaction
from tillhouse.plans.silver import write_silver
from tillhouse.sources.schemas import CLICKSTREAM, TRANSACTIONS, USERS
from tillhouse.sources.table import BY_DAY, Table


def inject_publish_failure(patch, table_name: str) -> None:
    original_publish = Table._put_in_place

    def publish_or_fail(table, df):
        if table.path.endswith(table_name):
            raise OSError("stopped for the test")
        original_publish(table, df)

    patch.setattr(Table, "_put_in_place", publish_or_fail)


def test_interrupted_erasure_completes_on_rerun_and_leaves_no_pii(
    spark, lake, monkeypatch
):
    def make_account(user_id, updated_at, email, status):
        return user(user_id, updated_at, None) | {
            "email": email,
            "account_status": status,
        }

    accounts = [
        make_account(1, "2023-01-01", "gone@mail.example", "active"),
        make_account(1, "2023-02-01", "shared@mail.example", "closed"),
        make_account(2, "2023-02-01", "shared@mail.example", "closed"),
        make_account(2, "2023-03-01", None, None),
    ]
    orders = [
        *[order("W1", "2023-03-01", email=" GONE@mail.example")] * 2,
        order("W2", "2023-03-01", email=None),
        order("W3", "2023-03-02", email="shared@mail.example"),
    ]
    hits_df = make_df(
        spark, CLICKSTREAM, [hit(1, "2023-03-01", email="gone@mail.example")]
    )
    lake.bronze("users").overwrite(make_df(spark, USERS, accounts))
    lake.bronze("transaction_log").overwrite(make_df(spark, TRANSACTIONS, orders))
    write_to_stage(
        lake.bronze("clickstream"), hits_df.withColumn("undeclared", F.lit(7))
    )
    write_silver(lake, make_df(spark, TRANSACTIONS, orders))
    dimensions.upsert_users(lake, make_df(spark, USERS, accounts[:1]))
    root = Path(lake.bronze_root).parent
    unaffected_files = {name for name in list_data_files(root) if "2023-03-02" in name}

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "clickstream")
        erase_closed_accounts(lake, FETCH_DAY)
    counts_df = erase_closed_accounts(lake, FETCH_DAY).drop("run_date")
    assert_rows_equal(
        counts_df,
        [
            ("bronze_users", 0, 2),
            ("bronze_transaction_log", 2, 0),
            ("bronze_clickstream", 1, 0),
            ("silver_transactions", 2, 0),
            ("silver_current_users.revisions", 0, 1),
        ],
    )

    files = list_data_files(root)
    assert len(unaffected_files) == 2 and unaffected_files <= files
    for name in files:
        assert (
            "gone@" not in str(pq.ParquetFile(root / name).read().to_pylist()).lower()
        )
    expected_emails = zip(["erased-1", "erased-1", None, "shared@mail.example"])
    assert_rows_equal(
        lake.silver_transactions().read().select("email"), expected_emails
    )
    assert spark.read.parquet(lake.bronze("clickstream").path).first().undeclared == 7
    assert_rows_equal(lake.bronze("users").read().select("user_id"), [(2,), (2,)])
    erase_closed_accounts(lake, FETCH_DAY)
    assert list_data_files(root) == files


def test_erasure_keeps_hits_with_closed_account_user_id(spark, lake):
    closed_user = user(1, "2023-01-01", None) | {
        "email": "a@mail.example",
        "account_status": "closed",
    }
    hits_df = make_df(
        spark,
        CLICKSTREAM,
        [hit(n, "2023-03-01", email=closed_user["email"]) for n in (1, 2)],
    )
    user_id_col = F.when(F.col("hitid_low") == 1, 1).cast("long")
    lake.bronze("users").overwrite(make_df(spark, USERS, [closed_user]))
    lake.declare_columns("clickstream", "user_id bigint")
    lake.bronze("clickstream").overwrite(hits_df.withColumn("user_id", user_id_col))

    erase_closed_accounts(lake, FETCH_DAY)
    result_df = lake.bronze("clickstream").read().select("user_id", "email")
    assert_rows_equal(result_df, [(1, "erased-1"), (None, "erased-1")])
    assert lake.bronze("users").read().isEmpty()


def version(user_id, updated_at, email, status) -> dict:
    return user(user_id, updated_at, None) | {"email": email, "account_status": status}


def test_erasure_scans_all_tables_in_one_stage_and_reads_each_copy_once(spark, lake):
    accounts = [
        version(n, "2023-01-01", f"{n}@mail.example", "active" if n else "closed")
        for n in range(10)
    ]
    orders = [
        order(f"W{n}", "2023-03-01", email=f"{n}@mail.example") for n in range(100)
    ]
    lake.bronze("users").overwrite(make_df(spark, USERS, accounts))
    lake.bronze("transaction_log").overwrite(make_df(spark, TRANSACTIONS, orders))
    write_silver(lake, make_df(spark, TRANSACTIONS, orders))

    rows_read = rows_read_by_stage(
        spark, lambda: erase_closed_accounts(lake, FETCH_DAY)
    )
    assert rows_read.count(len(accounts) - 1) == 1
    assert rows_read.count(len(accounts) + 2 * len(orders)) == 1


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_erasure_handles_nulls_duplicates_and_emptied_partition(
    spark, lake, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    accounts = [
        *[version(1, "2023-01-01", "a@mail.example", "active")] * 2,
        version(1, "2023-02-01", " ", "closed"),
        version(2, "2023-02-01", None, "closed"),
        version(3, "2023-02-01", "b@mail.example", "closed") | {"user_id": None},
        version(4, "2023-03-01", None, None),
    ]
    retained_emails = [None, "", " ", "b@mail.example"]
    orders = [
        order("W1", "2023-03-01", email=email)
        for email in [*retained_emails, *["A@mail.example"] * 2]
    ]
    users_table = lake.bronze("users")
    unpartitioned_table = lake.silver("leavers", USERS)
    users_table.overwrite(make_df(spark, USERS, accounts))
    unpartitioned_table.overwrite(make_df(spark, USERS, accounts[:1]))
    lake.bronze("transaction_log").overwrite(make_df(spark, TRANSACTIONS, orders))
    lake.silver("no_orders", TRANSACTIONS).overwrite(make_df(spark, TRANSACTIONS, []))

    assert_rows_equal(
        erase_closed_accounts(lake, FETCH_DAY).drop("run_date"),
        [
            ("bronze_users", 0, 4),
            ("bronze_transaction_log", 2, 0),
            ("silver_leavers", 0, 1),
            ("silver_no_orders", 0, 0),
        ],
    )
    assert_rows_equal(users_table.read().select("user_id"), [(None,), (4,)])
    assert unpartitioned_table.read().isEmpty()
    emails_df = lake.bronze("transaction_log").read().select("email")
    assert_rows_equal(emails_df, zip([*retained_emails, "erased-1", "erased-1"]))


def test_erasure_is_noop_on_empty_lake(lake):
    assert erase_closed_accounts(lake, FETCH_DAY).isEmpty()


@pytest.fixture
def scattered(spark, tmp_path) -> Table:
    """A table with one partition of 40 small files (a third duplicate rows) and one of one file."""
    value = F.when(F.col("id") % 3 > 0, F.xxhash64("id")).alias("value")
    df = spark.range(24_000, numPartitions=2).select(
        value, F.lit(FETCH_DAY).alias("utc_date")
    )
    table = Table(spark, str(tmp_path / "scattered"), df.schema, BY_DAY)
    df.write.option("maxRecordsPerFile", 600).partitionBy("utc_date").parquet(
        table.path
    )
    table.append(make_df(spark, df.schema.toNullable(), [(1, day("2023-01-01"))]))
    return table


def test_compaction_meets_target_size_after_failure_and_is_idempotent(
    scattered, monkeypatch
):
    rows = sorted_rows(scattered.read())
    files_before = list_data_files(scattered.path)
    target_bytes = 50_000
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "scattered")
        compaction.compact_partitions(scattered, target_bytes)
    compaction.compact_partitions(scattered, target_bytes)

    files_after = list_data_files(scattered.path)
    sizes = [
        Path(scattered.path, name).stat().st_size for name in files_after - files_before
    ]
    assert (
        len(files_after & files_before) == 1 and sorted_rows(scattered.read()) == rows
    )
    assert (
        len(sizes) > 1
        and target_bytes / 4 <= min(sizes)
        and max(sizes) <= 2 * target_bytes
    )
    counts_df = compaction.compact_partitions(scattered, target_bytes).drop("utc_date")
    assert_rows_equal(counts_df, [(1, 1), (len(sizes), len(sizes))])
    assert list_data_files(scattered.path) == files_after


def test_compaction_scans_source_and_copy_twice_each(spark, scattered):
    row_count = scattered.read([FETCH_DAY]).count()
    rows_read = rows_read_by_stage(
        spark, lambda: compaction.compact_partitions(scattered)
    )
    assert sum(rows_read) // row_count == 4


@pytest.mark.parametrize("values", [[], [None, None, 1]])
def test_compaction_merges_empty_files_and_preserves_null_rows(spark, tmp_path, values):
    rows = [(value, FETCH_DAY) for value in values]
    empty_day = day("2023-01-01")
    df = make_df(spark, "value bigint, utc_date date", rows)
    table = Table(spark, str(tmp_path / "values"), df.schema, BY_DAY)
    for _ in range(3):
        table.append(df)
        df.select("value").limit(0).write.parquet(
            f"{table.path}/utc_date={empty_day}", "append"
        )

    days = [empty_day, FETCH_DAY] if values else [empty_day]
    assert_rows_equal(
        compaction.compact_partitions(table), [(utc_date, 3, 1) for utc_date in days]
    )
    assert_rows_equal(table.read(), rows * 3)
    assert len(list_data_files(table.path)) == len(days) and not table.leftover_drafts()


def test_compaction_keeps_original_files_when_validation_fails(scattered, monkeypatch):
    files_before = list_data_files(scattered.path)
    original_write = Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, mode: original_write(table, df.dropna(), mode),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_partitions(scattered)
    assert (
        list_data_files(scattered.path) == files_before
        and not scattered.leftover_drafts()
    )


def test_three_appends_compact_to_one_file_per_partition(spark, awkward_shop):
    expected_sql = "SELECT utc_date, 1, count(*), count(DISTINCT t) FROM clickstream t GROUP BY ALL"
    result_df = bronze_compaction(spark, awkward_shop)
    assert_rows_equal(
        result_df.drop("files_before"),
        sorted_rows(run_duckdb(awkward_shop, expected_sql)),
    )
    assert result_df.agg(F.max("files_before")).first()[0] == 3
