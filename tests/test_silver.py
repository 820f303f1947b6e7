"""Test the silver transactions table in every write mode."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, list_data_files, day, make_df
from tests.tiny_shop import order
from tillhouse.functions.dates import utc_today
from tillhouse.plans.silver import repair_silver, write_silver
from tillhouse.sources.schemas import SILVER_TRANSACTIONS, TRANSACTIONS

BUILT = "2023-03-15"
UPDATED = "2023-04-16"
AGAIN = "2023-04-17"
HISTORICAL_ORDERS = [
    *[order("same", "2023-03-01", total_purchase_usd=float("nan"))] * 2,
    order("moved", "2023-03-02"),
    order(None, "2023-03-03"),
]
STAGED_ORDERS = [
    order("same", "2023-03-01", total_purchase_usd=float("nan"))
    | {"transaction_timestamp": "2023-03-01T07:00:00-05:00"},
    order("moved", "2023-03-03"),
    *[order("new", "2023-03-03")] * 2,
    order("new", "2023-03-04"),
    *[order(None, "2023-03-05")] * 2,
]


def write(lake, rows, mode, run_date):
    return write_silver(
        lake, make_df(lake.spark, TRANSACTIONS, rows), mode, day(run_date)
    )


def read_silver_summary(lake):
    return (
        lake.silver_transactions()
        .read()
        .select("order_id", F.day("utc_date"), "last_modified")
    )


def read_quarantine(lake):
    return lake.spark.read.parquet(
        f"{lake.bronze_root}/quarantine/transactions_without_order_id"
    )


def test_full_load_sorts_rows_drops_extra_columns_and_counts_invalid_timestamps(
    spark, lake
):
    raw_timestamps = {"W3": "n/a", "W1": None, "W4": "", "W2": "2023-03-01"}
    rows = [
        order(order_id, "2023-03-01", transaction_timestamp=ts)
        for order_id, ts in raw_timestamps.items()
    ]
    start_date = utc_today()
    assert (
        write_silver(
            lake, make_df(spark, TRANSACTIONS, rows).withColumn("extra", F.lit(1))
        )
        == 2
    )

    silver = lake.silver_transactions()
    (file,) = list_data_files(silver.path)
    arrow_table = pq.ParquetFile(Path(silver.path, file)).read()
    assert arrow_table["order_id"].to_pylist() == ["W1", "W2", "W3", "W4"]
    assert {*arrow_table.column_names, "utc_date"} == set(SILVER_TRANSACTIONS.names)
    assert start_date <= day(arrow_table["last_modified"][0].as_py()) <= utc_today()


def test_missing_column_or_unknown_mode_raises(spark, lake):
    df = make_df(spark, TRANSACTIONS, HISTORICAL_ORDERS)
    with pytest.raises(AnalysisException, match="email"):
        write_silver(lake, df.drop("email"))
    with pytest.raises(ValueError, match="Unknown mode 'upsert'"):
        write_silver(lake, df, "upsert")


def test_append_inserts_new_orders_idempotently_and_preserves_existing_files(lake):
    write(lake, HISTORICAL_ORDERS, "overwrite", BUILT)
    existing_files = list_data_files(lake.silver_root)
    existing_rows = [*[("same", 1, BUILT)] * 2, ("moved", 2, BUILT), (None, 3, BUILT)]
    for run_date in (UPDATED, AGAIN):
        write(lake, STAGED_ORDERS, "append", run_date)
        assert_rows_equal(
            read_silver_summary(lake),
            [*existing_rows, ("new", 3, UPDATED), ("new", 4, UPDATED)],
        )
    assert existing_files <= list_data_files(lake.silver_root)
    assert read_quarantine(lake).count() == 1


def test_merge_updates_last_modified_only_for_changed_orders(lake):
    write(lake, HISTORICAL_ORDERS, "overwrite", BUILT)
    unchanged_files = {
        name for name in list_data_files(lake.silver_root) if "2023-03-01" in name
    }
    unchanged_rows = [*[("same", 1, BUILT)] * 2, (None, 3, BUILT)]
    upserted_rows = [("moved", 3, UPDATED), ("new", 3, UPDATED), ("new", 4, UPDATED)]
    for run_date in (UPDATED, AGAIN):
        write(lake, STAGED_ORDERS, "merge", run_date)
        assert_rows_equal(read_silver_summary(lake), unchanged_rows + upserted_rows)
    assert unchanged_files and unchanged_files <= list_data_files(lake.silver_root)
    assert read_quarantine(lake).count() == 1


def test_repair_rewrites_only_partitions_that_differ_from_bronze(spark, lake):
    unchanged_orders = HISTORICAL_ORDERS[:2]
    order_with_items = order("listed", "2023-03-02", items=["a", None])
    write(
        lake,
        [*unchanged_orders, order_with_items, order("extra", "2023-03-03")],
        "overwrite",
        BUILT,
    )
    bronze_rows = [
        *unchanged_orders,
        order_with_items | {"items": [None, "a"]},
        order("missed", "2023-03-04"),
    ]
    lake.bronze("transaction_log").overwrite(make_df(spark, TRANSACTIONS, bronze_rows))

    repaired_df = repair_silver(lake, day(UPDATED)).withColumn(
        "utc_date", F.day("utc_date")
    )
    assert_rows_equal(repaired_df, [(2, 1, 1), (3, 0, 1), (4, 1, 0)])
    rewritten_rows = [("listed", 2, UPDATED), ("missed", 4, UPDATED)]
    assert_rows_equal(
        read_silver_summary(lake), [*[("same", 1, BUILT)] * 2, *rewritten_rows]
    )
    assert repair_silver(lake, day(AGAIN)).isEmpty()
