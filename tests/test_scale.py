"""Test the physical plan properties that the jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, day, get_executed_plan
from tillhouse.functions.dates import DateRange
from tillhouse.operators.dedupe import distinct_rows
from tillhouse.operators.joins import lookup, with_keys, without_keys
from tillhouse.plans.silver import write_silver
from tillhouse.quality.reconcile import reconcile_daily_counts
from tillhouse.sales.report import build_all_products_report
from tillhouse.sources.extracts import read_extract, read_extracts
from tillhouse.sources.table import BY_DAY, Table

ROWS = 90_000


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable broadcast joins and lower AQE size thresholds so Spark treats test data as large."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 300)
    return spark.range(ROWS, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("id")
    )


def test_report_scans_once_with_partition_and_column_pruning(tiny_lake):
    write_silver(tiny_lake, tiny_lake.bronze("transaction_log").read())
    input_dfs = (
        tiny_lake.silver_transactions().read(),
        tiny_lake.bronze("products").read(),
    )
    march = DateRange(day("2023-03-01"), day("2023-03-31"))
    plan = get_executed_plan(build_all_products_report(*input_dfs, march))

    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "items" in line
    ]
    assert re.search(r"PartitionFilters: \[[^]]*>= 2023-03-01", scan)
    assert (
        "ReadSchema: struct<email:string,transaction_type:string,items:array<string>>"
        in scan
    )
    assert "SinglePartition" not in plan


def test_reconciliation_computes_both_daily_counts_in_one_scan_of_id_columns(
    spark, awkward_shop
):
    input_dfs = read_extracts(spark, awkward_shop, "clickstream", "control_totals")
    plan = get_executed_plan(reconcile_daily_counts(*input_dfs))
    assert plan.count("FileScan parquet [hitid_high") == 1 and "pagename" not in plan


def test_deduplication_shuffles_only_selected_columns_and_fingerprints(
    spark, awkward_shop
):
    plan = get_executed_plan(
        distinct_rows(read_extract(spark, awkward_shop, "clickstream"), "os")
    )
    assert re.search(
        r"Exchange hashpartitioning\(os#\d+, print1#\d+L, print2#\d+L, 8\)", plan
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("join", [lookup, with_keys, without_keys])
def test_join_with_aggregated_table_uses_skew_join(skewed, join):
    aggregated_df = skewed.filter(F.col("key") % 2 == 0).groupBy("key").count()
    assert "skew=true" in get_executed_plan(join(skewed, aggregated_df, ["key"]))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_write_splits_skewed_partition_and_keeps_small_partition_in_one_file(
    spark, skewed, tmp_path
):
    df = skewed.withColumn(
        "utc_date", F.date_from_unix_date((F.col("key") % 90).cast("int"))
    )
    table = Table(spark, str(tmp_path / "days"), df.schema, BY_DAY)
    table.overwrite(df)
    assert len(list_data_files(f"{table.path}/utc_date=1970-01-01")) >= 4
    assert (
        min(
            len(list_data_files(f"{table.path}/utc_date={day}"))
            for day in table.partitions()
        )
        == 1
    )
    assert table.read().count() == ROWS
