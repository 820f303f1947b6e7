"""Tests for loads and quality checks under schema drift, across files and from the declared schema."""

from __future__ import annotations

import logging
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, list_data_files, day, make_df, sorted_rows
from tests.tiny_shop import FETCH_DAY, hit, order
from tillhouse.cli import main
from tillhouse.plans.bronze import promote
from tillhouse.plans.checks import check_stage
from tillhouse.plans.daily import run_daily
from tillhouse.plans.evolution import EvolvingBronzeTable
from tillhouse.plans.gold import publish_product_report
from tillhouse.plans.silver import write_silver
from tillhouse.sources.schemas import CLICKSTREAM, TRANSACTIONS
from tillhouse.sources.shapes import (
    LossyTypeError,
    group_files_by_schema,
    merge_schemas,
)
from tillhouse.sources.table import MissingColumnsError


def hits(spark, *hit_ids):
    return make_df(
        spark, CLICKSTREAM, [hit(hit_id, "2023-03-14") for hit_id in hit_ids]
    ).coalesce(1)


def write_feed_files(path, *dfs):
    for index, df in enumerate(dfs):
        df.coalesce(1).write.parquet(f"{path}/fetch [{index}] 100%")


@pytest.mark.parametrize("lacking", [0, 1, 2])
def test_column_missing_from_any_file_fails_job(spark, lake, lacking, capsys):
    df = make_df(spark, TRANSACTIONS, [order("W1", "2023-03-14")])
    dfs = (df.drop("email") if index == lacking else df for index in range(3))
    write_feed_files(lake.stage("transaction_log").path, *dfs)
    with pytest.raises(MissingColumnsError, match="email"):
        promote(lake, "transaction_log", None)
    source_args = "--source", "transaction_log", lake.stage("transaction_log").path
    assert main(["daily", f"{lake.gold_root}/other_lake", *source_args]) == 1
    assert "lacks email" in capsys.readouterr().err


def test_files_on_filesystem_unsupported_by_pyarrow_are_grouped_separately(spark):
    uris = ["viewfs://store/a.parquet", "viewfs://store/b.parquet"]
    assert group_files_by_schema(spark, uris, "parquet") == [[uri] for uri in uris]


def test_quality_checks_handle_added_dropped_and_retyped_columns(spark, lake):
    lake.bronze("clickstream").overwrite(hits(spark, 0))
    drifted_df = (
        hits(spark, 2, 2)
        .drop("os", "visid_low")
        .withColumns(
            {
                "visit_num": F.lit("first"),
                "hit_time_gmt": F.lit("noon"),
                "screen.width": F.lit(None).cast("int"),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    dfs = (df.drop("campaign") for df in (hits(spark, 1, 1), drifted_df))
    write_feed_files(lake.stage("clickstream").path, *dfs)

    # Each row has 11 nulls in declared columns plus a null screen.width. Two rows also lack
    # serial, and two lack visid_low.
    assert_rows_equal(
        check_stage(lake, "clickstream", FETCH_DAY).drop("passed"),
        [
            ("schema", 7),
            ("null_values", 4 * 12 + 2 + 2),
            ("duplicate_rows", 1),
            ("visitor_days", 0),
            ("hit_days", 0),
            ("unchecked_days", 1),
        ],
    )
    columns_df = spark.read.parquet(f"{lake.gold_root}/quality/columns")
    columns_df = columns_df.filter("status <> 'unchanged'")
    assert dict(columns_df.select("column_name", "status").collect()) == {
        **dict.fromkeys(["campaign", "os", "visid_low"], "removed"),
        **dict.fromkeys(["screen.width", "serial"], "added"),
        **dict.fromkeys(["visit_num", "hit_time_gmt"], "type_changed"),
    }


def test_rerun_preserves_quality_reports_and_unchanged_schema_passes_next_day(
    spark, tiny_lake
):
    def read_quality_reports():
        report_paths = Path(tiny_lake.gold_root, "quality").iterdir()
        return {
            path.name: sorted_rows(spark.read.parquet(str(path)))
            for path in report_paths
        }

    run_daily(tiny_lake, None, FETCH_DAY)
    initial_reports = read_quality_reports()
    assert ("schema", 3, False, "clickstream", FETCH_DAY) in initial_reports["verdicts"]
    run_daily(tiny_lake, None, FETCH_DAY)
    assert read_quality_reports() == initial_reports
    check_stage(
        tiny_lake, "clickstream", FETCH_DAY + timedelta(days=1), fail_on=["schema"]
    )


def test_new_column_is_dropped_with_warning_until_declared(spark, lake, caplog):
    lake.bronze("clickstream").overwrite(
        make_df(spark, CLICKSTREAM, [hit(1, "2023-03-13")])
    )
    write_feed_files(
        lake.stage("clickstream").path,
        hits(spark, 2).withColumn("browser", F.lit("lynx")),
    )
    with caplog.at_level(logging.WARNING):
        promote(lake, "clickstream", None)
    assert (
        "browser" in caplog.text
        and "browser" not in lake.bronze("clickstream").schema.names
    )

    lake.declare_columns("clickstream", "browser string")
    promote(lake, "clickstream", None)
    bronze_df = lake.bronze("clickstream").read_checked().select("hitid_low", "browser")
    assert_rows_equal(bronze_df, [(1, None), (2, "lynx")])


def test_product_report_fails_without_products_table(spark, lake):
    write_silver(lake, make_df(spark, TRANSACTIONS, [order("W1", "2023-03-14")]))
    with pytest.raises(FileNotFoundError, match="products"):
        publish_product_report(lake, "tumbler")


@pytest.mark.parametrize(
    "one, other, common",
    [
        ("int", "bigint", "bigint"),
        ("array<double>", "array<float>", "array<double>"),
        ("struct<a:int>", "struct<b:date>", "struct<a:int,b:date>"),
        ("void", "date", "date"),
        ("bigint", "double", "string"),
        ("boolean", "int", "string"),
    ],
)
def test_merge_schemas_widens_types_losslessly(spark, one, other, common):
    schemas = (StructType.fromDDL(f"x {data_type}") for data_type in (one, other))
    assert merge_schemas(schemas, or_text=True)["x"].dataType.simpleString() == common


def test_schema_evolution_keeps_all_columns_and_rejects_lossy_load(
    spark, lake, tmp_path
):
    day1, day2 = day("2023-01-01"), day("2023-01-02")
    table = EvolvingBronzeTable(lake, "readings")

    def make_batch(name, *file_specs):
        dfs = (
            make_df(spark, f"utc_date date, {columns}", rows)
            for columns, rows in file_specs
        )
        write_feed_files(tmp_path / name, *dfs)
        return lake.delivery(str(tmp_path / name))

    initial_rows = [(day1, 1, "a"), (day1, 1, "a"), (day2, 2, "b")]
    table.load(make_batch("1", ("n int, old string", initial_rows)), 1)
    widened_specs = ("n long", [(day2, 2**40)]), (
        "n int, `x.y` double",
        [(day2, 3, 0.5)],
    )
    widened_batch = make_batch("2", *widened_specs)
    changes = {
        "utc_date": "unchanged",
        "n": "type_changed",
        "old": "removed",
        "x.y": "added",
    }
    for _ in range(2):
        assert_rows_equal(
            table.load(widened_batch, 2).select("column_name", "status"),
            changes.items(),
        )

    files_before = list_data_files(lake.bronze_root)
    with pytest.raises(LossyTypeError, match="Column n"):
        table.load(make_batch("3", ("n double", [(day2, 0.5)])), 3)
    assert list_data_files(lake.bronze_root) == files_before
    assert_rows_equal(
        table.coverage(),
        [
            (day1, "n", "bigint", 1, True, 2, 2, 1),
            (day1, "old", "string", 1, True, 2, 2, 1),
            (day1, "x.y", "double", 1, False, 2, 0, 0),
            (day2, "n", "bigint", 2, True, 2, 2, 2),
            (day2, "old", "string", 2, False, 2, 0, 0),
            (day2, "x.y", "double", 2, True, 2, 1, 1),
        ],
    )
