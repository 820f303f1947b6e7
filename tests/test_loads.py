"""Tests for the daily run, bronze load and backfill: idempotency, restarts and quality gates."""

from __future__ import annotations

from functools import partial

import pytest

from tests.support import assert_rows_equal, list_data_files, day, make_df, sorted_rows
from tests.tiny_shop import FETCH_DAY, hit, order, user
from tillhouse.plans import bronze
from tillhouse.plans.backfill import backfill
from tillhouse.plans.checks import DataQualityError
from tillhouse.plans.daily import run_daily
from tillhouse.plans.progress import RunProgress
from tillhouse.plans.silver import refresh_silver, write_silver
from tillhouse.sales.catalogue import UnknownProductError
from tillhouse.sources import schemas
from tillhouse.sources.lake import FEEDS, Lake

LOADED_ORDERS = [("W1",), ("W1",), ("W3",), ("W4",)]
LOADED_HITS = [(1,), (3,), (4,), (5,)]


class InjectedFailure(Exception):
    pass


def fail_before_step(step_name):
    def listener(step):
        if step == step_name:
            raise InjectedFailure

    return listener


def read_lake_tables(lake: Lake) -> dict[str, list[tuple]]:
    tables = {name: lake.bronze(name) for name in FEEDS} | {
        "silver": lake.silver_transactions()
    }
    return {name: sorted_rows(table.read()) for name, table in tables.items()}


def test_daily_run_loads_all_layers_and_is_idempotent(spark, tiny_lake):
    expected = [(2023, 2, 2, 24.0, None), (2023, 3, 2, 24.0, "0.0")]
    assert_rows_equal(run_daily(tiny_lake, "tumbler", FETCH_DAY), expected)
    assert_rows_equal(
        tiny_lake.silver_transactions().read().select("order_id"), LOADED_ORDERS
    )
    assert_rows_equal(
        tiny_lake.bronze("users").read().select("region"), [("North",), ("South",)]
    )
    check_results_df = spark.read.parquet(f"{tiny_lake.gold_root}/quality/verdicts")
    assert check_results_df.filter("NOT passed").count() > 0

    tables_before = read_lake_tables(tiny_lake)
    files_before = list_data_files(tiny_lake.silver_root)
    assert_rows_equal(run_daily(tiny_lake, "tumbler", FETCH_DAY), expected)
    assert read_lake_tables(tiny_lake) == tables_before
    rewritten_files = files_before - list_data_files(tiny_lake.silver_root)
    assert [path.split("/")[1] for path in rewritten_files] == ["utc_date=2023-03-16"]


def test_restart_skips_completed_steps_without_losing_partitions(tiny_lake):
    with pytest.raises(InjectedFailure):
        run_daily(
            tiny_lake,
            None,
            FETCH_DAY,
            before_step=fail_before_step("bronze_clickstream"),
        )
    assert bronze.get_latest_partition_date(tiny_lake.bronze("transaction_log")) == day(
        "2023-03-16"
    )

    steps = []
    run_daily(tiny_lake, None, FETCH_DAY, before_step=steps.append)
    assert steps == [
        "bronze_clickstream",
        "bronze_users",
        "bronze_products",
        "silver_transactions",
    ]
    assert_rows_equal(
        tiny_lake.bronze("clickstream").read().select("hitid_low"), LOADED_HITS
    )
    assert_rows_equal(
        tiny_lake.silver_transactions().read().select("order_id"), LOADED_ORDERS
    )


def test_new_run_inherits_watermark_but_not_completed_steps_from_failed_run(lake):
    completed = []
    phases = [{name: partial(completed.append, name)} for name in ("first", "second")]
    failed_run = RunProgress(lake, "load", "monday")
    assert failed_run.watermark(lambda: None) is None
    with pytest.raises(InjectedFailure):
        failed_run.run(phases, fail_before_step("second"))

    next_run = RunProgress(lake, "load", "tuesday")
    assert next_run.watermark(lambda: FETCH_DAY) is None
    next_run.run(phases)
    assert completed == ["first", "first", "second"]
    assert (
        RunProgress(lake, "load", "wednesday").watermark(lambda: FETCH_DAY) == FETCH_DAY
    )


def test_failed_step_does_not_roll_back_other_steps_in_phase(lake):
    completed = []
    with pytest.raises(InjectedFailure):
        phase = {
            "bad": partial(fail_before_step("bad"), "bad"),
            "good": partial(completed.append, "good"),
        }
        RunProgress(lake, "load", "monday").run([phase])
    RunProgress(lake, "load", "monday").run(
        [phase | {"bad": partial(completed.append, "bad")}]
    )
    assert completed == ["good", "bad"]


def test_daily_run_ingests_completed_days_from_lookback_start(spark, tiny_lake):
    dates = ["2023-03-12", "2023-03-13", "2023-03-16", "2023-03-17"]
    orders = [order(f"N{utc_date[-2:]}", utc_date) for utc_date in dates]
    versions = [
        user(2, utc_date, "East")
        for utc_date in ("2023-02-28", "2023-03-01", "2023-03-17")
    ]
    sources = {
        "transaction_log": make_df(spark, schemas.TRANSACTIONS, orders),
        "users": make_df(spark, schemas.USERS, versions),
    }
    run_daily(tiny_lake, None, FETCH_DAY, sources=sources, lookback_days=1)
    silver_df = tiny_lake.silver_transactions().read().select("order_id")
    assert_rows_equal(silver_df, [("W1",), ("W1",), ("W2",), ("N13",), ("N16",)])
    assert_rows_equal(
        tiny_lake.stage("users").read().select("utc_date"), [(day("2023-03-01"),)]
    )


def test_lookback_upserts_corrections_and_keeps_orders_missing_from_stage(spark, lake):
    null_id_order = order(None, "2023-03-13")
    existing = [
        order("omitted", "2023-03-13"),
        order("moved", "2023-03-12"),
        null_id_order,
    ]
    updates = [
        order(order_id, "2023-03-13", total_purchase_usd=7.0)
        for order_id in ("moved", "late", None)
    ]
    table = lake.bronze("transaction_log")
    table.overwrite(
        make_df(spark, table.schema, [*existing, order("last", "2023-03-14")])
    )
    lake.stage("transaction_log").overwrite(
        make_df(spark, table.schema, [*updates * 2, null_id_order])
    )
    expected = [(order_id, 10.0) for order_id in ("omitted", None, "last")]
    expected += [(order_id, 7.0) for order_id in ("moved", "late", None)]
    for _ in range(2):
        bronze.update_bronze(lake, FETCH_DAY, lookback_days=7)
        assert_rows_equal(
            table.read().select("order_id", "total_purchase_usd"), expected
        )


def test_silver_refresh_catches_up_after_bronze_only_load(tiny_lake):
    write_silver(tiny_lake, tiny_lake.bronze("transaction_log").read())
    bronze.promote(tiny_lake, "transaction_log", day("2023-03-14"))
    refresh_silver(tiny_lake, day("2023-03-16"), FETCH_DAY)
    assert_rows_equal(
        tiny_lake.silver_transactions().read().select("order_id"), LOADED_ORDERS
    )


def test_blocking_check_or_unknown_product_aborts_before_bronze_write(tiny_lake):
    files_before = list_data_files(tiny_lake.bronze_root)
    with pytest.raises(UnknownProductError):
        run_daily(tiny_lake, "teapot", FETCH_DAY)
    with pytest.raises(DataQualityError, match="failed: schema$"):
        run_daily(tiny_lake, "tumbler", FETCH_DAY, fail_on=["schema", "visitor_days"])
    assert list_data_files(tiny_lake.bronze_root) == files_before


def test_clickstream_partitions_with_old_and_new_schemas_read_as_one_table(tiny_lake):
    bronze.promote(tiny_lake, "clickstream", day("2023-03-16"))
    hits_df = tiny_lake.bronze("clickstream").read()
    assert_rows_equal(
        hits_df.select("hitid_low", "visit_num", "referrer", "consent"),
        [(1, 1, "mail", None), (2, 1, "mail", None), (5, 2**40, None, True)],
    )


def test_initial_bronze_load_includes_all_staged_partitions(spark, lake):
    staged_orders = [order("W1", "2019-01-01"), order("W2", "2023-03-16")]
    lake.stage("transaction_log").overwrite(
        make_df(spark, schemas.TRANSACTIONS, staged_orders)
    )
    assert bronze.update_bronze(lake, FETCH_DAY) is None
    assert lake.bronze("transaction_log").partitions() == ["2019-01-01", "2023-03-16"]


def test_partition_at_completeness_threshold_passes_and_below_is_quarantined(
    spark, lake
):
    hit_counts = {"2023-03-01": 3, "2023-03-02": 2, "2023-03-03": 1}
    hits = [
        hit(hit_id, utc_date)
        for utc_date, count in hit_counts.items()
        for hit_id in range(count)
    ] * 2
    control_totals = [(day(utc_date), "hits", 10) for utc_date in list(hit_counts)[:2]]
    lake.stage("clickstream").overwrite(make_df(spark, schemas.CLICKSTREAM, hits))
    lake.control_totals().overwrite(
        make_df(spark, schemas.CONTROL_TOTALS, control_totals)
    )

    for _ in range(2):
        report_df = bronze.promote_complete_days(lake, FETCH_DAY, allowed_shortfall=0.7)
        status_df = report_df.select("verdict", "bronze_rows")
        assert_rows_equal(status_df, [("passed", 3), ("held", 0), ("unchecked", 1)])
        quarantined_df = spark.read.parquet(
            f"{lake.bronze_root}/quarantine/held_clickstream"
        )
        assert_rows_equal(quarantined_df.select("utc_date"), [(day("2023-03-02"),)] * 4)


def test_interrupted_backfill_resumes_from_first_incomplete_year(spark, lake):
    dates = ["2020-05-31", "2020-06-01", "2020-06-01", "2022-01-01", "2022-01-02"]
    source_df = make_df(
        spark, schemas.TRANSACTIONS, [order("W1", utc_date) for utc_date in dates]
    )
    args = (lake, "transaction_log", source_df, day("2020-06-01"), day("2022-01-01"))
    with pytest.raises(InjectedFailure):
        backfill(*args, before_step=fail_before_step("2021-01-01_2021-12-31"))

    steps = []
    expected_summary = [
        (day("2020-06-01"), 2, 1, 1),
        (day("2021-01-01"), 0, 0, 0),
        (day("2022-01-01"), 1, 1, 1),
    ]
    assert_rows_equal(
        backfill(*args, before_step=steps.append).drop("last_day"), expected_summary
    )
    assert steps == ["2021-01-01_2021-12-31", "2022-01-01_2022-01-01"]
    assert lake.stage("transaction_log").read().count() == 3
    assert_rows_equal(backfill(*args).drop("last_day"), expected_summary)


def test_dimension_is_backfilled_by_utc_date(spark, lake):
    late_version = user(1, "2021-12-31", "East") | {"utc_date": day("2022-01-05")}
    versions = [
        user(1, "2020-12-31", "North"),
        *[user(1, "2021-12-30", "West")] * 2,
        late_version,
    ]
    source_df = make_df(spark, schemas.USERS, versions)
    backfill(lake, "users", source_df, day("2021-01-01"), day("2022-12-31"))
    assert_rows_equal(
        lake.bronze("users").read().select("region"), [("East",), ("West",)]
    )
