"""Test the outputs that data quality jobs persist in addition to the results they return."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, make_df, sorted_rows
from tests.tiny_shop import FETCH_DAY, hit, order
from tillhouse.plans import checks, traffic
from tillhouse.quality.profile import profile_table
from tillhouse.quality.rules import TRANSACTION_RULES
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.schemas import CLICKSTREAM, TRANSACTIONS


def report(lake, name):
    return lake.spark.read.parquet(f"{lake.gold_root}/quality/{name}")


def test_check_stage_selects_checks_by_table_and_persists_results_per_run(tiny_lake):
    checks.check_stage(tiny_lake, "clickstream", FETCH_DAY)
    results_df = checks.check_stage(tiny_lake, "transaction_log", day("2023-03-18"))
    assert_rows_equal(results_df.filter("NOT passed"), [("duplicate_keys", 1, False)])

    runs = [("clickstream", FETCH_DAY), ("transaction_log", day("2023-03-18"))]
    for name in ("columns", "profile", "verdicts"):
        assert_rows_equal(
            report(tiny_lake, name).select("table_name", "run_date").distinct(), runs
        )
    schema_changes_df = report(tiny_lake, "columns").filter("status != 'unchanged'")
    assert_rows_equal(
        schema_changes_df.select("column_name", "status"),
        [("consent", "added"), ("referrer", "removed"), ("visit_num", "type_changed")],
    )
    assert report(tiny_lake, "reconciliation").count() == 8


def test_unknown_blocking_check_or_table_raises(spark, tiny_lake):
    with pytest.raises(ValueError, match="Unknown checks"):
        checks.check_stage(tiny_lake, "products", FETCH_DAY, fail_on=["hit_days"])
    with pytest.raises(ValueError, match="No checks for 'orders'"):
        profile_table("orders", spark.range(1))


def test_transactions_profile_reports_violations_and_returns_deduplicated_rows(
    spark, lake
):
    rows = [
        *[order("W1", "2023-03-01")] * 3,
        order("W2", "2023-03-01", total_purchase_usd=-1.0),
    ]
    transactions_df = make_df(spark, TRANSACTIONS, rows)
    profile = checks.write_profile(lake, "transaction_log", transactions_df, FETCH_DAY)
    assert_rows_equal(
        report(lake, "repeated_order_ids").select("order_id", "row_count"), [("W1", 3)]
    )
    assert_rows_equal(report(lake, "negative_amounts").select("order_id"), [("W2",)])
    assert_rows_equal(profile.deduplicated.select("order_id"), [("W1",), ("W2",)])


def test_union_of_valid_and_quarantined_rows_equals_input(spark, lake, awkward_shop):
    input_df = read_extract(spark, awkward_shop, "transaction_log")
    rules = TRANSACTION_RULES | {"far_future": "utc_date > DATE '2100-01-01'"}
    invalid_df = checks.quarantine_invalid(
        lake, "transaction_log", input_df, rules, FETCH_DAY
    )
    valid_df = spark.read.parquet(f"{lake.silver_root}/valid_transaction_log")
    assert not valid_df.isEmpty()
    assert_rows_equal(valid_df.union(invalid_df.drop("reasons")), sorted_rows(input_df))

    reason_counts_df = (
        invalid_df.select(F.explode(F.split("reasons", ",")).alias("rule"))
        .groupBy("rule")
        .count()
    )
    reported_counts_df = report(lake, "broken_rules").select("rule", "row_count")
    assert_rows_equal(
        reported_counts_df, [*sorted_rows(reason_counts_df), ("far_future", 0)]
    )


def test_hit_deduplication_keeps_earliest_record_and_quarantines_null_ids(spark, lake):
    rows = [
        hit(1, "2023-03-02", hit_time_gmt=1, os="retried"),
        hit(1, "2023-03-01", hit_time_gmt=None, os="untimed"),
        hit(1, "2023-03-01", os="first"),
        hit(2, "2023-03-01", hitid_high=None, os="nameless"),
    ]
    deduplicated_df = traffic.rebuild_unique_hits(
        lake, make_df(spark, CLICKSTREAM, rows)
    )
    assert_rows_equal(deduplicated_df.select("os", "copies"), [("first", 3)])
    quarantined_df = spark.read.parquet(
        f"{lake.bronze_root}/quarantine/hits_without_id"
    )
    assert_rows_equal(quarantined_df.select("os"), [("nameless",)])
