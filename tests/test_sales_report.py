"""Test return netting and the month-over-month sales report against known results."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, list_data_files, day, make_df, orders
from tillhouse.plans import gold
from tillhouse.plans.silver import write_silver
from tillhouse.sales import report, returns
from tillhouse.sales.catalogue import UnknownProductError
from tillhouse.sales.units import count_daily_customer_units
from tillhouse.sources.schemas import PRODUCTS

TUMBLER, SWEATER = "product0", "product1"

# Expected report at a unit price of 17.68. Columns: year, month, units, sales, percentage change.
EXPECTED_REPORT = """
2020 3 9 159.12 null
2020 4 6 106.08 -40.0
2020 5 15 265.2 86.0
2020 6 13 229.84 -14.000000000000002
2020 7 7 123.76 -60.0
2020 8 6 106.08 -15.0
2020 9 5 88.4 -18.0
2020 10 17 300.56 109.00000000000001
2020 11 7 123.76 -83.0
2020 12 14 247.52 67.0
2021 1 7 123.76 -67.0
2021 2 8 141.44 13.0
2021 3 10 176.8 22.0
2021 4 9 159.12 -11.0
2021 5 11 194.48 20.0
2021 6 14 247.52 24.0
2021 7 11 194.48 -24.0
2021 8 15 265.2 31.0
2021 9 13 229.84 -14.000000000000002
2021 10 13 229.84 0.0
2021 11 15 265.2 14.000000000000002
2021 12 12 212.16 -22.0
2022 1 11 194.48 -9.0
2022 2 9 159.12 -20.0
2022 3 9 159.12 0.0
2022 4 11 194.48 20.0
2022 5 16 282.88 37.0
2022 6 12 212.16 -28.999999999999996
2022 7 13 229.84 8.0
2022 8 6 106.08 -74.0
2022 9 6 106.08 0.0
2022 10 8 141.44 28.999999999999996
2022 11 11 194.48 32.0
2022 12 12 212.16 9.0
2023 1 8 141.44 -40.0
2023 2 9 159.12 12.0
2023 3 7 123.76 -25.0
"""

EDGE_CASES = [
    # A return cancels all of the customer's purchases of that product, including later ones.
    ("a", "purchase", [TUMBLER, TUMBLER, SWEATER], "2020-03-05"),
    ("a", "return", [TUMBLER], "2020-04-10"),
    ("a", "purchase", [TUMBLER], "2020-05-01"),
    ("b", "purchase", [TUMBLER], "2020-03-31"),
    ("b", "purchase", [TUMBLER, TUMBLER], "2020-05-02"),
    # A customer's returns on the same day count once.
    ("c", "return", [TUMBLER], "2020-04-02"),
    ("c", "return", [TUMBLER, TUMBLER], "2020-04-02"),
    # A return matches a purchase made on the same day.
    ("d", "purchase", [TUMBLER], "2020-04-15"),
    ("d", "return", [TUMBLER], "2020-04-15"),
    # Orders with a null email never match.
    (None, "purchase", [TUMBLER], "2020-06-01"),
    (None, "return", [TUMBLER], "2020-06-15"),
    # Purchases before the report window are excluded.
    ("e", "purchase", [TUMBLER], "2020-02-29"),
    ("e", "return", [TUMBLER], "2020-03-10"),
    ("f", "purchase", [], "2020-07-01"),
    ("f", "purchase", None, "2020-07-01"),
    ("g", "purchase", [TUMBLER], "2020-07-01"),
    ("h", "return", [TUMBLER], "2020-08-01"),
    ("i", "purchase", [TUMBLER], "2020-09-01"),
    ("j", "purchase", [TUMBLER], "2023-03-31"),
    ("k", "purchase", [TUMBLER], "2023-04-01"),
]
EDGE_CASE_REPORT = [
    (2020, 3, 0, 0.0, None),
    (2020, 4, -1, -10.0, "200.0"),
    (2020, 5, 2, 20.0, "600.0"),
    (2020, 6, 0, 0.0, "-200.0"),
    (2020, 7, 1, 10.0, "200.0"),
    (2020, 8, -1, -10.0, None),
    (2020, 9, 1, 10.0, None),
    (2023, 3, 1, 10.0, "0.0"),
]


@pytest.fixture
def prices(spark):
    current_price = (TUMBLER, 10.0, None, day("2023-01-01"))
    rows = [(TUMBLER, 8.0, None, day("2020-01-01")), current_price, current_price]
    return make_df(spark, PRODUCTS, rows)


def test_sales_and_mom_change_match_expected_report(spark):
    expected = [
        (
            int(year),
            int(month),
            int(units),
            float(sales),
            None if change == "null" else change,
        )
        for year, month, units, sales, change in map(
            str.split, EXPECTED_REPORT.strip().splitlines()
        )
    ]
    schema = "product_id string, transaction_year int, transaction_month int, total_items_sold long"
    monthly_df = make_df(spark, schema, [(TUMBLER, *row[:3]) for row in expected])
    price_df = make_df(spark, PRODUCTS, [(TUMBLER, 17.68, None, day("2023-01-01"))])
    assert_rows_equal(
        report.with_sales_and_mom_change(monthly_df, price_df).drop("product_id"),
        expected,
        0,
    )


def test_report_is_published_from_silver_in_month_order_and_exported_to_csv(
    spark, lake, prices
):
    write_silver(lake, orders(spark, EDGE_CASES))
    lake.bronze("products").overwrite(prices)
    report_df = gold.publish_product_report(lake, "tumbler")
    stored_df = spark.read.parquet(f"{lake.gold_root}/sales_report_tumbler")
    assert report_df.collect() == stored_df.collect() == EDGE_CASE_REPORT

    assert (
        gold.export_product_report(lake, "tumbler", report_df).collect()
        == EDGE_CASE_REPORT
    )
    assert Path(lake.gold_root, "sales_report_tumbler.csv").read_text().splitlines()[
        :3
    ] == [
        "transaction_year,transaction_month,total_items_sold,total_sale,percentage_difference",
        "2020,3,0,0.0,null",
        "2020,4,-1,-10.0,200.0",
    ]


def test_report_nets_returns_per_product_and_allows_missing_prices(spark, prices):
    report_df = report.build_all_products_report(orders(spark, EDGE_CASES), prices)
    expected = [(TUMBLER, *row) for row in EDGE_CASE_REPORT]
    assert_rows_equal(report_df, [*expected, (SWEATER, 2020, 3, 1, None, None)])


def test_unknown_product_name_raises_with_valid_choices(spark, prices):
    with pytest.raises(
        UnknownProductError, match="'Tumbler'; choose from tumbler, Sweater"
    ):
        report.build_product_report(orders(spark, []), prices, "Tumbler")


def test_lifo_return_cancels_only_latest_unreturned_unit(spark):
    history = [
        ("a", "return", [TUMBLER], "2021-01-05"),
        ("a", "purchase", [TUMBLER] * 3, "2021-02-05"),
        ("a", "purchase", [TUMBLER], "2021-03-05"),
        ("a", "return", [TUMBLER] * 2, "2021-03-05"),
        ("a", "purchase", [TUMBLER], "2021-04-05"),
    ]
    monthly_df = returns.compute_lifo_net_units(
        count_daily_customer_units(orders(spark, history))
    ).drop("product_id")
    assert_rows_equal(
        monthly_df,
        [
            (day("2021-01-01"), 0, 0, 1, -1),
            (day("2021-02-01"), 3, 1, 0, 2),
            (day("2021-03-01"), 1, 1, 0, 0),
            (day("2021-04-01"), 1, 0, 0, 1),
        ],
    )


def test_restatement_updates_inserts_and_deletes_months(spark, lake):
    before = [
        ("a", "purchase", [TUMBLER], "2020-05-01"),
        ("b", "purchase", [TUMBLER], "2021-05-01"),
        ("a", "purchase", [TUMBLER], "2022-05-01"),
    ]
    after = [*before, *((email, "return", [TUMBLER], "2023-01-01") for email in "ac")]
    path = f"{lake.gold_root}/monthly_net_units"
    gold.restate_monthly_units(lake, orders(spark, before))
    unchanged_files = {name for name in list_data_files(path) if "year=2021" in name}

    changes_df = gold.restate_monthly_units(lake, orders(spark, after)).drop(
        "product_id"
    )
    assert_rows_equal(
        changes_df, [(2020, 5, 1, None), (2022, 5, 1, 0), (2023, 1, None, -1)]
    )
    expected_df = report.compute_net_units_in_window(
        orders(spark, after), report.REPORT_WINDOW
    )
    assert_rows_equal(
        spark.read.parquet(path).select(*expected_df.columns),
        map(tuple, expected_df.collect()),
    )
    assert unchanged_files and unchanged_files <= list_data_files(path)
    assert gold.restate_monthly_units(lake, orders(spark, after)).isEmpty()
