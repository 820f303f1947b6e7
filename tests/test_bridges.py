"""Tests for the net units and revenue bridges against hand-computed expected results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, orders
from tests.tiny_shop import product
from tillhouse.sales.bridges import build_net_units_bridge, build_revenue_bridge
from tillhouse.sales.units import count_daily_customer_units
from tillhouse.sources.schemas import PRODUCTS


def by_month(bridge):
    return bridge.withColumn("month_start", F.month("month_start")).drop("product_id")


def test_single_returned_unit_excludes_all_purchases_by_that_customer(spark):
    rows = [
        ("a", "purchase", ["mug"] * 3, "2023-01-05"),
        ("b", "purchase", ["mug"], "2023-01-06"),
        ("a", "return", ["mug"], "2023-02-01"),
        (None, "return", ["mug", "mug", None], "2023-02-02"),
    ]
    bridge = build_net_units_bridge(count_daily_customer_units(orders(spark, rows)))
    assert_rows_equal(by_month(bridge), [(1, 4, 3, 0, 1, 0), (2, 0, 0, 1, -1, 3)])


def test_decomposes_revenue_change_into_volume_price_new_and_lost_products(spark):
    prices = [
        product(10.0, "2023-01-01", "mug"),
        product(12.0, "2023-02-01", "mug"),
        product(1.0, "2023-01-01", "pen"),
        product(5.0, "2023-01-01", "cap"),
    ]
    rows = [
        ("a", "purchase", ["mug", "mug", "pen", "unlisted"], "2023-01-31"),
        ("a", "purchase", ["mug", "mug", "mug", "cap"], "2023-02-10"),
        ("a", "return", ["mug"], "2023-03-01"),
    ]
    assert_rows_equal(
        by_month(
            build_revenue_bridge(orders(spark, rows), make_df(spark, PRODUCTS, prices))
        ),
        [
            (1, 0.0, 0.0, 0.0, 21.0, 0.0, 0.0, 21.0, 1),
            (2, 21.0, 10.0, 6.0, 5.0, -1.0, 0.0, 41.0, 0),
            (3, 41.0, 0.0, 0.0, 0.0, -41.0, 0.0, 0.0, 0),
        ],
    )


def test_product_still_selling_with_null_price_is_neither_lost_nor_new(spark):
    monthly_sales = {
        "2023-01-01": (10.0, 2),
        "2023-02-01": (None, 3),
        "2023-03-01": (12.0, 3),
    }
    prices = [
        product(price, utc_date, "mug")
        for utc_date, (price, _) in monthly_sales.items()
    ]
    rows = [
        ("a", "purchase", ["mug"] * units, utc_date)
        for utc_date, (_, units) in monthly_sales.items()
    ]
    assert_rows_equal(
        by_month(
            build_revenue_bridge(orders(spark, rows), make_df(spark, PRODUCTS, prices))
        ),
        [
            (1, 0.0, 0.0, 0.0, 20.0, 0.0, 0.0, 20.0, 0),
            (2, 20.0, 10.0, 0.0, 0.0, 0.0, -30.0, 0.0, 3),
            (3, 0.0, 0.0, 0.0, 0.0, 0.0, 36.0, 36.0, 0),
        ],
    )
