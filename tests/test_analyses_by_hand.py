"""Tests for analytical queries on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

from math import log

import pytest
from pyspark.sql import functions as F

from tests.awkward import write_extracts
from tests.support import assert_rows_equal, day
from tests.tiny_shop import hit, order, product, user
from tillhouse.registry import discover_queries

RETURN_FIELDS = {"transaction_type": "return"}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables):
        return discover_queries()[name](spark, write_extracts(tmp_path, tables))

    return run_query


def test_elasticity_is_minus_one_when_doubling_price_halves_share(run):
    prices = [product(1.0, "2022-01-01", "pen")]
    orders = []
    for month in range(1, 7):
        utc_date = f"2022-0{month}-01"
        price = 1 + month % 2
        prices.append(product(float(price), utc_date, "mug"))
        orders.append(
            order(
                f"W{month}", utc_date, items=(["mug"] * (2 // price) + ["pen"] * 3)[:4]
            )
        )
    result = run("price_elasticity", transaction_log=orders, products=prices)
    assert_rows_equal(result, [("mug", 6, -1.0, log(0.5))])


def test_cohort_retention_includes_inactive_months(run):
    purchases = [
        ("a", "01-05"),
        ("a", "01-09"),
        ("b", "01-31"),
        ("a", "03-01"),
        ("c", "03-02"),
    ]
    orders = [
        order("W", f"2023-{month_day}", email=email) for email, month_day in purchases
    ]
    orders.append(order("R", "2023-02-01", email="b", **RETURN_FIELDS))
    january = day("2023-01-01")
    march = day("2023-03-01")
    assert_rows_equal(
        run("customer_cohort_retention", transaction_log=orders),
        [
            (january, 0, 2, 2, 1.0),
            (january, 1, 2, 0, 0.0),
            (january, 2, 2, 1, 0.5),
            (march, 0, 1, 1, 1.0),
        ],
    )


def test_category_rollup_counts_distinct_buyers(run):
    orders = [
        *[order("W1", "2023-01-01", items=["mug", "mug", "cup"])] * 2,
        order("R1", "2023-01-02", items=["cup"], email="other", **RETURN_FIELDS),
    ]
    products = [
        product(1.0, "2020-01-01", name) | {"category": "drink"}
        for name in ("mug", "cup")
    ]
    assert_rows_equal(
        run("sales_category_rollup", transaction_log=orders, products=products),
        [
            ("product", 2023, "drink", "mug", 2, 0, 1),
            ("product", 2023, "drink", "cup", 1, 1, 1),
            ("category", 2023, "drink", None, 3, 1, 1),
            ("year", 2023, None, None, 3, 1, 1),
            ("total", None, None, None, 3, 1, 1),
        ],
    )


def test_trends_count_empty_months_as_zero(run):
    orders = [
        order("W1", "2020-03-05", items=["mug"] * 4),
        order("W2", "2021-01-05", items=["mug"] * 7),
        order("R1", "2021-03-05", items=["mug"], **RETURN_FIELDS),
    ]
    trends = run("sales_calendar_trends", transaction_log=orders)
    march_trends = trends.filter("month(month_start) = 3 AND year(month_start) < 2022")
    expected = [(4, None, None, 4, None), (-1, 0, 4, 6, 2.0)]
    assert_rows_equal(march_trends.drop("product_id", "month_start"), expected)


def test_regional_sales_use_region_as_of_order_date(run):
    user_versions = [
        user(1, "2023-01-10", "North"),
        user(1, "2023-01-20T23:00", "South"),
    ]
    orders = [
        order("W", f"2023-01-{day_of_month}") for day_of_month in ("09", "10", "19")
    ]
    result = run(
        "monthly_sales_by_region",
        transaction_log=[*orders, order("R", "2023-01-20", **RETURN_FIELDS)],
        users=[version | {"email": "ann@mail.example"} for version in user_versions],
    )
    expected = [
        (None, 1, 0, 10.0, 0.0),
        ("North", 2, 0, 20.0, 0.0),
        ("South", 0, 1, 0.0, 10.0),
    ]
    assert_rows_equal(result.drop("month_start"), expected)


def test_cart_item_purchased_eight_days_later_is_abandoned(run):
    visit = {
        "visit_start_time_gmt": 5,
        "email": "ann@mail.example",
        "event_name": "cart_add",
    }
    hits = [
        hit(n, "2023-01-01", product_id=name, **visit)
        for n, name in enumerate(("mug", "pen"))
    ]
    orders = [
        order("W1", "2023-01-08", items=["mug"]),
        order("W2", "2023-01-09", items=["pen"]),
    ]
    result = run("abandoned_carts", clickstream=hits, transaction_log=orders)
    assert_rows_equal(result, [(1, 1, 5, "pen", "ann@mail.example", day("2023-01-01"))])


def test_order_audit_uses_price_as_of_order_date(run):
    orders = [
        order("right", "2023-01-31"),
        order("under", "2023-02-01"),
        order("over", "2023-01-31", total_purchase_usd=10.01),
        order("no_amount", "2023-01-31", total_purchase_usd=None),
        order("no_price", "2022-12-31"),
    ]
    prices = [product(10.0, "2023-01-01"), product(12.0, "2023-02-01")]
    result = run("order_total_audit", transaction_log=orders, products=prices)
    list_totals = {"under": 12.0, "over": 10.0, "no_amount": 10.0, "no_price": None}
    expected = [(name, total, name) for name, total in list_totals.items()]
    assert_rows_equal(result.select("order_id", "list_total", "finding"), expected)


def test_double_and_half_baseline_volume_are_not_anomalies(run):
    counts = {f"2023-02-{n:02}": 2 for n in range(1, 29)}
    counts |= {"2023-03-01": 4, "2023-03-02": 5, "2023-03-04": 1}
    orders = [
        order("W", utc_date) for utc_date, count in counts.items() for _ in range(count)
    ]
    result = run("daily_volume_anomalies", transaction_log=orders).filter(
        "status <> 'unknown'"
    )
    expected = [
        (4, 2.0, "normal"),
        (5, 2.0, "high"),
        (0, 2.0, "low"),
        (1, 2.0, "normal"),
    ]
    assert_rows_equal(result.select("row_count", "baseline", "status"), expected)


def test_delay_profile_keeps_negative_large_and_null_delays(run):
    timestamps = [
        "2023-07-22",
        "2023-07-20 23:59:59",
        "2023-07-20T00:00Z",
        "2023-01-01",
        "unreadable",
    ]
    orders = [
        order("W", "2023-07-20", transaction_timestamp=timestamp)
        for timestamp in timestamps
    ]
    result = run("filing_delay_profile", transaction_log=orders).drop("table_name")
    assert_rows_equal(
        result, [(-2, 1, 0.25), (0, 2, 0.75), (200, 1, 1.0), (None, 1, None)]
    )


def test_forecast_preserves_recurring_bulk_order_volume(run):
    order_dates = [f"{2020 + n // 12}-{n % 12 + 1:02}-15" for n in range(11, 35)]
    orders = [order("W", utc_date, items=["pallet"] * 500) for utc_date in order_dates]
    result = run("monthly_sales_forecast", transaction_log=orders)
    assert_rows_equal(result.select("forecast_units"), [(500.0,)] * 3)


def test_sales_entries_link_to_source_orders(run):
    orders = [
        order("kept1", "2023-01-01", email="a", items=["product0"] * 2),
        order("kept2", "2023-01-01", email="a"),
        order("withdrawn", "2023-01-02", email="b"),
        order("matched", "2023-01-03", email="b", **RETURN_FIELDS),
        *(
            order(f"unmatched{n}", "2023-01-04", email=None, **RETURN_FIELDS)
            for n in (1, 2)
        ),
    ]
    result = run("customer_sales_entries", transaction_log=orders)
    assert_rows_equal(
        result.select("order_id", F.day("transaction_date"), "item_count"),
        [
            ("kept1", 1, 2),
            ("kept2", 1, 1),
            ("matched", 2, 0),
            ("unmatched1", 4, -1),
            ("unmatched2", 4, 0),
        ],
    )


def test_allocates_order_amount_by_list_value_with_fallback_to_units(run):
    orders = [
        *[order("W1", "2023-01-02", items=["mug", "pen", "pen", None])] * 2,
        order("W1", "2023-01-01", items=["mug", "new", "new", "new"]),
        order("W2", "2023-01-02", items=[]),
    ]
    result = run(
        "sales_fact_build",
        transaction_log=orders,
        users=[
            user(n, "2023-01-02T18:00", None) | {"email": "ann@mail.example"}
            for n in (1, 2)
        ],
        products=[product(8.0, "2023-01-01", "mug"), product(1.0, "2023-01-01", "pen")],
    )
    assert_rows_equal(
        result.select("user_id", "product_id", "units", "amount_usd"),
        [
            (2, "mug", 1, 8.0),
            (2, "pen", 2, 2.0),
            (None, "mug", 1, 2.5),
            (None, "new", 3, 7.5),
        ],
    )
