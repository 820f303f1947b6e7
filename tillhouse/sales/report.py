"""The month-over-month sales report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import DateRange
from tillhouse.functions.numbers import midpoint_change_percent
from tillhouse.sales.catalogue import current_products, get_product_id
from tillhouse.sales.returns import build_sales_entries
from tillhouse.sales.units import count_daily_customer_units, filter_by_product

REPORT_WINDOW = DateRange(date(2020, 3, 1), date(2023, 3, 31))
REPORT_PRODUCT = "tumbler"

MONTH_COLUMNS = ("transaction_year", "transaction_month")
PRODUCT_MONTH_COLUMNS = ("product_id", *MONTH_COLUMNS)


def monthly_net_units(days: DataFrame) -> DataFrame:
    """Aggregate ``count_daily_customer_units`` into monthly ``total_items_sold`` and ``entries``.

    Each retained unit counts as one entry, as do all of a customer's returns on one day. A month
    whose entries net to zero shows 0; a month without entries has no row.
    """
    entry_count = (
        F.col("kept_units") + F.col("matched_returns") + F.col("unmatched_returns")
    )
    return (
        build_sales_entries(days)
        .groupBy(
            "product_id",
            F.year("transaction_date").alias("transaction_year"),
            F.month("transaction_date").alias("transaction_month"),
        )
        .agg(
            F.sum("item_count").alias("total_items_sold"),
            F.sum(entry_count).alias("entries"),
        )
    )


def compute_net_units_in_window(
    transactions: DataFrame, window: DateRange
) -> DataFrame:
    """Compute net units per product and month. Returns never match purchases before the window."""
    return monthly_net_units(
        count_daily_customer_units(transactions.filter(window.holds()))
    ).drop("entries")


def with_sales_and_mom_change(
    monthly_units: DataFrame, products: DataFrame
) -> DataFrame:
    """Add sales at the current price and the percentage change from the previous month present."""
    prices = current_products(products).select("product_id", "price")
    previous_sale = F.lag("total_sale").over(
        Window.partitionBy("product_id").orderBy(*MONTH_COLUMNS)
    )
    return (
        monthly_units.join(prices, "product_id", "left")
        .withColumn(
            "total_sale", F.round(F.col("total_items_sold") * F.col("price"), 2)
        )
        .withColumn(
            "percentage_difference",
            midpoint_change_percent(F.col("total_sale"), previous_sale),
        )
        .drop("price")
    )


def build_all_products_report(
    transactions: DataFrame, products: DataFrame, window: DateRange = REPORT_WINDOW
) -> DataFrame:
    """Build the report for all products in a single scan of the transactions."""
    return with_sales_and_mom_change(
        compute_net_units_in_window(transactions, window), products
    )


def build_product_report(
    transactions: DataFrame,
    products: DataFrame,
    product_name: str,
    window: DateRange = REPORT_WINDOW,
) -> DataFrame:
    """Build the report for the named product."""
    product_id = get_product_id(product_name)
    return build_all_products_report(
        filter_by_product(transactions, product_id),
        products.filter(F.col("product_id") == product_id),
        window,
    ).drop("product_id")
