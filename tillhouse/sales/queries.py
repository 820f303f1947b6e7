"""Predefined sales queries over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sales import (
    baskets,
    bridges,
    catalogue,
    customers,
    returns,
    trends,
    units,
)
from tillhouse.sales.report import REPORT_PRODUCT, REPORT_WINDOW
from tillhouse.sources.extracts import read_extract


def _read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "transaction_log")


def _read_report_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _read_transactions(spark, folder).filter(REPORT_WINDOW.holds())


def product_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """List product names with their IDs and current prices."""
    return catalogue.get_current_prices_by_name(read_extract(spark, folder, "products"))


def transaction_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per unit purchased or returned in the report window."""
    return units.flatten(_read_report_transactions(spark, folder))


def return_purchase_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List the candidate purchase dates for each return of the report's product."""
    product_id = catalogue.get_product_id(REPORT_PRODUCT)
    orders = units.filter_by_product(
        _read_report_transactions(spark, folder), product_id
    )
    return returns.find_purchase_candidates(
        units.count_daily_customer_units(orders)
    ).drop("product_id")


def returns_asof_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return date."""
    daily_units = units.count_daily_customer_units(
        _read_report_transactions(spark, folder)
    )
    return returns.match_returns_to_latest_purchase(daily_units)


def purchases_without_return(spark: SparkSession, folder: str) -> DataFrame:
    """List the purchases that the sales report counts as sold."""
    return returns.get_purchases_without_returns(
        units.count_daily_customer_units(_read_report_transactions(spark, folder))
    )


def customer_sales_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List retained purchases and all returns, to trace a reported metric to its orders."""
    orders = units.count_units(
        _read_report_transactions(spark, folder), "email", "utc_date", "order_id"
    )
    return returns.build_order_entries(orders)


def daily_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    """List the signed daily entries that roll up into the monthly sales report."""
    return returns.aggregate_daily_entries(
        units.count_daily_customer_units(_read_report_transactions(spark, folder))
    )


def net_units_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each product's monthly purchases to the net units in the sales report."""
    return bridges.build_net_units_bridge(
        units.count_daily_customer_units(_read_report_transactions(spark, folder))
    )


def monthly_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price, new and lost products."""
    products = read_extract(spark, folder, "products")
    return bridges.build_revenue_bridge(_read_transactions(spark, folder), products)


def unit_level_return_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly net units with each returned unit cancelling one purchased unit (LIFO)."""
    orders = units.deduplicate_transactions(_read_transactions(spark, folder), "email")
    return returns.compute_lifo_net_units(units.count_daily_customer_units(orders))


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's return rate and median days to return."""
    orders = units.deduplicate_transactions(_read_transactions(spark, folder), "email")
    return returns.compute_return_rates(units.count_daily_customer_units(orders))


def monthly_sales_at_historic_price(spark: SparkSession, folder: str) -> DataFrame:
    """Value monthly purchases and returns at point-in-time prices instead of current prices."""
    products = read_extract(spark, folder, "products")
    return trends.compute_sales_at_historic_prices(
        _read_transactions(spark, folder), products
    )


def sales_calendar_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's sales month over month and year over year, including empty months."""
    return trends.compute_calendar_trends(
        _read_transactions(spark, folder), REPORT_WINDOW
    )


def sales_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up units and distinct buyers by year, category and product, with subtotals."""
    products = read_extract(spark, folder, "products")
    return trends.compute_category_rollup(_read_transactions(spark, folder), products)


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """List each month's ten best sellers with their rank in the previous month."""
    return trends.rank_top_products(_read_transactions(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each month's purchase and refund amounts."""
    return trends.compute_amount_quantiles(_read_transactions(spark, folder))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of each product's share of sales."""
    products = read_extract(spark, folder, "products")
    return trends.compute_price_elasticities(
        _read_transactions(spark, folder), products
    )


def monthly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly purchases and refunds by the customer's region as of the order date."""
    users = read_extract(spark, folder, "users")
    return customers.aggregate_sales_by_region(_read_transactions(spark, folder), users)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(_read_transactions(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly cohort of new customers that buys in each later month."""
    return customers.compute_cohort_retention(_read_transactions(spark, folder))


def mistyped_email_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match unregistered order emails to likely accounts."""
    users = read_extract(spark, folder, "users")
    return customers.fuzzy_match_accounts(_read_transactions(spark, folder), users)


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.compute_pair_affinity(_read_transactions(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find product sets of any size that are frequently bought in one order."""
    return baskets.find_frequent_product_sets(_read_transactions(spark, folder))
