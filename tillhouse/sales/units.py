"""Explode orders into units and count them. Each element of ``items`` is one product unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.dedupe import distinct_rows


def is_purchase() -> Column:
    return F.col("transaction_type") == "purchase"


def is_return() -> Column:
    return F.col("transaction_type") == "return"


def deduplicate_transactions(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop exact duplicates and select the columns needed to count units, plus ``extra_cols``."""
    return distinct_rows(
        transactions, "transaction_type", "items", "utc_date", *extra_cols
    )


def flatten(transactions: DataFrame) -> DataFrame:
    """Explode ``items`` to one row per element, keeping null elements and all transaction types."""
    return transactions.select(
        "order_id",
        "email",
        "transaction_type",
        F.explode("items").alias("item"),
        "utc_date",
        F.year("utc_date").alias("transaction_year"),
        F.month("utc_date").alias("transaction_month"),
    )


def filter_by_product(transactions: DataFrame, product_id: str) -> DataFrame:
    """Keep orders containing a product and prune ``items`` to that product before any explode."""
    return transactions.filter(F.array_contains("items", product_id)).withColumn(
        "items", F.filter("items", lambda item: item == product_id)
    )


def count_units(transactions: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count ``purchased_units`` and ``returned_units`` by ``product_id`` and ``group_cols``."""
    return (
        transactions.filter(is_purchase() | is_return())
        .withColumn("product_id", F.explode("items"))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id", *group_cols)
        .agg(
            F.count_if(is_purchase()).alias("purchased_units"),
            F.count_if(is_return()).alias("returned_units"),
        )
    )


def count_daily_customer_units(transactions: DataFrame) -> DataFrame:
    """Count units per product, email and day.

    This pre-aggregation bounds window partition sizes in return matching despite skew: even an
    account that placed a third of all orders has at most one row per product and day.
    """
    return count_units(transactions, "email", "utc_date")


def count_monthly_purchases(transactions: DataFrame) -> DataFrame:
    """Count ``purchased_units`` per product and month after dropping exact duplicate orders."""
    purchases = deduplicate_transactions(transactions.filter(is_purchase()))
    return count_units(purchases, month_start()).drop("returned_units")
