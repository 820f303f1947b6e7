"""The order line fact table, with the account, category and list price as of the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.numbers import valid_amount_or_null
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.joins import lookup
from tillhouse.sales.units import is_purchase, is_return


def join_orders_to_accounts(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Join distinct purchases and returns to their email's latest ``user_id`` as of the order date.

    ``order_key`` is a surrogate key that distinguishes orders with the same ID. It is
    nondeterministic, so materialize the result before using it more than once.
    """
    orders = transactions.filter(is_purchase() | is_return())
    email_owners = users.groupBy(
        "email", to_utc_date("updated_at").alias("utc_date")
    ).agg(F.max(F.struct("updated_at", "user_id"))["user_id"].alias("user_id"))
    email_days = orders.select("email", "utc_date").dropna().distinct()
    accounts = as_of_join(email_days, email_owners, ["email"], "utc_date")
    return lookup(orders.distinct(), accounts, ["email", "utc_date"]).withColumn(
        "order_key", F.monotonically_increasing_id()
    )


def build_order_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build one line per order and product, with its share of the amount paid or refunded.

    The amount is allocated pro rata by list value, or by units if any line in the order lacks a
    positive list price.
    """
    join_keys = ["product_id", "utc_date"]
    items = orders.withColumn("product_id", F.explode("items")).filter(
        F.isnotnull("product_id")
    )
    order_columns = (
        "order_key",
        "order_id",
        "transaction_type",
        "user_id",
        "total_purchase_usd",
    )
    lines = items.groupBy(*order_columns, *join_keys).agg(F.count("*").alias("units"))
    listings = products.select(
        *join_keys, "category", valid_amount_or_null("price").alias("list_price")
    )
    effective_listings = as_of_join(
        items.select(*join_keys).distinct(),
        listings.distinct(),
        ["product_id"],
        "utc_date",
    )

    order_window = Window.partitionBy("order_key")
    units = F.col("units")
    price = F.coalesce("list_price", F.lit(0.0))
    # Normalize by the order's maximum price so the multiplication cannot overflow.
    scaled_value = units * F.try_divide(price, F.max(price).over(order_window))
    weight = F.when(F.min(price).over(order_window) > 0, scaled_value).otherwise(units)
    share = F.col("weight") / F.sum("weight").over(order_window)
    return (
        lookup(lines, effective_listings, join_keys)
        .withColumn("weight", weight)
        .select(
            "order_id",
            "transaction_type",
            "utc_date",
            "user_id",
            "product_id",
            "category",
            "units",
            "list_price",
            (valid_amount_or_null("total_purchase_usd") * share).alias("amount_usd"),
        )
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    """Count all orders and those missing a product, an account or a valid amount."""
    has_product = F.coalesce(F.exists("items", F.isnotnull), F.lit(False))
    return orders.agg(
        F.count("*").alias("orders"),
        F.count_if(~has_product).alias("without_product"),
        F.count_if(F.isnull("user_id")).alias("without_account"),
        F.count_if(valid_amount_or_null("total_purchase_usd").isNull()).alias(
            "without_amount"
        ),
    )
