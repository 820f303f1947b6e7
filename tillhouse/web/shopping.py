"""Product conversion and cart abandonment analysis using clickstream and transaction data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.keys import complete
from tillhouse.operators.joins import join_within_days
from tillhouse.sales.units import (
    count_daily_customer_units,
    is_purchase,
    count_monthly_purchases,
)
from tillhouse.sources.schemas import VISIT_KEY, VISITOR_KEY
from tillhouse.web.hits import filled, is_confirmation


def compute_views_and_sales(
    clickstream: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count distinct viewers, distinct add-to-cart visitors and units sold by product and month."""
    event_name = F.col("event_name")
    engagement_df = (
        clickstream.filter(complete(*VISITOR_KEY, "product_id"))
        .filter(event_name.isin("product_view", "cart_add"))
        .groupBy("product_id", month_start(), *VISITOR_KEY)
        .agg(
            F.some(event_name == "product_view").alias("viewed"),
            F.some(event_name == "cart_add").alias("carted"),
        )
        .groupBy("product_id", "month_start")
        .agg(
            F.count_if("viewed").alias("viewers"), F.count_if("carted").alias("carters")
        )
    )
    return (
        engagement_df.join(
            count_monthly_purchases(transactions), ["product_id", "month_start"], "full"
        )
        .fillna(0)
        .withColumn("units_per_viewer", F.try_divide("purchased_units", "viewers"))
    )


def abandoned_carts(
    clickstream: DataFrame, transactions: DataFrame, days: int = 7
) -> DataFrame:
    """Return cart items that an identified customer didn't buy on any channel within ``days``.

    Only visits with no order and exactly one distinct email are considered.
    """
    hits_df = clickstream.filter(complete(*VISIT_KEY))
    email = filled("email")
    is_order = F.coalesce(is_confirmation(), F.lit(False))
    unconverted_visits_df = (
        hits_df.filter(email.isNotNull() | is_order)
        .groupBy(*VISIT_KEY)
        .agg(
            F.min(email).alias("email"),
            F.max(email).alias("last"),
            F.some(is_order).alias("ordered"),
        )
        .filter((F.col("email") == F.col("last")) & ~F.col("ordered"))
    )
    carts_df = (
        hits_df.filter(
            (F.col("event_name") == "cart_add") & F.col("product_id").isNotNull()
        )
        .groupBy(*VISIT_KEY, "product_id")
        .agg(F.max("utc_date").alias("cart_date"))
        .join(unconverted_visits_df, list(VISIT_KEY))
        .select(*VISIT_KEY, "product_id", "email", "cart_date")
    )
    since_first_hit = F.col("utc_date") >= clickstream.agg(F.min("utc_date")).scalar()
    purchases_df = count_daily_customer_units(
        transactions.filter(is_purchase() & since_first_hit)
    )
    return join_within_days(
        carts_df,
        purchases_df,
        ["email", "product_id"],
        "cart_date",
        "utc_date",
        (0, days),
        "left_anti",
    )
