"""Entry points that run each model on a folder of extracts.

The cutoffs fall within the historical data, so predictions can be compared with actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import jobs
from tillhouse.sources.extracts import read_extract, read_extracts, create_scratch_lake


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual units per product for December 2022 to February 2023."""
    transactions = read_extract(spark, folder, "transaction_log")
    return jobs.publish_forecast(
        create_scratch_lake(spark), transactions, date(2022, 12, 1)
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products per customer, based on purchases before September 2022."""
    transactions = read_extract(spark, folder, "transaction_log")
    return jobs.publish_recommendations(
        create_scratch_lake(spark), transactions, date(2022, 9, 1)
    )


def return_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the 30-day return probability for purchases from August 2022 to January 2023."""
    tables = read_extracts(spark, folder, "transaction_log", "products")
    return jobs.predict_returns(
        create_scratch_lake(spark), *tables, date(2022, 8, 1), date(2023, 1, 31)
    )


def visit_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the purchase probability at the start of each visit from February 2023 onwards."""
    clickstream = read_extract(spark, folder, "clickstream")
    return jobs.predict_conversions(
        create_scratch_lake(spark), clickstream, date(2023, 2, 1)
    )


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's repeat purchase probability for the 90 days from 1 December 2022."""
    transactions = read_extract(spark, folder, "transaction_log")
    return jobs.predict_repeat_purchases(
        create_scratch_lake(spark), transactions, date(2022, 12, 1)
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and spend (RFM)."""
    transactions = read_extract(spark, folder, "transaction_log")
    return jobs.segment_customers(create_scratch_lake(spark), transactions)


def automated_traffic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the behavioural features and bot score for each visitor."""
    return jobs.detect_robots(
        create_scratch_lake(spark), read_extract(spark, folder, "clickstream")
    )
