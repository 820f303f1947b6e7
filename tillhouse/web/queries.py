"""Entry points for running clickstream queries against a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.extracts import read_extract, read_extracts
from tillhouse.web import audience, navigation, shopping, visits


def _read_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "clickstream")


def _read_clickstream_and_transactions(
    spark: SparkSession, folder: str
) -> list[DataFrame]:
    return read_extracts(spark, folder, "clickstream", "transaction_log")


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize hits with a 30-minute timeout and count the source-reported visits per session."""
    return visits.rebuild_sessions(_read_clickstream(spark, folder))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily visits reaching each funnel step: product view, cart, checkout and purchase."""
    return visits.compute_daily_funnel(_read_clickstream(spark, folder))


def automated_visitor_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return visitor-days whose hit rate or volume indicates bot traffic."""
    return visits.detect_bot_days(_read_clickstream(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return page-to-page transition counts and mean dwell times."""
    return navigation.compute_page_transitions(_read_clickstream(spark, folder))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PageRank of each page, based on visitor navigation."""
    return navigation.compute_page_rank(_read_clickstream(spark, folder))


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct hits and visitors for each combination of month, campaign, OS and currency."""
    return audience.build_traffic_cube(_read_clickstream(spark, folder))


def rolling_active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count new visitors and rolling 1-, 7- and 28-day active visitors for each day."""
    return audience.count_active_visitors(_read_clickstream(spark, folder))


def visitor_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group emails into households, linking them transitively through shared browsers."""
    return audience.resolve_households(_read_clickstream(spark, folder))


def product_view_to_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Count viewers, add-to-cart visitors and units sold per product and month."""
    return shopping.compute_views_and_sales(
        *_read_clickstream_and_transactions(spark, folder)
    )


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that identified customers added to a cart but didn't buy within a week."""
    return shopping.abandoned_carts(*_read_clickstream_and_transactions(spark, folder))
