"""Entry points for running the streaming jobs on a folder of extracts.

Each query replays the historical data into a new scratch lake over several micro-batches,
restarting from the checkpoint partway through, and returns the contents of the target table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.extracts import RUN_DATE, get_extract_table, create_scratch_lake
from tillhouse.streaming import ingest, sales, traffic
from tillhouse.streaming.replay import replay


def stream_clickstream_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the clickstream into bronze, dropping redelivered rows."""
    hits = get_extract_table(spark, folder, "clickstream")
    return replay(ingest.clickstream_to_bronze, create_scratch_lake(spark), hits)


def stream_transactions_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream transactions into silver, writing each row exactly once."""
    job = partial(ingest.transactions_to_silver, run_date=RUN_DATE)
    return replay(
        job,
        create_scratch_lake(spark),
        get_extract_table(spark, folder, "transaction_log"),
    )


def stream_users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of user versions into the current users table."""
    versions = get_extract_table(spark, folder, "users")
    return replay(ingest.users_to_current, create_scratch_lake(spark), versions)


def stream_monthly_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly net units per product from the transaction stream."""
    transactions = get_extract_table(spark, folder, "transaction_log")
    return replay(
        sales.monthly_net_sales, create_scratch_lake(spark), transactions
    ).drop("entries")


def stream_order_confirmation_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match web order confirmations to booked transactions, reading both as streams."""
    sources = (
        get_extract_table(spark, folder, name)
        for name in ("clickstream", "transaction_log")
    )
    return replay(sales.order_confirmations, create_scratch_lake(spark), *sources)


def stream_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile streamed daily hit and visitor counts against the source's control totals."""
    lake = create_scratch_lake(spark, folder, "control_totals")
    return replay(
        traffic.daily_reconciliation,
        lake,
        get_extract_table(spark, folder, "clickstream"),
    )


def stream_hourly_page_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly hits and visitors per page from the stream of hits."""
    hits = get_extract_table(spark, folder, "clickstream")
    return replay(traffic.hourly_page_traffic, create_scratch_lake(spark), hits)


def stream_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the stream of hits by visitor."""
    hits = get_extract_table(spark, folder, "clickstream")
    return replay(traffic.visitor_sessions, create_scratch_lake(spark), hits)
