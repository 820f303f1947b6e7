"""Predefined data quality checks over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_timestamp
from tillhouse.operators.unions import union_with_label
from tillhouse.quality import audits, drift, screening, volume
from tillhouse.quality.profile import CATEGORY_COLUMNS, profile_clickstream
from tillhouse.quality.reconcile import reconcile_daily_counts
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import (
    STAGE_SUFFIX,
    get_extract_table,
    read_extract,
    read_extracts,
)
from tillhouse.sources.lake import FEEDS

_FACT_TABLES = ("clickstream", "transaction_log")


def _read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return volume.count_daily_rows(
        {name: read_extract(spark, folder, name) for name in _FACT_TABLES}
    )


def schema_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report added, removed, retyped and unchanged columns in each feed's latest fetch."""
    table_names = [name + suffix for name in FEEDS for suffix in ("", STAGE_SUFFIX)]
    schema_groups = run_concurrently(
        spark, (get_extract_table(spark, folder, name).shapes for name in table_names)
    )
    column_specs = dict(zip(table_names, map(drift.columns_of, schema_groups)))
    changes = {
        name: drift.detect_schema_drift(
            spark, column_specs[name], column_specs[name + STAGE_SUFFIX]
        )
        for name in FEEDS
    }
    return union_with_label("table_name", changes)


def deduplicated_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clickstream with exact duplicates removed by its profiler."""
    return profile_clickstream(read_extract(spark, folder, "clickstream")).deduplicated


def visitor_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily distinct visitor counts against the source's control totals."""
    daily_counts = reconcile_daily_counts(
        *read_extracts(spark, folder, "clickstream", "control_totals"), ["visitors"]
    )
    return daily_counts.drop("metric").toDF(
        "utc_date", "unique_visitors", "api_visitors", "visitor_difference"
    )


def hit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily distinct hit counts against the source's control totals."""
    daily_counts = reconcile_daily_counts(
        *read_extracts(spark, folder, "clickstream", "control_totals"), ["hits"]
    )
    return daily_counts.drop("metric").toDF(
        "utc_date", "unique_hits", "api_hits", "hit_difference"
    )


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate order ids and whether their rows conflict."""
    return audits.find_duplicate_keys(
        read_extract(spark, folder, "transaction_log"), "order_id"
    )


def refetch_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the stored and staged rows match for each refetched day."""

    def compare_table(name: str) -> DataFrame:
        stored, staged = read_extracts(spark, folder, name, name + STAGE_SUFFIX)
        # Optional columns read as null when absent, which shouldn't count as a row change.
        return drift.compare_refetched_days(stored.drop(*FEEDS[name].optional), staged)

    return union_with_label(
        "table_name", {name: compare_table(name) for name in _FACT_TABLES}
    )


def clickstream_time_inconsistencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits per day with missing, inconsistent or out-of-partition timestamps."""
    return audits.count_time_inconsistencies(read_extract(spark, folder, "clickstream"))


def missing_day_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges that are missing from the fact feeds and need a backfill."""
    return volume.find_missing_date_ranges(_read_daily_counts(spark, folder))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days whose fact feed row count is far from the median of the previous four weeks."""
    return volume.detect_volume_anomalies(_read_daily_counts(spark, folder))


def filing_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact feed's distribution of days between event time and partition date."""
    hits, transactions = read_extracts(spark, folder, *_FACT_TABLES)
    ordered_at = F.unix_seconds(parse_timestamp("transaction_timestamp"))
    delays = {
        "clickstream": volume.compute_arrival_delays(hits, F.col("hit_time_gmt")),
        "transaction_log": volume.compute_arrival_delays(transactions, ordered_at),
    }
    return union_with_label("table_name", delays)


def category_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare category distributions between the staged and stored clickstream."""
    stored, staged = read_extracts(spark, folder, "clickstream", "clickstream_stage")
    return drift.detect_category_drift(stored, staged, CATEGORY_COLUMNS)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return product ids and emails with no match in the products and users tables."""
    tables = read_extracts(
        spark, folder, "transaction_log", "clickstream", "products", "users"
    )
    return audits.find_orphan_references(*tables)


def order_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchases whose amount doesn't match that day's list prices."""
    return audits.find_mispriced_orders(
        *read_extracts(spark, folder, "transaction_log", "products")
    )


def web_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile web order confirmations against booked purchases per day."""
    return audits.reconcile_web_orders(*read_extracts(spark, folder, *_FACT_TABLES))


def approx_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days whose estimated hits or visitors differ from the control total by over 20%."""
    return screening.approx_reconcile_daily_counts(
        *read_extracts(spark, folder, "clickstream", "control_totals")
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the large feeds."""
    estimates = {
        name: screening.estimate_column_cardinalities(read_extract(spark, folder, name))
        for name in (*_FACT_TABLES, "users")
    }
    return union_with_label("table_name", estimates)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the visitors, pages, customers and products with at least 1% of occurrences."""
    hits, transactions = read_extracts(spark, folder, *_FACT_TABLES)
    keys_by_type = {
        "visitor": hits.select(F.concat("visid_high", F.lit(":"), "visid_low")),
        "page": hits.select("pagename"),
        "email": transactions.select("email"),
        "product": transactions.select(F.explode("items")),
    }
    return screening.find_heavy_hitters(keys_by_type)
