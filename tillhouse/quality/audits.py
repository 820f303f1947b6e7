"""Audits for duplicate keys, row-level consistency and cross-table integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_div,
    abs_diff_exceeds,
)
from tillhouse.functions.keys import complete
from tillhouse.operators.dedupe import count_duplicates, distinct_rows
from tillhouse.operators.unions import union_with_label
from tillhouse.quality.profile import TIME_COLUMNS
from tillhouse.sales.catalogue import with_unit_prices
from tillhouse.sales.units import is_purchase
from tillhouse.web.hits import is_confirmation


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, flagged ``conflicting`` unless their rows are exact duplicates."""
    return (
        count_duplicates(df)
        .groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            (F.count("*") > 1).alias("conflicting"),
            *_date_range_aggs(),
        )
        .filter(F.col("row_count") > 1)
    )


def count_time_inconsistencies(
    hits: DataFrame, clock_tolerance: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count distinct hits per day with missing, inconsistent or out-of-partition timestamps."""
    hit_time = F.col("hit_time_gmt")
    visit_start = F.col("visit_start_time_gmt")
    hit_day = floor_div(hit_time, SECONDS_PER_DAY)
    partition_day = F.unix_date("utc_date")
    checks = {
        "missing_time": ~complete(*TIME_COLUMNS),
        "first_after_start": F.col("first_hit_time_gmt") > visit_start,
        "start_after_hit": visit_start > hit_time,
        "clock_off": abs_diff_exceeds(
            F.col("cust_hit_time_gmt"), hit_time, clock_tolerance
        ),
        "filed_late": hit_day < partition_day,
        "filed_early": hit_day > partition_day,
    }
    return (
        distinct_rows(hits, "utc_date", *TIME_COLUMNS)
        .groupBy("utc_date")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )


def find_orphan_references(
    transactions: DataFrame, hits: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return product ids and emails in the fact tables that have no matching dimension row."""
    checks = {
        "transaction_log.items": (
            transactions,
            F.explode("items"),
            products.select("product_id"),
        ),
        "clickstream.product_id": (
            hits,
            F.col("product_id"),
            products.select("product_id"),
        ),
        "transaction_log.email": (transactions, F.col("email"), users.select("email")),
        "clickstream.email": (hits, F.col("email"), users.select("email")),
    }
    return union_with_label(
        "source_column",
        {name: _find_unmatched_values(*check) for name, check in checks.items()},
    )


def _find_unmatched_values(
    facts: DataFrame, foreign_key: Column, dimension_keys: DataFrame
) -> DataFrame:
    """Return unmatched foreign keys, aggregating before the anti join to avoid key skew."""
    return (
        facts.select(foreign_key.alias("missing_value"), "utc_date")
        .filter(F.col("missing_value").isNotNull())
        .groupBy("missing_value")
        .agg(F.count("*").alias("occurrences"), *_date_range_aggs())
        .join(
            dimension_keys.toDF("missing_value").distinct(),
            "missing_value",
            "left_anti",
        )
    )


def find_mispriced_orders(
    transactions: DataFrame, products: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return distinct purchases whose amount doesn't match that day's list prices, with a reason."""
    orders = transactions.filter(is_purchase() & (F.size("items") > 0)).distinct()
    # Identify each order by a row hash so a bulk order's item array isn't copied to every unit.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*orders.columns)), 256))
    output_columns = ("order_id", "utc_date", "total_purchase_usd")
    units = orders.withColumn("digest", digest).select(
        "digest", *output_columns, F.explode("items").alias("product_id")
    )
    (max_date,) = transactions.agg(F.max("utc_date")).first()

    amount = F.col("total_purchase_usd")
    list_total = F.col("list_total")
    finding = (
        F.when(list_total.isNull(), "no_price")
        .when(amount.isNull() | F.isnan(amount), "no_amount")
        .when(list_total - amount > tolerance, "under")
        .when(amount - list_total > tolerance, "over")
    )
    return (
        with_unit_prices(units, products, max_date)
        .groupBy("digest", *output_columns)
        .agg(
            F.when(F.count("price") == F.count("*"), F.sum("price")).alias("list_total")
        )
        .select(*output_columns, "list_total", finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def get_order_records(hits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return ``(order_id, utc_date, booked)`` for each web confirmation and booked purchase."""
    confirmed = hits.filter(is_confirmation()).select(
        "order_id", "utc_date", F.lit(False)
    )
    booked = transactions.filter(is_purchase()).select(
        "order_id", "utc_date", F.lit(True)
    )
    records = confirmed.union(booked).toDF("order_id", "utc_date", "booked")
    return records.filter(F.col("order_id").isNotNull())


def reconcile_web_orders(hits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count orders per day as web-only, booked-only or both. Each order is counted once."""
    booked = F.col("booked")
    utc_date = F.col("utc_date")
    orders = (
        get_order_records(hits, transactions)
        .groupBy("order_id")
        .agg(
            F.coalesce(F.min(F.when(booked, utc_date)), F.min(utc_date)).alias(
                "order_date"
            ),
            F.some(booked).alias("is_booked"),
            F.some(~booked).alias("on_web"),
        )
    )
    return orders.groupBy("order_date").agg(
        F.count_if(F.col("is_booked") & F.col("on_web")).alias("in_both"),
        F.count_if(~F.col("is_booked")).alias("only_web"),
        F.count_if(~F.col("on_web")).alias("only_booked"),
    )


def _date_range_aggs() -> list[Column]:
    return [F.min("utc_date").alias("first_date"), F.max("utc_date").alias("last_date")]
