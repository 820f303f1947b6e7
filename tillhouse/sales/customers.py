"""Sales by customer. Customers are identified by the exact, unnormalized email on the order."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, calendar_months_between, to_utc_date
from tillhouse.functions.numbers import total, valid_amount_or_null
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.dedupe import distinct_rows, latest_per_key
from tillhouse.operators.near_text import join_within_one_edit
from tillhouse.operators.ranking import with_quantile_scores
from tillhouse.sales.units import is_purchase, is_return
from tillhouse.sources.scratch import materialize


def filter_customer_purchases(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_purchase() & F.col("email").isNotNull())


def summarize_customer_purchases(transactions: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and spend as of the latest transaction date."""
    as_of_date = transactions.agg(F.max("utc_date")).scalar()
    return (
        distinct_rows(
            filter_customer_purchases(transactions),
            "email",
            "utc_date",
            "total_purchase_usd",
        )
        .groupBy("email")
        .agg(
            F.max("utc_date").alias("last_purchase"),
            F.count("*").alias("purchase_count"),
            total(valid_amount_or_null("total_purchase_usd")).alias("spend_usd"),
        )
        .select(
            "email",
            F.datediff(as_of_date, "last_purchase").alias("recency_days"),
            "purchase_count",
            "spend_usd",
        )
    )


def compute_rfm_scores(transactions: DataFrame, levels: int = 5) -> DataFrame:
    """Score customers from 1 to ``levels`` on recency, frequency and spend; ties share a score."""
    summaries = summarize_customer_purchases(transactions).withColumn(
        "spend_usd", F.round("spend_usd", 2)
    )
    score_metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("purchase_count"),
        "spend_score": F.col("spend_usd"),
    }
    return with_quantile_scores(materialize(summaries), score_metrics, levels)


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention per first-purchase cohort, including months with no buyers."""
    months_by_customer = (
        filter_customer_purchases(transactions)
        .groupBy("email")
        .agg(F.collect_set(F.trunc("utc_date", "month")).alias("months"))
    )
    active_counts = (
        months_by_customer.select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    last_purchase_date = (
        filter_customer_purchases(transactions).agg(F.max("utc_date")).scalar()
    )
    map_entry = F.struct(calendar_months_between("month", "cohort_month"), "count")
    active_customers = F.coalesce(F.try_element_at("by_age", "months_since"), F.lit(0))
    cohort_size = F.try_element_at("by_age", F.lit(0))
    return (
        active_counts.groupBy("cohort_month")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_age"))
        .withColumn(
            "oldest", calendar_months_between(last_purchase_date, "cohort_month")
        )
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            active_customers.alias("active_customers"),
            (active_customers / cohort_size).alias("retention"),
        )
    )


def aggregate_sales_by_region(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate monthly purchases and refunds by the account's region as of the order date.

    Orders are pre-aggregated by email and day, which also bounds the number of rows that a shared
    account contributes to the as-of join.
    """
    amount = valid_amount_or_null("total_purchase_usd")
    metrics = {
        "purchase_count": F.count_if(is_purchase()),
        "return_count": F.count_if(is_return()),
        "purchased_usd": total(amount, is_purchase()),
        "returned_usd": total(amount, is_return()),
    }
    orders = distinct_rows(
        transactions.filter(is_purchase() | is_return()),
        *("email", "utc_date", "transaction_type", "total_purchase_usd"),
    )
    daily_totals = orders.groupBy("email", "utc_date").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    user_versions = users.select(
        "email",
        to_utc_date("updated_at").alias("utc_date"),
        "region",
        "updated_at",
        "user_id",
    )
    regions = latest_per_key(
        user_versions, ["email", "utc_date"], "updated_at", "user_id"
    )
    return (
        as_of_join(
            daily_totals,
            regions.select("email", "utc_date", "region"),
            ["email"],
            "utc_date",
        )
        .groupBy(month_start(), "region")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def fuzzy_match_accounts(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Match unregistered order emails to account emails within an edit distance of one.

    Leading and trailing spaces and ASCII letter case are ignored.
    """

    def normalize_emails(emails: DataFrame, prefix: str) -> DataFrame:
        normalized = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
        return emails.filter(normalized != "").select(
            F.col("email").alias(f"{prefix}_email"), normalized.alias(f"{prefix}_plain")
        )

    registered = users.select("email").distinct()
    unregistered = (
        transactions.select("email").distinct().join(registered, "email", "left_anti")
    )
    return join_within_one_edit(
        normalize_emails(unregistered, "order"),
        normalize_emails(registered, "user"),
        "order_plain",
        "user_plain",
    ).select("order_email", "user_email", "distance")
