"""Matching returns to purchases.

A return has no reference to its purchase, so the two are matched on product and email. Orders with
a null email never match. ``daily_units`` is the output of ``units.count_daily_customer_units``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import total
from tillhouse.operators.joins import lookup


def _customer_product_window() -> WindowSpec:
    return Window.partitionBy("product_id", "email")


def _cumulative_window(order_by: Column) -> WindowSpec:
    return (
        _customer_product_window()
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _has_purchases() -> Column:
    return F.col("purchased_units") > 0


def _has_returns() -> Column:
    return F.col("returned_units") > 0


def _known() -> Column:
    return F.col("email").isNotNull()


def _latest_purchase_date() -> Column:
    """Return the customer's latest purchase date for the product, on or before the row's date."""
    latest_date = F.max(F.when(_has_purchases(), F.col("utc_date"))).over(
        _cumulative_window(F.asc("utc_date"))
    )
    return F.when(_known(), latest_date)


def _retained_units() -> Column:
    """Return the day's purchased units, or 0 if the customer returned the product on any day."""
    ever_returned = _known() & F.max(_has_returns()).over(_customer_product_window())
    return F.when(ever_returned, 0).otherwise(F.col("purchased_units"))


def find_purchase_candidates(daily_units: DataFrame) -> DataFrame:
    """Left join each return date to the customer's purchases of the product on or before it.

    Only this function joins dates pairwise. The length of the date window bounds the fan-out per
    customer.
    """
    returns = daily_units.filter(_has_returns()).alias("back")
    purchases = daily_units.filter(_has_purchases()).alias("out")
    join_condition = (
        (F.col("back.product_id") == F.col("out.product_id"))
        & (F.col("back.email") == F.col("out.email"))
        & (F.col("back.utc_date") >= F.col("out.utc_date"))
    )
    return returns.join(purchases, join_condition, "left").select(
        "back.product_id",
        "back.email",
        F.col("back.utc_date").alias("return_date"),
        F.col("out.utc_date").alias("purchase_date"),
        "back.returned_units",
        F.coalesce("out.purchased_units", F.lit(0)).alias("purchased_units"),
    )


def match_returns_to_latest_purchase(daily_units: DataFrame) -> DataFrame:
    """Match each return date to the customer's latest purchase date on or before it, or null."""
    return (
        daily_units.withColumn("purchase_date", _latest_purchase_date())
        .filter(_has_returns())
        .select(
            "product_id",
            "email",
            F.col("utc_date").alias("return_date"),
            "returned_units",
            "purchase_date",
            F.datediff("utc_date", "purchase_date").alias("days_to_return"),
        )
    )


def get_purchases_without_returns(daily_units: DataFrame) -> DataFrame:
    """Select the purchases of customers who never returned that product."""
    return daily_units.select(
        "product_id",
        "email",
        F.col("utc_date").alias("purchase_date"),
        _retained_units().alias("units"),
    ).filter(F.col("units") > 0)


def with_netting_outcome(daily_units: DataFrame) -> DataFrame:
    """Add each row's netting outcome and the ``transaction_date`` it is reported under.

    - A purchased unit is retained and counts +1, unless the customer ever returned the product.
    - A customer's returns on one day form a single entry, regardless of unit count. If there is an
      earlier or same-day purchase, the entry is matched: it counts 0 and takes the purchase date.
    - Otherwise the entry is unmatched and counts -1 on the return date.
    """
    with_matches = daily_units.withColumns(
        {
            "matched_on": F.when(_has_returns(), _latest_purchase_date()),
            "kept_units": _retained_units(),
        }
    )
    is_matched = F.col("matched_on").isNotNull()
    return with_matches.select(
        *daily_units.columns,
        F.coalesce("matched_on", "utc_date").alias("transaction_date"),
        "kept_units",
        is_matched.cast("long").alias("matched_returns"),
        (_has_returns() & ~is_matched).cast("long").alias("unmatched_returns"),
    )


def build_sales_entries(daily_units: DataFrame) -> DataFrame:
    """Build the sales report's signed entries: returns and retained purchases, per customer."""
    return (
        with_netting_outcome(daily_units)
        .filter(_has_returns() | (F.col("kept_units") > 0))
        .drop("purchased_units", "returned_units")
        .withColumn("item_count", F.col("kept_units") - F.col("unmatched_returns"))
    )


def build_order_entries(orders: DataFrame) -> DataFrame:
    """Build sales entries at order granularity from daily unit counts by ``order_id``.

    A day's returns form a single entry. It is attributed to the return with the lowest
    ``order_id``, and the others count 0.
    """
    key_columns = ("product_id", "email", "utc_date")
    unit_columns = ("purchased_units", "returned_units")
    return_order = F.when(_has_returns(), F.struct("order_id"))
    daily_units = orders.groupBy(*key_columns).agg(
        F.min(return_order).alias("carrier"),
        *(F.sum(name).alias(name) for name in unit_columns),
    )
    # A struct join key is null-safe, so rows with a null email still match.
    entries = (
        build_sales_entries(daily_units)
        .withColumn("day", F.struct(*key_columns))
        .drop(*key_columns)
    )

    retained_units = F.least("kept_units", "purchased_units")
    first_return_flag = F.coalesce(return_order == F.col("carrier"), F.lit(False)).cast(
        "long"
    )
    matched = first_return_flag * F.col("matched_returns")
    unmatched = first_return_flag * F.col("unmatched_returns")
    return (
        lookup(orders, entries, F.struct(*key_columns) == F.col("day"), "inner")
        .filter(_has_returns() | (retained_units > 0))
        .select(
            *key_columns,
            "order_id",
            "transaction_date",
            retained_units.alias("kept_units"),
            "returned_units",
            matched.alias("matched_returns"),
            unmatched.alias("unmatched_returns"),
            (retained_units - unmatched).alias("item_count"),
        )
    )


def aggregate_daily_entries(daily_units: DataFrame) -> DataFrame:
    """Aggregate the sales entries by product and ``transaction_date``."""
    count_columns = ("kept_units", "matched_returns", "unmatched_returns", "item_count")
    return (
        build_sales_entries(daily_units)
        .groupBy("product_id", "transaction_date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def compute_lifo_net_units(daily_units: DataFrame) -> DataFrame:
    """Compute monthly net units, with each returned unit cancelling the latest open purchased unit.

    The LIFO matching is derived from the running balance of purchases minus returns. A day's units
    remain open to the extent that the balance never falls back below them, and returns are
    unmatched where they push the balance to a new minimum below zero.
    """
    purchased = F.col("purchased_units")
    returned = F.col("returned_units")
    balance = F.col("balance")
    running_window = _cumulative_window(F.asc("utc_date"))
    opening_balance = balance - purchased + returned
    min_past_balance = F.min(opening_balance).over(running_window)
    min_future_balance = F.min(balance).over(_cumulative_window(F.desc("utc_date")))
    open_units = F.when(
        _known(), F.greatest(min_future_balance - opening_balance, F.lit(0))
    ).otherwise(purchased)
    unmatched = F.when(
        _known(), F.greatest(min_past_balance - balance, F.lit(0))
    ).otherwise(returned)
    return (
        daily_units.withColumn(
            "balance", F.sum(purchased - returned).over(running_window)
        )
        .withColumns({"still_open": open_units, "unmatched": unmatched})
        .groupBy("product_id", month_start())
        .agg(
            F.sum(purchased).alias("purchased_units"),
            F.sum(purchased - F.col("still_open")).alias("cancelled_units"),
            F.sum("unmatched").alias("unmatched_returns"),
            F.sum(F.col("still_open") - F.col("unmatched")).alias("net_units"),
        )
    )


def compute_return_rates(daily_units: DataFrame) -> DataFrame:
    """Compute each product's unit return rate and median days from purchase to return.

    The median is exact. It needs one counter per distinct number of days, so its memory use is
    bounded by the date range.
    """
    days_to_return = F.when(
        _has_returns(), F.datediff("utc_date", _latest_purchase_date())
    )
    purchased = F.sum("purchased_units")
    returned = F.sum("returned_units")
    return (
        daily_units.withColumn("wait", days_to_return)
        .groupBy("product_id")
        .agg(
            purchased.alias("purchased_units"),
            returned.alias("returned_units"),
            F.try_divide(returned, purchased).alias("return_rate"),
            total("returned_units", F.col("wait").isNotNull()).alias("matched_units"),
            F.percentile("wait", 0.5, F.col("returned_units")).alias(
                "median_wait_days"
            ),
        )
    )
