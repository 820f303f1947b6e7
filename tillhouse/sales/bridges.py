"""Bridge (waterfall) analyses that split a monthly metric into a baseline and adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import total
from tillhouse.sales.catalogue import with_effective_price
from tillhouse.sales.returns import with_netting_outcome
from tillhouse.sales.units import is_purchase, count_units, deduplicate_transactions


def build_net_units_bridge(daily_units: DataFrame) -> DataFrame:
    """Reconcile monthly purchases from ``count_daily_customer_units`` to the reported net units.

    A single return excludes all of that customer's purchases of the product, in every month, so
    ``withdrawn_units`` can far exceed the actual ``returned_units``.
    """
    purchased_units = F.sum("purchased_units")
    retained_units = F.sum("kept_units")
    unmatched_returns = F.sum("unmatched_returns")
    return (
        with_netting_outcome(daily_units)
        .groupBy("product_id", month_start())
        .agg(
            purchased_units.alias("purchased_units"),
            (purchased_units - retained_units).alias("withdrawn_units"),
            unmatched_returns.alias("unmatched_returns"),
            (retained_units - unmatched_returns).alias("reported_units"),
            F.sum("returned_units").alias("returned_units"),
        )
    )


def build_revenue_bridge(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in purchase revenue at list prices.

    A product sold in both months contributes a volume effect, valued at the previous price, and a
    price effect. Units without a valid price earn no revenue, so ``unpriced_usd`` offsets their
    part of the volume effect. A product is new or lost only if it sold no units in one of the
    months. ``previous_usd`` and these five components sum to ``revenue_usd``.
    """
    units = F.col("purchased_units")
    price = F.col("price")
    is_prev_month = F.col("months_on") == 1
    metrics = {
        "units": units,
        "priced": F.when(price.isNotNull(), units),
        "usd": units * price,
    }
    daily_units = count_units(
        deduplicate_transactions(transactions.filter(is_purchase())), "utc_date"
    )
    monthly_comparison = (
        with_effective_price(daily_units, products)
        .withColumn("months_on", F.explode(F.lit([0, 1])))
        .groupBy("product_id", month_start(F.add_months("utc_date", "months_on")))
        .agg(
            *(
                total(value, is_prev_month).alias(f"old_{name}")
                for name, value in metrics.items()
            ),
            *(
                total(value, ~is_prev_month).alias(f"new_{name}")
                for name, value in metrics.items()
            ),
        )
    )

    old_usd = F.col("old_usd")
    new_usd = F.col("new_usd")
    is_new = F.col("old_units") == 0
    is_lost = F.col("new_units") == 0
    # Fall back to the current month's price if the product had none in the previous month.
    mean_prices = F.try_divide(old_usd, "old_priced"), F.try_divide(
        new_usd, "new_priced"
    )
    old_price = F.when(~is_new & ~is_lost, F.coalesce(*mean_prices))
    units_delta = F.col("new_units") - F.col("old_units")
    priced_units_delta = F.col("new_priced") - F.col("old_priced")
    return (
        monthly_comparison.groupBy("month_start")
        .agg(
            F.sum(old_usd).alias("previous_usd"),
            total(units_delta * old_price).alias("volume_usd"),
            total(new_usd - F.col("new_priced") * old_price).alias("price_usd"),
            total(new_usd, is_new).alias("new_products_usd"),
            total(-old_usd, is_lost).alias("lost_products_usd"),
            total((priced_units_delta - units_delta) * old_price).alias("unpriced_usd"),
            F.sum(new_usd).alias("revenue_usd"),
            F.sum(F.col("new_units") - F.col("new_priced")).alias("unpriced_units"),
        )
        .filter(F.col("month_start") <= transactions.agg(F.max("utc_date")).scalar())
    )
