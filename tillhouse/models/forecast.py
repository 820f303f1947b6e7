"""Forecast monthly unit sales per product.

Most products sell too little to estimate their own seasonality, so the forecast is top-down: total
shop demand is forecast first, then allocated by each product's recent share. Demand is modelled as
the square root of monthly units to stabilise the variance of the counts. A one-off bulk order has
little effect on the forecast, while recurring ones count in full.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import floor_div, calendar_months_between
from tillhouse.functions.numbers import total
from tillhouse.sales.units import count_monthly_purchases
from tillhouse.sources.scratch import materialize

# Exponential decay for product shares: each month's weight relative to the following month.
_MONTHLY_DECAY = 0.85


def forecast_units(
    transactions: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Compute ``forecast_units`` from sales before ``first_month``, with any ``actual_units``."""
    if first_month.day != 1 or not 1 <= horizon_months <= 12:
        raise ValueError(
            "A forecast starts on the first of a month and covers 1 to 12 months"
        )
    sales = materialize(count_monthly_purchases(transactions))
    months_ago = calendar_months_between(F.lit(first_month), "month_start")
    demand = F.sqrt("purchased_units")
    history = sales.withColumns({"age": months_ago, "demand": demand}).filter(
        F.col("age") > 0
    )

    recent_demand = F.sum(F.col("demand") * F.pow(_MONTHLY_DECAY, F.col("age")))
    product_demand = history.groupBy("product_id").agg(recent_demand.alias("recent"))
    share = F.try_divide("recent", history.agg(recent_demand).scalar())
    last_year_mean = total("demand", F.col("age") <= 12) / F.least(
        F.max("age"), F.lit(12)
    )
    expected_demand = (
        share * history.agg(last_year_mean).scalar() * F.coalesce("uplift", F.lit(1))
    )
    return (
        product_demand.withColumn(
            "ahead", F.explode(F.lit(list(range(horizon_months))))
        )
        .join(_compute_uplifts(history), "ahead", "left")
        .withColumn("month_start", F.add_months(F.lit(first_month), "ahead"))
        .join(sales, ["product_id", "month_start"], "left")
        .select(
            "product_id",
            "month_start",
            F.col("purchased_units").alias("actual_units"),
            (expected_demand**2).alias("forecast_units"),
        )
        .fillna(0)
    )


def _compute_uplifts(history: DataFrame) -> DataFrame:
    """Compute the shop-wide ``uplift`` for each month offset ``ahead``, based on earlier years.

    The uplift is that month's demand divided by the mean of the twelve months before the same
    year's forecast origin. This single ratio captures both seasonality and growth.
    """
    years_back = floor_div(F.col("age") - 1, 12)
    shop_demand = history.groupBy("age").agg(F.sum("demand").alias("demand"))
    baselines = shop_demand.groupBy((years_back - 1).alias("years_back")).agg(
        F.avg("demand").alias("base")
    )
    return (
        shop_demand.withColumn("years_back", years_back)
        .join(baselines, "years_back")
        .groupBy(F.pmod(-F.col("age"), F.lit(12)).alias("ahead"))
        .agg((F.sum("demand") / F.sum("base")).alias("uplift"))
    )
