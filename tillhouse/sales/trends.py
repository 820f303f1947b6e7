"""Product sales over time and by category. Exact duplicate orders are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import DateRange, month_start
from tillhouse.functions.numbers import total, valid_amount_or_null
from tillhouse.operators.dedupe import distinct_rows
from tillhouse.operators.joins import lookup
from tillhouse.sales.catalogue import current_products, with_effective_price
from tillhouse.sales.units import (
    is_purchase,
    is_return,
    count_monthly_purchases,
    count_units,
    deduplicate_transactions,
)


def compute_sales_at_historic_prices(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return monthly units per product, valued at the price effective on each transaction date."""
    purchased = F.col("purchased_units")
    returned = F.col("returned_units")
    price = F.col("price")
    daily_units = count_units(deduplicate_transactions(transactions), "utc_date")
    return (
        with_effective_price(daily_units, products)
        .groupBy("product_id", month_start())
        .agg(
            F.sum(purchased).alias("purchased_units"),
            F.sum(returned).alias("returned_units"),
            total(purchased + returned, price.isNull()).alias("unpriced_units"),
            total(purchased * price).alias("purchased_usd"),
            total(returned * price).alias("returned_usd"),
        )
    )


def compute_calendar_trends(
    transactions: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return net units per product for every month in range, with lagged and rolling metrics."""
    monthly_units = count_units(
        deduplicate_transactions(transactions.filter(date_range.holds())), month_start()
    )
    map_entry = F.struct(
        "month_start", F.col("purchased_units") - F.col("returned_units")
    )
    gap_filled = (
        monthly_units.groupBy("product_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_month"))
        .withColumn("month_start", F.explode(date_range.months()))
        .withColumn(
            "net_units",
            F.coalesce(F.try_element_at("by_month", "month_start"), F.lit(0)),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("month_start")
    ytd_window = Window.partitionBy("product_id", F.year("month_start")).orderBy(
        "month_start"
    )
    net_units = F.col("net_units")
    lag_1, lag_2, lag_12 = (
        F.lag(net_units, offset).over(product_window) for offset in (1, 2, 12)
    )
    return gap_filled.select(
        "product_id",
        "month_start",
        net_units,
        lag_1.alias("previous_month_units"),
        lag_12.alias("previous_year_units"),
        F.sum(net_units).over(ytd_window).alias("year_to_date_units"),
        ((net_units + lag_1 + lag_2) / 3).alias("three_month_mean"),
    )


def compute_category_rollup(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up units and distinct buyers by year, current category and product, with subtotals."""
    year = F.year("utc_date").alias("transaction_year")
    customer_units = count_units(
        deduplicate_transactions(transactions, "email"), year, "email"
    )
    categories = current_products(products).select("product_id", "category")
    level_names = F.lit(["product", "category", "year", "total"])
    buyer_email = F.when(F.col("purchased_units") > 0, F.col("email"))
    group_cols = ("transaction_year", "category", "product_id")
    return (
        lookup(customer_units, categories, "product_id")
        .rollup(*group_cols)
        .agg(
            level_names[F.bit_count(F.grouping_id())].alias("rollup_level"),
            F.sum("purchased_units").alias("purchased_units"),
            F.sum("returned_units").alias("returned_units"),
            F.count_distinct(buyer_email).alias("buyers"),
        )
        .select(
            "rollup_level", *group_cols, "purchased_units", "returned_units", "buyers"
        )
    )


def rank_top_products(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's best-selling products with their unit share and previous month's rank.

    Each month's window partition has one row per product, so it scales with catalogue size
    rather than order volume.
    """
    month_window = Window.partitionBy("month_start")
    product_window = Window.partitionBy("product_id").orderBy("month_start")
    units = F.col("purchased_units")
    sold_last_month = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    return (
        count_monthly_purchases(transactions)
        .select(
            "month_start",
            F.row_number()
            .over(month_window.orderBy(units.desc(), "product_id"))
            .alias("sales_rank"),
            "product_id",
            units.alias("units"),
            (units / F.sum(units).over(month_window)).alias("unit_share"),
        )
        .withColumn(
            "previous_rank",
            F.when(sold_last_month, F.lag("sales_rank").over(product_window)),
        )
        .filter(F.col("sales_rank") <= top_n)
    )


def compute_amount_quantiles(
    transactions: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Return the approximate p50, p90 and p99 amounts of each month's purchases and returns.

    Each quantile is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    amount_col = "total_purchase_usd"
    valid_df = transactions.filter(
        (is_purchase() | is_return()) & valid_amount_or_null(amount_col).isNotNull()
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(amount_col, list(probabilities.values()), accuracy)
    return (
        distinct_rows(valid_df, "utc_date", "transaction_type", amount_col)
        .groupBy(month_start(), "transaction_type")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def compute_price_elasticities(
    transactions: DataFrame,
    products: DataFrame,
    min_months: int = 6,
    min_spread: float = 0.01,
) -> DataFrame:
    """Fit a least-squares regression of log monthly unit share on log mean price per product.

    Using the share controls for store-wide seasonality and growth. Products with too few months,
    or whose log price range is at most ``min_spread``, have no meaningful slope and are excluded.
    """
    units = F.col("purchased_units")
    daily_units = count_units(
        deduplicate_transactions(transactions.filter(is_purchase())), "utc_date"
    )
    observations = (
        with_effective_price(daily_units, products)
        .filter(F.col("price") > 0)
        .groupBy("product_id", month_start())
        .agg(
            F.sum(units).alias("purchased_units"),
            F.log(F.sum(units * F.col("price")) / F.sum(units)).alias("x"),
        )
        .withColumn(
            "y", F.log(units / F.sum(units).over(Window.partitionBy("month_start")))
        )
    )
    return (
        observations.groupBy("product_id")
        .agg(
            F.count("*").alias("month_count"),
            F.regr_slope("y", "x").alias("elasticity"),
            F.regr_intercept("y", "x").alias("intercept"),
            (F.max("x") - F.min("x")).alias("spread"),
        )
        .filter((F.col("month_count") >= min_months) & (F.col("spread") > min_spread))
        .drop("spread")
    )
