"""Product names and prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import valid_amount_or_null
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.dedupe import latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.neighbours import build_scd2_periods
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import STRING, schema

# Maps the shop's product names to IDs. Hardcoded because no source feed includes the names.
PRODUCT_IDS = {
    "tumbler": "product0",
    "Sweater": "product1",
    "Beanie": "product2",
    "Mug": "product3",
    "Quarter-zip": "product4",
    "Power-bank": "product5",
    "Pen": "product6",
    "Sticker": "product7",
    "Keychain": "product8",
    "Coaster": "product9",
}


class UnknownProductError(ValueError):
    """Raised when no product has the given name."""


def get_product_id(name: str) -> str:
    if name not in PRODUCT_IDS:
        raise UnknownProductError(
            f"Unknown product {name!r}; choose from {', '.join(PRODUCT_IDS)}"
        )
    return PRODUCT_IDS[name]


def current_products(products: DataFrame) -> DataFrame:
    """Return the latest record for each product, even if its price is invalid."""
    return latest_per_key(products, ["product_id"], "utc_date")


def get_current_prices_by_name(products: DataFrame) -> DataFrame:
    """Return every product name with its ID and current price, if any."""
    names = create_literal_df(
        products.sparkSession,
        PRODUCT_IDS.items(),
        schema(product_name=STRING, product_id=STRING),
    )
    prices = current_products(
        products.filter(F.col("product_id").isin(*PRODUCT_IDS.values()))
    )
    return names.join(prices, "product_id", "left").select(
        "product_name", "product_id", "price", F.col("utc_date").alias("price_date")
    )


def build_price_periods(products: DataFrame) -> DataFrame:
    """Build SCD Type 2 price periods per product; category changes do not start a new period."""
    prices = products.select("product_id", "utc_date", "price").distinct()
    return build_scd2_periods(prices, "product_id", "utc_date", ["price"])


def with_effective_price(product_days: DataFrame, products: DataFrame) -> DataFrame:
    """Add the effective ``price`` to each product-day row, or null if it is missing or invalid."""
    prices = products.select(
        "product_id", "utc_date", valid_amount_or_null("price").alias("price")
    )
    return as_of_join(product_days, prices.distinct(), ["product_id"], "utc_date")


def with_unit_prices(
    units: DataFrame, products: DataFrame, end_date: date | None
) -> DataFrame:
    """Like ``with_effective_price``, for any number of rows per product-day up to ``end_date``.

    Uses a range join binned by month: each price period is exploded into the months it overlaps.
    This is far smaller than a daily price table, and each unit is still compared only with the
    periods in its own month.
    """
    day = F.col("utc_date")
    start = F.col("valid_from")
    end = F.col("valid_through")
    months = F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH"))
    periods = (
        build_price_periods(products)
        .withColumn(
            "valid_through", F.least(F.date_sub("valid_to", 1), F.lit(end_date))
        )
        .filter((start <= end) & valid_amount_or_null("price").isNotNull())
        .withColumn("month", F.explode(months))
        .select(F.col("product_id").alias("priced_id"), "month", start, end, "price")
    )
    join_condition = (
        (F.col("product_id") == F.col("priced_id"))
        & (F.trunc(day, "month") == F.col("month"))
        & day.between(start, end)
    )
    return lookup(units, periods, join_condition).select(*units.columns, "price")
