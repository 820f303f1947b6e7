"""Predict which purchases will be returned within the return period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.classifier import train_classifier
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.joins import lookup
from tillhouse.sales.units import count_daily_customer_units
from tillhouse.sources.scratch import materialize

RETURN_DAYS = 30
FEATURES = ("customer_habit", "product_habit", "category", "several_units")

# Return rates are smoothed towards a 10% prior, weighted as this many purchases for each key.
_PRIOR_RATE = 0.1
_PRIOR_PURCHASES = {"email": 10, "product_id": 50}


def build_purchase_examples(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Build one example per customer, product and ``purchase_date``, labelled with ``returned``.

    Features use only the purchase itself, earlier days, and the catalogue as of the purchase date.
    """
    daily_units = materialize(
        count_daily_customer_units(transactions.filter(F.col("email").isNotNull()))
    )
    lookahead_window = Window.partitionBy("email", "product_id").orderBy(
        F.desc("utc_date")
    )
    return_date = F.when(F.col("returned_units") > 0, F.col("utc_date"))
    next_return_date = F.min(return_date).over(lookahead_window)
    is_returned = F.coalesce(
        F.datediff(next_return_date, "utc_date") <= RETURN_DAYS, F.lit(False)
    )
    examples = daily_units.withColumn("returned", is_returned).filter(
        F.col("purchased_units") > 0
    )

    categories = products.select("product_id", "utc_date", "category").distinct()
    product_features = as_of_join(
        _smoothed_return_rate(daily_units, "product_id", "product_habit"),
        categories,
        ["product_id"],
        "utc_date",
    )
    return (
        lookup(examples, product_features, ["product_id", "utc_date"])
        .join(
            _smoothed_return_rate(daily_units, "email", "customer_habit"),
            ["email", "utc_date"],
        )
        .withColumn("several_units", F.col("purchased_units") > 1)
        .withColumnRenamed("utc_date", "purchase_date")
        .select("email", "product_id", "purchase_date", "returned", *FEATURES)
    )


def train_return_model(examples: DataFrame, cutoff: date) -> PipelineModel:
    """Train on examples whose return period ended before the cutoff."""
    is_label_final = F.col("purchase_date") < cutoff - timedelta(days=RETURN_DAYS)
    return train_classifier(examples.filter(is_label_final), "returned", FEATURES)


def _smoothed_return_rate(
    daily_units: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Compute the log of the smoothed return rate per key and day, using only earlier days."""
    history_window = (
        Window.partitionBy(key_col)
        .orderBy("utc_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    returns, purchases = (
        F.coalesce(F.sum(count_col).over(history_window), F.lit(0))
        for count_col in ("returns", "purchases")
    )
    prior_weight = _PRIOR_PURCHASES[key_col]
    return (
        daily_units.groupBy(key_col, "utc_date")
        .agg(
            F.count_if(F.col("returned_units") > 0).alias("returns"),
            F.count_if(F.col("purchased_units") > 0).alias("purchases"),
        )
        .withColumn(
            output_col,
            F.log((returns + prior_weight * _PRIOR_RATE) / (purchases + prior_weight)),
        )
        .select(key_col, "utc_date", output_col)
    )
