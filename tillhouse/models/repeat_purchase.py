"""Predict which customers will buy again soon and which are likely to churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.classifier import train_classifier
from tillhouse.sales.customers import filter_customer_purchases

HORIZON_DAYS = 90
FEATURES = ("recency", "tenure", "purchase_days", "days_last_quarter", "days_last_year")

# Use snapshots from four consecutive quarters so that no single season biases the base rate.
TRAINING_QUARTERS = 4


def build_customer_examples(
    transactions: DataFrame, *snapshot_dates: date
) -> DataFrame:
    """Build one example per snapshot date and existing customer, labelled with ``bought_again``.

    Features use only purchases before the snapshot date. The label covers the prediction horizon
    starting on that date.
    """
    days_ago = F.datediff("snapshot", "utc_date")
    days_since_purchase = F.when(days_ago > 0, days_ago)
    features = {
        "recency": F.min(days_since_purchase),
        "tenure": F.max(days_since_purchase),
        "purchase_days": F.count(days_since_purchase),
        "days_last_quarter": F.count_if(days_since_purchase <= 90),
        "days_last_year": F.count_if(days_since_purchase <= 365),
    }
    return (
        filter_customer_purchases(transactions)
        .select("email", "utc_date")
        .distinct()
        .withColumn("snapshot", F.explode(F.lit(list(snapshot_dates))))
        .groupBy("email", "snapshot")
        .agg(
            F.some(days_ago.between(1 - HORIZON_DAYS, 0)).alias("bought_again"),
            *(F.log1p(value).alias(name) for name, value in features.items()),
        )
        .filter(F.col("recency").isNotNull())
    )


def train_repeat_model(
    transactions: DataFrame, cutoff: date, num_quarters: int = TRAINING_QUARTERS
) -> PipelineModel:
    """Train on one snapshot from each of the last ``num_quarters`` quarters before the cutoff.

    Every label window ends before the cutoff. The training set has at most ``num_quarters``
    examples per customer, but their features always use the full prior history.
    """
    if num_quarters < 1:
        raise ValueError("Training needs at least one quarter")
    snapshot_dates = (
        cutoff - timedelta(days=HORIZON_DAYS * (i + 1)) for i in range(num_quarters)
    )
    history = transactions.filter(F.col("utc_date") < cutoff)
    return train_classifier(
        build_customer_examples(history, *snapshot_dates), "bought_again", FEATURES
    )
