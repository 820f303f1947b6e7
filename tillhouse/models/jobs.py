"""Jobs that train the models and save them, or their results, to the lake's gold layer.

Load a saved classifier with ``PipelineModel.load(lake.model_path(name))``.
"""

from __future__ import annotations

from calendar import timegm
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DateRange
from tillhouse.models import conversion, repeat_purchase, return_risk, robots
from tillhouse.models.classifier import predict_probability
from tillhouse.models.forecast import forecast_units
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import train_segments
from tillhouse.sales.customers import summarize_customer_purchases
from tillhouse.sources.lake import Lake, publish
from tillhouse.sources.schemas import VISIT_KEY
from tillhouse.sources.scratch import materialize


def publish_forecast(
    lake: Lake, transactions: DataFrame, first_month: date
) -> DataFrame:
    """Publish a three-month forecast for every product and return the published table."""
    forecast = forecast_units(transactions, first_month)
    return publish(lake.gold("sales_forecast", forecast.schema), forecast)


def publish_recommendations(
    lake: Lake, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Publish five recommendations per customer, based on purchases before the cutoff."""
    recommendations = recommend(transactions.filter(F.col("utc_date") < cutoff))
    return publish(
        lake.gold("recommendations", recommendations.schema), recommendations
    )


def predict_returns(
    lake: Lake,
    transactions: DataFrame,
    products: DataFrame,
    cutoff: date,
    until: date = date.max,
) -> DataFrame:
    """Train ``return_risk`` before the cutoff, and score purchases from the cutoff to ``until``."""
    scoring_range = DateRange(cutoff, until)
    examples = materialize(return_risk.build_purchase_examples(transactions, products))
    model = _stored(
        lake, "return_risk", return_risk.train_return_model(examples, cutoff)
    )
    output_cols = ("email", "product_id", "purchase_date", "returned")
    return predict_probability(
        model, examples.filter(scoring_range.holds("purchase_date")), *output_cols
    )


def predict_conversions(lake: Lake, clickstream: DataFrame, cutoff: date) -> DataFrame:
    """Train ``conversion`` on visits before the cutoff, and score visits on or after it."""
    cutoff_epoch = timegm(cutoff.timetuple())
    model = _stored(
        lake, "conversion", conversion.train_conversion_model(clickstream, cutoff_epoch)
    )
    scoring_examples = conversion.build_visit_examples(clickstream).filter(
        F.col("visit_start_time_gmt") >= cutoff_epoch
    )
    return predict_probability(model, scoring_examples, *VISIT_KEY, "converted")


def predict_repeat_purchases(
    lake: Lake,
    transactions: DataFrame,
    cutoff: date,
    num_quarters: int = repeat_purchase.TRAINING_QUARTERS,
) -> DataFrame:
    """Train ``repeat_purchase`` on the prior ``num_quarters`` and score customers at the cutoff."""
    trained_model = repeat_purchase.train_repeat_model(
        transactions, cutoff, num_quarters
    )
    model = _stored(lake, "repeat_purchase", trained_model)
    examples = repeat_purchase.build_customer_examples(transactions, cutoff)
    return predict_probability(model, examples, "email", "bought_again")


def segment_customers(lake: Lake, transactions: DataFrame) -> DataFrame:
    """Train ``segments`` on all customers and assign each customer to a segment."""
    summaries = materialize(summarize_customer_purchases(transactions))
    if summaries.isEmpty():
        return summaries.withColumn("segment", F.lit(0))
    model = _stored(lake, "segments", train_segments(summaries))
    return model.transform(summaries).select(*summaries.columns, "segment")


def detect_robots(lake: Lake, clickstream: DataFrame) -> DataFrame:
    """Compute and publish visitor behaviour baselines, then score every visitor against them."""
    visitor_features = materialize(robots.build_visitor_features(clickstream))
    baselines = robots.compute_baselines(visitor_features)
    return robots.score_visitors(
        visitor_features,
        publish(lake.gold("visitor_norms", baselines.schema), baselines),
    )


def _stored(lake: Lake, name: str, model: PipelineModel) -> PipelineModel:
    model.write().overwrite().save(lake.model_path(name))
    return model
