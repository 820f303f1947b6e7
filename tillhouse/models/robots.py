"""Unsupervised bot detection based on visitor behaviour.

Nearly all visitors are human, even when bots generate most of the hits. The model therefore weights
visitors equally, uses medians and upper quantiles as baselines, and scores how far each visitor
exceeds them. This also detects slow bots that stay under every rate limit but run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_HOUR, SECONDS_PER_MINUTE, floor_div
from tillhouse.sources.schemas import VISITOR_KEY
from tillhouse.web.hits import HIT_TIME_COLUMN, select_distinct_hits

FEATURES = ("hits_per_minute", "hits_per_hour", "hours_per_day")

_SHOPPING_EVENTS = ("cart_add", "checkout", "purchase")
# Lower bound on the p95-to-median ratio, for features where nearly all visitors have one value.
_MIN_SPREAD = 2.0


def build_visitor_features(clickstream: DataFrame) -> DataFrame:
    """Compute each visitor's activity rates per active minute, hour and day, and shopping share."""
    minute = floor_div(
        F.pmod(HIT_TIME_COLUMN, F.lit(SECONDS_PER_HOUR)), SECONDS_PER_MINUTE
    ).cast("int")
    active_minutes_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), minute)
    )
    hourly_activity = (
        select_distinct_hits(clickstream, VISITOR_KEY, "event_name")
        .groupBy(
            *VISITOR_KEY, floor_div(HIT_TIME_COLUMN, SECONDS_PER_HOUR).alias("hour")
        )
        .agg(
            F.count("*").alias("hits"),
            F.bit_count(active_minutes_mask).alias("minutes"),
            F.count_if(F.col("event_name").isin(*_SHOPPING_EVENTS)).alias("shopping"),
        )
    )
    total_hits = F.sum("hits")
    active_days = F.size(F.collect_set(floor_div("hour", 24)))
    return hourly_activity.groupBy(*VISITOR_KEY).agg(
        total_hits.alias("hits"),
        (total_hits / F.sum("minutes")).alias("hits_per_minute"),
        (total_hits / F.count("*")).alias("hits_per_hour"),
        (F.count("*") / active_days).alias("hours_per_day"),
        (F.sum("shopping") / total_hits).alias("shopping_share"),
    )


def compute_baselines(visitor_features: DataFrame) -> DataFrame:
    """Return one row with the median and 95th percentile of each feature across visitors."""
    return visitor_features.agg(
        *(F.percentile_approx(name, [0.5, 0.95]).alias(name) for name in FEATURES)
    )


def score_visitors(
    visitor_features: DataFrame, baselines: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Add a ``robot_score`` and, from ``limit`` on, ``is_automated``.

    On a log scale, a trait counts 0 up to its median and 1 at its 95th percentile. The score is
    the length of those three, discounted by the share of hits that show real shopping.
    """
    sum_of_squares = F.lit(0.0)
    for name in FEATURES:
        quantiles = baselines.select(name).scalar()
        spread = F.log(F.greatest(quantiles[1] / quantiles[0], F.lit(_MIN_SPREAD)))
        sum_of_squares += (
            F.greatest(F.log(F.col(name) / quantiles[0]) / spread, F.lit(0.0)) ** 2
        )
    return visitor_features.withColumn(
        "robot_score", F.sqrt(sum_of_squares) * (1 - F.col("shopping_share"))
    ).withColumn("is_automated", F.col("robot_score") >= threshold)
