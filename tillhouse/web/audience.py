"""Distinct visitor counts and identity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.keys import complete, composite_key
from tillhouse.functions.numbers import total
from tillhouse.functions.sketches import distinct_sketch, merged_estimate, sketch_key
from tillhouse.operators.cube import distinct_cube
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.schemas import HIT_KEY, VISITOR_KEY
from tillhouse.sources.scratch import materialize
from tillhouse.web.hits import filled


def build_traffic_cube(clickstream: DataFrame) -> DataFrame:
    """Build a cube of exact distinct hits and visitors by month, campaign, OS and currency."""
    return distinct_cube(
        clickstream.withColumn("month_start", month_start()),
        ["month_start", "campaign", "os", "currency"],
        {
            "unique_hits": composite_key(*HIT_KEY),
            "unique_visitors": composite_key(*VISITOR_KEY),
        },
    )


def count_active_visitors(
    clickstream: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new visitors and exact distinct visitors per rolling window for each calendar day.

    On any date, a visitor is counted through their most recent active day. Each active day
    therefore only needs the gap to the visitor's next one, and rows with the same date and gap are
    pre-aggregated before being exploded over the following dates.
    """
    date_col = F.col("utc_date")
    max_window_days = max(windows)
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy(date_col)
    activity_df = (
        clickstream.filter(complete(*VISITOR_KEY))
        .select(*VISITOR_KEY, date_col)
        .distinct()
        .select(
            date_col,
            F.least(
                F.datediff(F.lead(date_col).over(visitor_window), date_col),
                F.lit(max_window_days),
            ).alias("lasts"),
            F.lag(date_col).over(visitor_window).isNull().alias("is_first"),
        )
        .groupBy(date_col, "lasts")
        .agg(F.count("*").alias("visitors"), F.count_if("is_first").alias("newcomers"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .withColumn("utc_date", F.date_add(date_col, "age"))
    )
    calendar_df = clickstream.agg(
        F.sequence(F.min(date_col), F.max(date_col)).alias("days")
    ).select(F.explode("days").alias("utc_date"))
    return (
        calendar_df.join(activity_df, "utc_date", "left")
        .groupBy(date_col)
        .agg(
            *(
                total("visitors", F.col("age") < n).alias(f"visitors_{n}d")
                for n in windows
            ),
            total("newcomers", F.col("age") == 0).alias("new_visitors"),
        )
    )


def build_daily_visitor_sketches(clickstream: DataFrame) -> DataFrame:
    """Build one mergeable sketch (a few KB) per day to estimate distinct visitors in any period."""
    return (
        clickstream.filter(complete(*VISITOR_KEY))
        .select("utc_date", sketch_key(composite_key(*VISITOR_KEY)).alias("visitor"))
        .groupBy("utc_date")
        .agg(distinct_sketch("visitor").alias("sketch"))
    )


def estimate_visitors_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct visitors per day, week, month and overall by merging daily sketches."""
    date_col = F.col("utc_date")
    period_starts = F.create_map(
        *(F.lit("day"), date_col),
        *(F.lit("week"), F.trunc(date_col, "week")),
        *(F.lit("month"), F.trunc(date_col, "month")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches_df.select(
            "sketch", F.explode(period_starts).alias("period_type", "period_start")
        )
        .groupBy("period_type", "period_start")
        .agg(merged_estimate("sketch").alias("visitors"))
    )


def resolve_households(clickstream: DataFrame) -> DataFrame:
    """Assign each email to a household: a connected component of emails linked by shared browsers.

    Each browser links its emails only to its lexicographically smallest one. Single-email
    browsers, the vast majority, therefore drop out before the iterative step.
    """
    sign_ins_df = clickstream.select(
        *VISITOR_KEY, filled("email").alias("email")
    ).dropna()
    visitor_emails_df = materialize(sign_ins_df.distinct())
    min_email_df = visitor_emails_df.groupBy(*VISITOR_KEY).agg(
        F.min("email").alias("least")
    )
    edges_df = materialize(
        lookup(visitor_emails_df, min_email_df, list(VISITOR_KEY))
        .groupBy("email", "least")
        .count()
    )

    components_df = connected_components(edges_df.select("email", "least")).toDF(
        "email", "root"
    )
    members_df = (
        edges_df.groupBy("email")
        .agg(total("count", F.col("email") == F.col("least")).alias("visitors"))
        .join(components_df, "email", "left")
        .select("email", F.coalesce("root", "email").alias("group_email"), "visitors")
    )
    group_sizes_df = members_df.groupBy("group_email").agg(
        F.count("*").alias("group_emails"), F.sum("visitors").alias("group_visitors")
    )
    return lookup(members_df, group_sizes_df, "group_email").select(
        "email", "group_email", "group_emails", "group_visitors"
    )
