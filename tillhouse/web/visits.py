"""Analysis of source-reported visits and of sessions derived from hit timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_MINUTE
from tillhouse.functions.keys import nulls_last_sort_key
from tillhouse.operators.sequences import compute_peak_rate, steps_reached
from tillhouse.operators.sessions import assign_session_numbers, session_time_bucket
from tillhouse.sources.schemas import VISIT_KEY, VISITOR_KEY
from tillhouse.sources.scratch import materialize
from tillhouse.web.hits import (
    HIT_TIME_COLUMN,
    select_distinct_hits,
    is_confirmation,
    filter_valid_hits,
)

SESSION_TIMEOUT = 30 * SECONDS_PER_MINUTE

# Funnel events in order, mapped to the output column that counts the visits reaching each step.
FUNNEL_STEPS = {
    "product_view": "viewed",
    "cart_add": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}


def summarize_visits(clickstream: DataFrame) -> DataFrame:
    """Summarize each visit: hit count, duration, entry and exit pages, first campaign and orders.

    First and last hits come from min/max aggregations, which avoids sorting or collecting a
    visit's hits.
    """
    detail_columns = ("pagename", "campaign", "event_name", "order_id", "utc_date")
    sort_key = nulls_last_sort_key(HIT_TIME_COLUMN, "pagename", "campaign")
    per_order_df = (
        select_distinct_hits(clickstream, VISIT_KEY, *detail_columns)
        .groupBy(
            *VISIT_KEY, F.when(is_confirmation(), F.col("order_id")).alias("order")
        )
        .agg(
            F.count("*").alias("hits"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.min(F.when(F.col("campaign").isNotNull(), sort_key)).alias("first_touch"),
            F.min("utc_date").alias("utc_date"),
        )
    )
    first_hit = F.min("first")
    last_hit = F.max("last")
    return per_order_df.groupBy(*VISIT_KEY).agg(
        F.sum("hits").alias("hits"),
        F.try_subtract(last_hit[HIT_TIME_COLUMN], first_hit[HIT_TIME_COLUMN]).alias(
            "duration_seconds"
        ),
        first_hit["pagename"].alias("entry_page"),
        last_hit["pagename"].alias("exit_page"),
        F.min("first_touch")["campaign"].alias("campaign"),
        F.count("order").alias("order_count"),
        F.min("utc_date").alias("utc_date"),
    )


def rebuild_sessions(
    clickstream: DataFrame, timeout: int = SESSION_TIMEOUT
) -> DataFrame:
    """Sessionize each visitor's hits by inactivity gap, counting source visits per session."""
    start_col = "start_time_gmt"
    end_col = "end_time_gmt"
    span_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum("hits").alias("hits"),
    ]
    visit_buckets_df = materialize(
        select_distinct_hits(clickstream, VISITOR_KEY, "visit_start_time_gmt")
        .groupBy(*VISIT_KEY, session_time_bucket(HIT_TIME_COLUMN, timeout))
        .agg(
            F.min(HIT_TIME_COLUMN).alias(start_col),
            F.max(HIT_TIME_COLUMN).alias(end_col),
            F.count("*").alias("hits"),
        )
    )
    visitor_buckets_df = visit_buckets_df.groupBy(*VISITOR_KEY, "slot").agg(*span_aggs)
    sessionized_df = assign_session_numbers(
        visitor_buckets_df, VISITOR_KEY, start_col, end_col, timeout
    )
    return (
        visit_buckets_df.join(
            sessionized_df.select(*VISITOR_KEY, "slot", "session_number"),
            [*VISITOR_KEY, "slot"],
        )
        .groupBy(*VISIT_KEY, "session_number")
        .agg(*span_aggs)
        .groupBy(*VISITOR_KEY, "session_number")
        .agg(*span_aggs, F.count("visit_start_time_gmt").alias("source_visits"))
    )


def compute_daily_funnel(clickstream: DataFrame) -> DataFrame:
    """Count visits per day and how many of them reached each purchase funnel step in order."""
    visits_df = steps_reached(
        filter_valid_hits(clickstream, VISIT_KEY),
        VISIT_KEY,
        HIT_TIME_COLUMN,
        "event_name",
        list(FUNNEL_STEPS),
        ["utc_date"],
    )
    step_counts = (
        F.count_if(F.col("steps_reached") > step_index).alias(name)
        for step_index, name in enumerate(FUNNEL_STEPS.values())
    )
    return visits_df.groupBy("utc_date").agg(F.count("*").alias("visits"), *step_counts)


def detect_bot_days(
    clickstream: DataFrame, daily_threshold: int = 200, minute_threshold: int = 12
) -> DataFrame:
    """Return visitor-days that reach the hit threshold for the day or for any 60-second window."""
    visitor_day_key = [*VISITOR_KEY, "utc_date"]
    bot_days_df = (
        compute_peak_rate(
            select_distinct_hits(clickstream, VISITOR_KEY, "utc_date"),
            visitor_day_key,
            HIT_TIME_COLUMN,
            SECONDS_PER_MINUTE,
        )
        .filter(
            (F.col("events") >= daily_threshold) | (F.col("peak") >= minute_threshold)
        )
        .toDF(*visitor_day_key, "hits", "peak_minute_hits")
    )
    page_counts_df = (
        filter_valid_hits(clickstream, VISITOR_KEY)
        .groupBy(*visitor_day_key)
        .agg(F.count_distinct("pagename").alias("distinct_pages"))
    )
    return bot_days_df.join(page_counts_df, visitor_day_key)
