"""Checks for missing dates, volume anomalies and late-arriving rows.

The window functions run over one row per table and day, so the date range bounds their size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_DAY, floor_div
from tillhouse.operators.unions import union_with_label


def count_daily_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per ``table_name`` and stored ``utc_date``."""
    dates = union_with_label(
        "table_name", {name: df.select("utc_date") for name, df in tables.items()}
    )
    return dates.groupBy("table_name", "utc_date").agg(F.count("*").alias("row_count"))


def find_missing_date_ranges(daily_counts: DataFrame) -> DataFrame:
    """Return each contiguous range of missing dates between two stored dates."""
    return (
        daily_counts.select(
            "table_name",
            F.date_add("utc_date", 1).alias("first_day"),
            F.date_sub(F.lead("utc_date").over(_table_date_window()), 1).alias(
                "last_day"
            ),
        )
        .withColumn("missing_days", F.datediff("last_day", "first_day") + 1)
        .filter(F.col("missing_days") > 0)
    )


def detect_volume_anomalies(
    daily_counts: DataFrame, lookback_days: int = 28, factor: float = 2
) -> DataFrame:
    """Compare each day's row count, including empty days, with the trailing median."""
    utc_date = F.col("utc_date")
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead(utc_date).over(_table_date_window()), 1), utc_date
    )
    exploded_dates = F.posexplode(F.sequence(utc_date, "until")).alias(
        "gap", "utc_date"
    )
    gap_filled_counts = (
        daily_counts.withColumn("until", gap_end_date)
        .select("table_name", row_count, exploded_dates)
        .select(
            "table_name",
            utc_date,
            F.when(F.col("gap") == 0, row_count).otherwise(0).alias("row_count"),
        )
    )
    rolling_median = F.percentile(row_count, 0.5).over(
        _table_date_window().rowsBetween(-lookback_days, -1)
    )
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count > baseline * factor, "high")
        .when(row_count < baseline / factor, "low")
        .otherwise("normal")
    )
    return gap_filled_counts.withColumn(
        "baseline",
        F.when(
            F.row_number().over(_table_date_window()) > lookback_days, rolling_median
        ),
    ).withColumn("status", status)


def compute_arrival_delays(df: DataFrame, epoch_seconds: Column) -> DataFrame:
    """Count rows by days between event time and partition date, with the cumulative share.

    This shows how long late-arriving data keeps changing a day's metrics. ``days_late`` is negative
    when the partition date precedes the event date, and null when the event time is unknown.
    """
    delay = F.unix_date("utc_date") - floor_div("happened", SECONDS_PER_DAY)
    days_late = F.col("days_late")
    known_delay_count = F.when(days_late.isNotNull(), F.col("row_count"))
    window = Window.partitionBy(days_late.isNull())
    cumulative_share = F.sum(known_delay_count).over(window.orderBy(days_late)) / F.sum(
        known_delay_count
    ).over(window)
    return (
        df.withColumn("happened", epoch_seconds)
        .groupBy(delay.alias("days_late"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("share_filed", cumulative_share)
    )


def _table_date_window() -> WindowSpec:
    return Window.partitionBy("table_name").orderBy("utc_date")
