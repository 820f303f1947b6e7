"""Sessionization: group events into sessions using an inactivity timeout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import floor_div, abs_diff_exceeds


def session_time_bucket(time_col: str, timeout: int) -> Column:
    """Return a time bucket narrow enough that all of a key's events in it share one session.

    Events can therefore be pre-aggregated to one interval per bucket before sorting. A 30-minute
    timeout leaves 48 intervals per day, even for a hot key.
    """
    return floor_div(time_col, timeout + 1).alias("slot")


def assign_session_numbers(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    timeout: int,
) -> DataFrame:
    """Add a ``session_number`` that starts at 1 for each key.

    Intervals may overlap, as happens when existing and new ones are combined.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (F.col(start_col) > F.col("_reached")) & abs_diff_exceeds(
        F.col(start_col), F.col("_reached"), timeout
    )
    return (
        intervals_df.withColumn("_reached", max_previous_end)
        .withColumn("session_number", 1 + F.count_if(is_new_session).over(key_window))
        .drop("_reached")
    )
