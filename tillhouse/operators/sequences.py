"""Funnel progress and peak event rates per group, computed in time buckets to limit skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_HOUR, floor_div


def steps_reached(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_col: str,
    steps: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the funnel ``steps`` each group completed in order, with the minima of ``min_cols``.

    Steps may occur in the same second. Each hour of a group is first reduced to a transition table
    that maps the steps completed before it to the steps completed after it, and the tables are
    then applied in order. An aggregation buffer thus holds at most one entry per second and step
    of an hour, or one table per hour.
    """
    num_steps = len(steps)
    step_index = (
        F.nullif(F.array_position(F.lit(list(steps)), F.col(event_col)), F.lit(0)) - 1
    )
    encoded_event = (
        F.pmod(time_col, F.lit(SECONDS_PER_HOUR)) * num_steps + step_index
    ).cast("int")
    min_exprs = [F.min(name).alias(name) for name in min_cols]

    def advance_funnel(completed: Column, next_event: Column) -> Column:
        return completed + (next_event % num_steps == completed).cast("int")

    hourly_df = events_df.groupBy(
        *keys, floor_div(time_col, SECONDS_PER_HOUR).alias("hour")
    ).agg(F.sort_array(F.collect_set(encoded_event)).alias("marks"), *min_exprs)
    transition_table = F.transform(
        F.sequence(F.lit(0), F.lit(num_steps)),
        lambda completed: F.aggregate("marks", completed, advance_funnel),
    )
    hourly_tables = F.sort_array(F.collect_list(F.struct("hour", "done_after")))
    completed_steps = F.aggregate(
        hourly_tables, F.lit(0), lambda acc, table: table["done_after"][acc]
    )
    return (
        hourly_df.withColumn("done_after", transition_table)
        .groupBy(*keys)
        .agg(completed_steps.alias("steps_reached"), *min_exprs)
    )


def compute_peak_rate(
    events_df: DataFrame, keys: Sequence[str], time_col: str, window_seconds: int
) -> DataFrame:
    """Return each group's total ``events`` and its ``peak`` count in any ``window_seconds``.

    Events are counted per second, and the sliding window runs within buckets of at least an hour.
    The first seconds of each bucket are also copied to the previous one, so that windows spanning
    a bucket boundary are counted in full.
    """
    bucket_width = max(SECONDS_PER_HOUR, window_seconds)
    bucket = floor_div(time_col, bucket_width)
    offset = F.pmod(time_col, F.lit(bucket_width))
    bucketed_df = (
        events_df.groupBy(*keys, time_col)
        .count()
        .withColumn(
            "lent",
            F.explode(F.sequence(F.lit(0), (offset < window_seconds - 1).cast("int"))),
        )
        .select(
            *keys,
            "count",
            "lent",
            (bucket - F.col("lent")).alias("block"),
            (offset + F.col("lent") * bucket_width).alias("offset"),
        )
    )
    sliding_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("offset")
        .rangeBetween(0, window_seconds - 1)
    )
    return (
        bucketed_df.withColumn("in_run", F.sum("count").over(sliding_window))
        .filter(F.col("lent") == 0)
        .groupBy(*keys)
        .agg(F.sum("count").alias("events"), F.max("in_run").alias("peak"))
    )
