"""Exact quantile scores without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_LOG_UNIT = 256


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a quantile score column for each measure. Measures must be non-null.

    The score is ``1 + floor(num_quantiles * rows strictly below / total rows)``. ``df`` is read
    twice: once to compute the lower bound of each score, and once to assign the scores.
    """
    scores = {name: F.lit(1) for name in measures}
    for name, score, lower_bound in sorted(
        _compute_quantile_boundaries(df, measures, num_quantiles).collect()
    ):
        scores[name] = F.when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def _compute_quantile_boundaries(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Return the lower bound of each score, in at most ``num_quantiles`` rows per measure.

    Uses a cumulative count over each measure's distinct values, computed within narrow log-scale
    buckets and then offset by the totals of the preceding buckets.
    """
    value = F.col("value")
    bucket = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    histogram_df = (
        df.select(
            *(measure.cast("double").alias(name) for name, measure in measures.items())
        )
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
        .withColumn("band", bucket)
    )

    measure_window = Window.partitionBy("measure")
    bucket_offsets_df = (
        histogram_df.groupBy("measure", "band")
        .agg(F.sum("count").alias("in_band"))
        .select(
            "measure",
            "band",
            (
                F.sum("in_band").over(measure_window.orderBy("band")) - F.col("in_band")
            ).alias("offset"),
            F.sum("in_band").over(measure_window).alias("all_rows"),
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("measure", "band").orderBy("value")
    )
    count_below = F.col("offset") + cumulative_count - F.col("count")
    return (
        histogram_df.join(bucket_offsets_df, ["measure", "band"])
        .withColumn(
            "score",
            1 + F.call_function("div", count_below * num_quantiles, F.col("all_rows")),
        )
        .groupBy("measure", "score")
        .agg(F.min("value"))
    )
