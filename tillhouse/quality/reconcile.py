"""Reconcile daily clickstream hit and visitor counts against the source's control totals."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import composite_key
from tillhouse.sources.schemas import HIT_KEY, VISITOR_KEY

METRIC_ID_COLUMNS = {"hits": HIT_KEY, "visitors": VISITOR_KEY}
METRICS = tuple(METRIC_ID_COLUMNS)


def unpivot_metric_ids(
    hits: DataFrame, *group_columns: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return a ``(metric, id)`` row per hit and metric. The id is null if either key part is."""
    ids = (
        F.struct(
            F.lit(metric).alias("metric"),
            composite_key(*METRIC_ID_COLUMNS[metric]).alias("id"),
        )
        for metric in metrics
    )
    return hits.select(*group_columns, F.inline(F.array(*ids)))


def with_expected_totals(counts: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Add the ``expected`` total per day and metric, or null if there is no control total."""
    return counts.join(control_totals, ["utc_date", "metric"], "left")


def with_difference(counts: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Add the ``expected`` totals and their ``difference`` from the ``observed`` daily counts."""
    return with_expected_totals(counts, control_totals).withColumn(
        "difference", F.col("expected") - F.col("observed")
    )


def reconcile_daily_counts(
    hits: DataFrame, control_totals: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compare distinct counts with control totals per clickstream day and metric, in one scan."""
    ids = unpivot_metric_ids(hits, "utc_date", metrics=metrics).distinct()
    counts = ids.groupBy("utc_date", "metric").agg(F.count("id").alias("observed"))
    return with_difference(counts, control_totals)


def check_daily_completeness(
    hits: DataFrame, control_totals: DataFrame, allowed_shortfall: float
) -> DataFrame:
    """Mark each day as passed, held (too many missing hits) or unchecked (no control total)."""
    if not 0 <= allowed_shortfall <= 1:
        raise ValueError("The allowed shortfall must be a share from 0 to 1")
    # Use integer arithmetic so floating-point error can't fail a day exactly at the threshold.
    min_ratio = 1 - Fraction(allowed_shortfall).limit_denominator(10**9)
    observed, expected = (
        F.col(name).cast("decimal(20, 0)") for name in ("observed", "expected")
    )
    verdict = (
        F.when(expected.isNull(), "unchecked")
        .when(observed * min_ratio.denominator < expected * min_ratio.numerator, "held")
        .otherwise("passed")
    )
    return reconcile_daily_counts(hits, control_totals, ["hits"]).select(
        "utc_date",
        F.col("observed").alias("unique_hits"),
        "expected",
        verdict.alias("verdict"),
    )
