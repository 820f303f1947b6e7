"""Approximate checks for tables where exact checks are too expensive.

Each check runs in a single scan and shuffles only sketches of bounded size.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from tillhouse.functions.numbers import total
from tillhouse.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_bucket,
    merged_estimate,
    sketch_key,
)
from tillhouse.operators.unions import union_with_label
from tillhouse.quality.reconcile import unpivot_metric_ids, with_expected_totals


def approx_reconcile_daily_counts(
    hits: DataFrame, control_totals: DataFrame, tolerance_divisor: int = 5
) -> DataFrame:
    """Estimate daily hits and visitors; ``suspect`` if off by over expected / tolerance_divisor."""
    estimates = (
        unpivot_metric_ids(hits, "utc_date")
        .withColumn("key", sketch_key(F.col("id")))
        .groupBy("utc_date", "metric")
        .agg(distinct_estimate("key").alias("estimate"))
    )
    expected = F.col("expected").cast("decimal(20, 0)")
    return with_expected_totals(estimates, control_totals).withColumn(
        "suspect", F.abs(F.col("estimate") - expected) * tolerance_divisor > expected
    )


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def to_sketch_key(field: StructField) -> Column:
        value = F.col(field.name)
        # Hashing skips null array elements, so serialize complex types to JSON first.
        atomic_value = (
            value if isinstance(field.dataType, AtomicType) else F.to_json(value)
        )
        return sketch_key(atomic_value).alias(field.name)

    def partial_agg(name: str) -> Column:
        aggs = F.count(name).alias("filled"), distinct_sketch(name).alias("sketch")
        return F.struct(*aggs).alias(name)

    def final_agg(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            total(f"{name}.filled").alias("filled_rows"),
            merged_estimate(f"{name}.sketch").alias("distinct_estimate"),
        )

    return (
        df.select(*map(to_sketch_key, df.schema))
        .groupBy(merge_bucket())
        .agg(*map(partial_agg, df.columns))
        .agg(F.array(*map(final_agg, df.columns)).alias("columns"))
        .select(F.inline("columns"))
    )


def find_heavy_hitters(
    keys_by_type: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Return all values with at least ``min_share`` of an input's rows, and none below half that.

    Each input has a single string column; nulls are ignored. The frequent-items sketch's error is
    under 10% of ``min_share``, so a threshold at 75% of ``min_share`` gives both guarantees.
    """
    values = union_with_label(
        "key_type",
        {name: df.toDF("key_value").dropna() for name, df in keys_by_type.items()},
    )
    k = F.lit(ceil(2 / min_share))
    max_items_tracked = F.lit(ceil(40 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("key_value"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, k)
    return (
        values.groupBy("key_type", merge_bucket())
        .agg(sketch.alias("sketch"), F.count("*").alias("population"))
        .groupBy("key_type")
        .agg(top_k.alias("top"), F.sum("population").alias("population"))
        .select(
            "key_type", F.inline("top").alias("key_value", "estimate"), "population"
        )
        .filter(F.col("estimate") >= F.col("population") * (0.75 * min_share))
    )
