"""Compact, losslessly mergeable sketches, such as HyperLogLog for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take about 8 KB and give a standard error of 0.8%.
_LOG_REGISTERS = 14
_MERGE_BUCKETS = 1024


def sketch_key(value: Column) -> Column:
    """Hash a value of any primitive type, or a struct of primitives, for use as sketch input.

    Select this before aggregating: a projection uses code generation, whereas a sketch aggregate
    evaluates its input in interpreted mode.
    """
    return F.when(value.isNotNull(), F.xxhash64(value))


def distinct_sketch(key: Column | str) -> Column:
    """Aggregate a column of ``sketch_key`` values into a HyperLogLog sketch, ignoring nulls."""
    return F.hll_sketch_agg(key, _LOG_REGISTERS)


def distinct_estimate(key: Column | str) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(key))


def merged_estimate(sketch_col: str) -> Column:
    """Merge a column of sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def merge_bucket() -> Column:
    """Return the first-stage grouping key for aggregating a whole table into one sketch.

    Each scan task produces its own partial sketch. Merging within buckets and then across them
    means that, even with a million sketches, no task merges more than about a thousand at a time.
    """
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")
