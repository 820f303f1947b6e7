"""As-of join: match each row to the latest record with the same key at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import floor_div
from tillhouse.functions.keys import complete


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int | None = None,
) -> DataFrame:
    """Add the value columns of the latest matching right row to each left row.

    Unmatched rows get nulls, and null keys never match.

    Both sides are unioned and the right values are forward-filled per key, which avoids a range
    join. Aggregate both sides to one row per key and time first: at daily granularity, the number
    of days then bounds the size of each window partition.

    With a ``tolerance``, times must be integers and right rows older than the tolerance are
    ignored. Each key is then split into time buckets of that length, which bounds partition size
    even at one-second granularity.
    """
    value_cols = [name for name in right_df.columns if name not in (*keys, time_col)]
    probe_df = left_df
    packed_right_df = right_df.filter(complete(*keys, time_col)).select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_fact")
    )
    partition_cols = list(keys)
    if tolerance is not None:
        bucket = floor_div(time_col, max(tolerance, 2))
        probe_df = left_df.withColumn("_block", bucket)
        packed_right_df = packed_right_df.withColumn(
            "_block", F.explode(F.array(bucket, bucket + 1))
        )
        partition_cols.append("_block")

    is_probe = F.col("_fact").isNull()
    fill_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(time_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_df = (
        probe_df.unionByName(packed_right_df, allowMissingColumns=True)
        .withColumn("_latest", F.last("_fact", ignorenulls=True).over(fill_window))
        .filter(is_probe)
    )
    latest = F.col("_latest")
    if tolerance is not None:
        latest = F.when(F.col(time_col) - latest[time_col] <= tolerance, latest)
    return matched_df.select(
        *left_df.columns, *(latest[name].alias(name) for name in value_cols)
    )
