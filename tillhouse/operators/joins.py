"""Joins that tolerate key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import floor_div
from tillhouse.functions.keys import all_of


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise AQE splits skewed partitions, but
    only when both sides come directly from a shuffle. A table that was just grouped by the join
    key does not, so the rebalance hint adds that shuffle.
    """
    return rows.join(table.hint("rebalance"), on, how)


def with_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``others``, using a null-safe semi join."""
    return _join_on_keys(rows, others, keys, "left_semi")


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``others``, using a null-safe anti join."""
    return _join_on_keys(rows, others, keys, "left_anti")


def _join_on_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = others.select(
        *(F.col(key).alias(f"_other_{key}") for key in keys)
    ).distinct()
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys
    )
    return rows.join(other_keys_df, join_condition, how)


def join_within_days(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    day: str,
    other_day: str,
    offsets: tuple[int, int],
    how: str,
) -> DataFrame:
    """Join on ``keys`` where ``other_day`` minus ``day`` is within the inclusive ``offsets``.

    Dates are split into buckets as wide as that range and the bucket is added to the join key.
    Each row is then compared with at most two buckets of candidates, and a hot key is spread
    across all buckets.
    """
    min_offset, max_offset = offsets

    def date_bucket(date_col: str, offset: int) -> Column:
        return floor_div(F.unix_date(date_col) - offset, max_offset - min_offset + 1)

    buckets = F.sequence(
        date_bucket(other_day, max_offset), date_bucket(other_day, min_offset)
    )
    key_aliases = {key: f"_other_{key}" for key in keys}
    bucketed_df = others.withColumnsRenamed(key_aliases).withColumn(
        "_block", F.explode(buckets)
    )
    join_condition = (
        all_of(F.col(key) == F.col(alias) for key, alias in key_aliases.items())
        & (date_bucket(day, 0) == F.col("_block"))
        & F.datediff(other_day, day).between(min_offset, max_offset)
    )
    return rows.join(bucketed_df, join_condition, how).drop(
        "_block", *key_aliases.values()
    )
