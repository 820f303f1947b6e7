"""``lead`` and ``lag`` for groups too large for one task, and operators built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    block: Column | None = None,
) -> DataFrame:
    """Add the next row's ``value`` within each group as ``output_col``; null for the last row.

    ``block`` splits each group into contiguous ranges of the sort order, such as hours, which are
    sorted independently. Only the last row of each block goes through the group-wide window, to
    fill in values across block boundaries. Omit it when groups are known to be small. For ``lag``,
    pass a descending order.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    if block is None:
        return df.withColumn(output_col, F.lead(value).over(group_window))

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = df.withColumn("_block", block).withColumns(
        {
            output_col: F.lead(value).over(block_window),
            "_opening": F.first(value).over(running_window),
            "_closes": F.lead(F.lit(False), 1, True).over(block_window),
        }
    )
    is_last_in_block = F.col("_closes")
    boundary_df = windowed_df.filter(is_last_in_block).withColumn(
        output_col, F.lead("_opening").over(group_window)
    )
    return (
        windowed_df.filter(~is_last_in_block)
        .unionByName(boundary_df)
        .select(*df.columns, output_col)
    )


def count_transitions(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    block: Column,
    *group_by: str,
) -> DataFrame:
    """Return the count (``moves``) and total ``seconds`` per ``state`` and ``next_state``.

    Each group's events are ordered by time and then state, and the last event transitions to null.
    Results are also grouped by ``group_by``, a subset of ``keys``. Events with the same time and
    state are aggregated into one row before the sort, and counted as zero-duration
    self-transitions.
    """
    event_counts_df = events_df.groupBy(*keys, time_col, state_col).agg(
        F.count("*").alias("events")
    )
    with_next_df = with_next_value(
        event_counts_df,
        "next",
        F.struct(time_col, state_col),
        keys,
        [time_col, state_col],
        block,
    )
    next_event = F.col("next")
    duration = next_event[time_col].cast("decimal(20, 0)") - F.col(time_col)
    next_transition = F.struct(
        next_event[state_col].alias("next_state"),
        F.lit(1).cast("long").alias("moves"),
        duration.cast("double").alias("seconds"),
    )
    self_transition = F.struct(
        F.col(state_col).alias("next_state"),
        (F.col("events") - 1).alias("moves"),
        F.lit(0.0).alias("seconds"),
    )
    return (
        with_next_df.select(
            *group_by,
            F.col(state_col).alias("state"),
            F.inline(F.array(next_transition, self_transition)),
        )
        .filter(F.col("moves") > 0)
        .groupBy(*group_by, "state", "next_state")
        .agg(F.sum("moves").alias("moves"), F.sum("seconds").alias("seconds"))
    )


def build_scd2_periods(
    versions_df: DataFrame,
    key: str,
    time_col: str,
    attributes: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Build SCD Type 2 validity periods from record versions that are unique by key and time.

    A period starts when an attribute changes; null and NaN equal themselves. ``valid_to`` is
    exclusive and null for the current period. See ``with_next_value`` for ``block``.
    """
    attribute_struct = F.struct(*attributes)
    versions_df = versions_df.select(key, time_col, *attributes)
    with_previous_df = with_next_value(
        versions_df, "_before", attribute_struct, [key], [F.desc(time_col)], block
    )
    changes_df = with_previous_df.filter(
        ~attribute_struct.eqNullSafe(F.col("_before"))
    ).drop("_before")
    return with_next_value(
        changes_df, "valid_to", F.col(time_col), [key], [time_col], block
    ).select(
        key,
        F.col(time_col).alias("valid_from"),
        *attributes,
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
