"""Exact distinct counts for every grouping set of a cube."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total


def distinct_cube(
    df: DataFrame, dimensions: Sequence[str], id_cols: Mapping[str, Column]
) -> DataFrame:
    """Count the distinct non-null values of each of ``id_cols`` in every cell of the cube.

    All ``id_cols`` must have the same type. ``grouping_code`` is a bitmask of the rolled-up
    dimensions, with the first dimension as the most significant bit.

    A plain cube would shuffle every row once per grouping set and id column. However, an id that
    occurs in only one base cell, as nearly every hit id does, adds exactly 1 to each rollup of
    that cell. Those ids are pre-aggregated, and only the rest are expanded individually across the
    grouping sets. Each partition of the window that separates them has at most one row per base
    cell.
    """
    measure_ids = F.array(
        *(
            F.struct(F.lit(name).alias("measure"), value.alias("id"))
            for name, value in id_cols.items()
        )
    )
    cell_ids_df = df.select(*dimensions, F.inline(measure_ids)).distinct()
    in_multiple_cells = F.count("*").over(Window.partitionBy("measure", "id")) > 1
    base_counts_df = (
        cell_ids_df.withColumn("followed", F.when(in_multiple_cells, F.col("id")))
        .groupBy("measure", "followed", *dimensions)
        .agg(F.count("id").alias("ids"))
    )

    grouping_code = F.col("grouping_code")
    masked_dimensions = {
        name: F.when(F.getbit(grouping_code, F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    distinct_count = F.when(F.col("followed").isNull(), F.sum("ids")).otherwise(1)
    return (
        base_counts_df.withColumn(
            "grouping_code", F.explode(F.lit(list(range(2 ** len(dimensions)))))
        )
        .withColumns(masked_dimensions)
        .groupBy("measure", "followed", grouping_code, *dimensions)
        .agg(distinct_count.alias("ids"))
        .groupBy(grouping_code, *dimensions)
        .agg(*(total("ids", F.col("measure") == name).alias(name) for name in id_cols))
    )
