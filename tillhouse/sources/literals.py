"""Small DataFrames built from literals, such as a list of names or job metadata."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def build_literal_structs(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Return the rows as a literal array of structs."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return F.from_json(F.lit(json.dumps(records, default=str)), ArrayType(schema))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from literals in the query plan, so reading it needs no Python worker."""
    rows = list(rows)
    df = spark.range(1, numPartitions=1).select(
        F.inline(build_literal_structs(rows, schema))
    )
    return df if rows else df.limit(0)
