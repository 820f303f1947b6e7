"""Deduplication and record version resolution.

These operators use aggregations, so duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from tillhouse.functions.keys import named


def with_fingerprint(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and replace the remaining columns with a 128-bit fingerprint.

    This identifies duplicates without shuffling wide values such as a hit's URLs. The probability
    of any collision among a trillion rows is below 1e-14.
    """
    return df.select(
        *columns, *fingerprint([f for f in df.schema if f.name not in columns])
    )


def fingerprint(fields: Iterable[StructField]) -> list[Column]:
    """Return the nested columns unchanged, followed by two 64-bit hashes of the atomic columns."""
    atomic_cols, nested_cols = [], []
    for field in fields:
        (atomic_cols if isinstance(field.dataType, AtomicType) else nested_cols).append(
            named(field.name)
        )
    # xxhash64 skips nulls, so also hash a null indicator for each atomic column.
    hash_inputs = [*atomic_cols, *(column.isNull() for column in atomic_cols)]
    return [
        *nested_cols,
        *(
            F.xxhash64(F.lit(seed), *hash_inputs).alias(f"print{seed}")
            for seed in (1, 2)
        ),
    ]


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate full rows and select ``columns``, without shuffling the other columns."""
    return with_fingerprint(df, *columns).distinct().select(*columns)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``. Null and NaN equal themselves."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def compare_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs with ``in_left`` and ``in_right`` flags."""
    combined_df = left_df.withColumn("_left", F.lit(True)).unionByName(
        right_df.withColumn("_left", F.lit(False))
    )
    return combined_df.groupBy(*left_df.columns).agg(
        F.max("_left").alias("in_left"), (~F.min("_left")).alias("in_right")
    )


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing_df``.

    Only existing rows whose hash matches an incoming row are compared in full. When the incoming
    hashes are small enough for Spark to broadcast, this avoids shuffling the existing table.
    """
    row_hash = F.xxhash64(*incoming_df.columns)
    hashes_df = incoming_df.select(row_hash.alias("_hash")).distinct()
    candidates_df = existing_df.join(hashes_df, row_hash == F.col("_hash"), "left_semi")
    return (
        compare_rows(incoming_df, candidates_df)
        .filter(~F.col("in_right"))
        .select(*incoming_df.columns)
    )


def find_surplus_rows(
    incoming_df: DataFrame, existing_df: DataFrame, constant_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``incoming_df`` EXCEPT ALL ``existing_df``, without comparing ``constant_cols``."""
    surplus_df = incoming_df.drop(*constant_cols).exceptAll(
        existing_df.drop(*constant_cols)
    )
    return surplus_df.withColumns(
        {name: incoming_df.agg(F.max(name)).scalar() for name in constant_cols}
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the latest row for each key, according to ``order_by``."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def get_upsert_changes(
    existing_df: DataFrame, incoming_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the incoming rows to insert or update in a table with one row per key.

    The latest incoming row for each key is returned unless the existing row is newer or identical.
    ``before`` holds the row being replaced, and is null for inserts.
    """
    row_struct = F.struct(*existing_df.columns)
    candidates_df = latest_per_key(incoming_df, [key], version_col).join(
        existing_df.select(key, row_struct.alias("before")), key, "left"
    )
    is_update = (F.col(version_col) >= F.col("before")[version_col]) & (
        row_struct != F.col("before")
    )
    return candidates_df.filter(F.col("before").isNull() | is_update)
