"""Corpus table reader and DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory. Missing columns raise; extras are dropped."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(
        *REQUIRED_COLUMNS[name]
    )


def find_conflicting_keys(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys that have more than one distinct value."""
    has_conflict = F.min(value_col) < F.max(value_col)
    return (
        df.groupBy(key_col)
        .agg(has_conflict.alias("varies"))
        .filter("varies")
        .select(key_col)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded``, using a null-safe anti join.

    The IDs are materialized first so that Spark has accurate size statistics and shuffles the texts
    only if the IDs are too large to broadcast.
    """
    ids = materialize(excluded.select("doc_id").distinct())
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")
