"""Fuzzy string matching within an edit distance of one, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup


def join_within_one_edit(
    query_df: DataFrame, reference_df: DataFrame, query_col: str, reference_col: str
) -> DataFrame:
    """Return the row pairs whose non-empty strings have an edit ``distance`` of 0 or 1.

    Each reference string is indexed by itself and by each of its single-character deletions along
    with the position. Each query string probes only the index keys reachable by one edit. Strings
    that share a key therefore match, and a common substring, such as an email domain, does not
    create a hot key.

    Only hashes go through the large shuffle. The strings are joined back for the candidate pairs
    and verified by Levenshtein distance, so hash collisions cannot cause false positives.
    """
    position, no_deletion = F.col("_place"), F.lit(0)
    num_partitions = int(query_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def explode_positions(df: DataFrame, text_col: str) -> DataFrame:
        positions = F.explode(F.sequence(no_deletion, F.length(text_col))).alias(
            "_place"
        )
        # Repartition explicitly, or Spark would size partitions by the input before the explode.
        texts_df = (
            df.select(text_col)
            .distinct()
            .repartition(num_partitions, F.xxhash64(text_col))
        )
        return texts_df.select(text_col, F.xxhash64(text_col).alias("_id"), positions)

    def delete_at_position(text_col: str) -> Column:
        shortened = F.overlay(text_col, F.lit(""), position, F.lit(1))
        return F.when(position == no_deletion, F.col(text_col)).otherwise(shortened)

    index_df = explode_positions(reference_df, reference_col).select(
        F.col("_id").alias("_known"),
        F.xxhash64(position, delete_at_position(reference_col)).alias("_entry"),
    )
    substitution_key = F.xxhash64(position, F.col("_rest"))
    insertion_key = F.xxhash64(no_deletion, F.col("_rest"))
    deletion_key = F.xxhash64(position + 1, query_col)
    probe_keys = F.explode(F.array(substitution_key, insertion_key, deletion_key))
    probes_df = (
        explode_positions(query_df, query_col)
        .withColumn("_rest", delete_at_position(query_col))
        .select(F.col("_id").alias("_typed"), probe_keys.alias("_entry"))
    )
    # Force a sort-merge join: Spark underestimates both exploded sides and might broadcast one.
    candidates_df = (
        probes_df.join(index_df.hint("merge"), "_entry").drop("_entry").distinct()
    )

    with_query_df = lookup(
        candidates_df, query_df, F.col("_typed") == F.xxhash64(query_col), "inner"
    )
    return (
        lookup(
            with_query_df,
            reference_df,
            F.col("_known") == F.xxhash64(reference_col),
            "inner",
        )
        .drop("_typed", "_known")
        .withColumn("distance", F.levenshtein(query_col, reference_col, 1))
        .filter(F.col("distance") >= 0)
    )
