"""Detect schema, row and category drift between staged and stored data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import compare_rows, distinct_rows, with_fingerprint
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import STRING, schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shapes import SchemaGroup

ColumnSpecs = dict[str, tuple[str, bool]]

_COLUMN_CHANGES_SCHEMA = schema(
    column_name=STRING, status=STRING, old_type=STRING, new_type=STRING
)


def columns_of(schema_groups: Sequence[SchemaGroup]) -> ColumnSpecs:
    """Map each column to its data types and whether it is present in every file."""
    types_by_column = defaultdict(list)
    for group in schema_groups:
        for field in group.schema:
            types_by_column[field.name].append(field.dataType.simpleString())
    return {
        name: (" | ".join(sorted(set(dtypes))), len(dtypes) == len(schema_groups))
        for name, dtypes in types_by_column.items()
    }


def detect_schema_drift(
    spark: SparkSession, stored: ColumnSpecs, staged: ColumnSpecs
) -> DataFrame:
    """Classify each column in either schema as added, removed, type_changed or unchanged.

    A column present in all stored files but only some staged files counts as removed, and the
    reverse counts as added.
    """

    def classify_column(name: str) -> tuple:
        (old_type, in_all_stored), (new_type, in_all_staged) = (
            specs.get(name, (None, False)) for specs in (stored, staged)
        )
        old_presence = (name in stored, in_all_stored)
        new_presence = (name in staged, in_all_staged)
        if old_presence != new_presence:
            return (
                name,
                "added" if new_presence > old_presence else "removed",
                old_type,
                new_type,
            )
        return (
            name,
            "unchanged" if old_type == new_type else "type_changed",
            old_type,
            new_type,
        )

    return create_literal_df(
        spark, map(classify_column, stored | staged), _COLUMN_CHANGES_SCHEMA
    )


def compare_refetched_days(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """For each refetched day, count the distinct rows found in both fetches or in only one.

    Rows are compared on their common columns. Stored data is only read from the earliest staged
    date onward.
    """
    common_columns = [name for name in stored.columns if name in staged.columns]
    overlap = stored.filter(F.col("utc_date") >= staged.agg(F.min("utc_date")).scalar())
    in_stored = F.col("in_left")
    in_staged = F.col("in_right")
    return (
        compare_rows(overlap.select(*common_columns), staged.select(*common_columns))
        .groupBy("utc_date")
        .agg(
            F.count_if(in_stored & in_staged).alias("in_both"),
            F.count_if(~in_staged).alias("only_stored"),
            F.count_if(~in_stored).alias("only_staged"),
            F.every(in_stored & in_staged).alias("identical"),
            (F.some(in_stored) & F.some(in_staged)).alias("fetched_twice"),
        )
        .filter("fetched_twice")
        .drop("fetched_twice")
    )


def find_mismatched_days(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return days where the target has missing, extra or changed rows, with both row counts.

    Each side is aggregated to a daily row count and checksum, so full rows are never shuffled.
    """

    def compute_checksums(df: DataFrame, prefix: str) -> DataFrame:
        fingerprints = with_fingerprint(df.select(*source.columns), "utc_date")
        row_hash = F.xxhash64(F.to_json(F.struct(*fingerprints.columns))).cast(
            "decimal(28, 0)"
        )
        return fingerprints.groupBy("utc_date").agg(
            F.count("*").alias(f"{prefix}_rows"), F.sum(row_hash).alias(f"{prefix}_sum")
        )

    return (
        compute_checksums(source, "source")
        .join(compute_checksums(target, "copy"), "utc_date", "full")
        .fillna(0)
        .filter("source_rows <> copy_rows OR source_sum <> copy_sum")
        .select("utc_date", "source_rows", "copy_rows")
    )


def detect_category_drift(
    stored: DataFrame, staged: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each category value's row count and share, labeling it new, gone or kept."""

    def deduplicate_and_label(df: DataFrame, is_staged: bool) -> DataFrame:
        return distinct_rows(df, *columns).withColumn("is_staged", F.lit(is_staged))

    counts = materialize(
        deduplicate_and_label(stored, False)
        .unionByName(deduplicate_and_label(staged, True))
        .unpivot("is_staged", list(columns), "column_name", "text_value")
        .groupBy("column_name", "text_value")
        .agg(
            F.count_if(~F.col("is_staged")).alias("stored_rows"),
            F.count_if("is_staged").alias("staged_rows"),
        )
    )
    first_column_counts = counts.filter(F.col("column_name") == columns[0])
    stored_total, staged_total = first_column_counts.agg(
        F.sum("stored_rows"), F.sum("staged_rows")
    ).first()
    status = F.when(F.col("stored_rows") == 0, "new").when(
        F.col("staged_rows") == 0, "gone"
    )
    return counts.withColumns(
        {
            "stored_share": F.try_divide("stored_rows", F.lit(stored_total or 0)),
            "staged_share": F.try_divide("staged_rows", F.lit(staged_total or 0)),
            "status": status.otherwise("kept"),
        }
    )
