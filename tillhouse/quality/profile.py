"""Table profiling: missing values, duplicates, data types, category counts and ranges.

All findings use the same long format, ``(check_name, column_name, text_value, amount)``, so that
profiles from all tables and runs can be stored and queried together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tillhouse.functions.keys import named
from tillhouse.functions.numbers import total
from tillhouse.operators.dedupe import count_duplicates, with_fingerprint
from tillhouse.sources import schemas
from tillhouse.sources.literals import create_literal_df, build_literal_structs
from tillhouse.sources.schemas import BIGINT, STRING, schema
from tillhouse.sources.scratch import materialize

CATEGORY_COLUMNS = ("campaign", "currency", "os", "pagename")
TIME_COLUMNS = (
    "cust_hit_time_gmt",
    "first_hit_time_gmt",
    "hit_time_gmt",
    "visit_start_time_gmt",
)

FINDINGS_SCHEMA = schema(
    check_name=STRING, column_name=STRING, text_value=STRING, amount=BIGINT
)

# Table-level aggregate expressions, keyed by (check name, optional column name).
_Metrics = dict[tuple[str, str | None], Column]


@dataclass(frozen=True)
class TableProfile:
    """A table's findings, its deduplicated rows, and named listings of records that fail checks."""

    findings: DataFrame
    deduplicated: DataFrame
    listings: Mapping[str, DataFrame] = field(default_factory=dict)


def profile_clickstream(hits: DataFrame) -> TableProfile:
    """Profile row, duplicate and null counts, types, deduplicated category counts and time ranges.

    Only the category columns and a fingerprint are shuffled, regardless of table width. Duplicates
    don't affect a minimum or maximum, so the ranges are computed in the same scan as the nulls.
    """
    range_metrics = {
        (check, name): agg_func(F.col(name).try_cast("long"))
        for check, agg_func in (("min", F.min), ("max", F.max))
        for name in TIME_COLUMNS
    }
    type_findings = [("type", name, dtype, None) for name, dtype in hits.dtypes]
    conformed = add_missing_columns(hits, schemas.CLICKSTREAM)
    duplicate_counts = count_duplicates(with_fingerprint(conformed, *CATEGORY_COLUMNS))
    findings = _union_findings(
        _compute_metrics(
            conformed,
            {("rows", None): F.count("*")} | _null_metrics(hits) | range_metrics,
        ),
        _compute_metrics(duplicate_counts, _duplicate_row_metrics()),
        _count_category_values(duplicate_counts, CATEGORY_COLUMNS),
        create_literal_df(hits.sparkSession, type_findings, FINDINGS_SCHEMA),
    )
    return TableProfile(findings, hits.distinct())


def profile_transactions(transactions: DataFrame) -> TableProfile:
    """Count null and missing values; count and list duplicate order ids and negative amounts."""
    amount_column = "total_purchase_usd"
    conformed = add_missing_columns(transactions, schemas.TRANSACTIONS)
    duplicate_ids = materialize(_find_duplicate_keys(conformed, "order_id"))
    findings = _union_findings(
        _compute_metrics(
            conformed,
            _null_metrics(transactions)
            | _missing_metrics(transactions)
            | _negative_metrics(amount_column),
        ),
        _count_as_finding(duplicate_ids, "duplicate_keys", "order_id"),
    )
    listings = {
        "repeated_order_ids": duplicate_ids,
        "negative_amounts": conformed.filter(_is_negative(amount_column)),
    }
    return TableProfile(findings, transactions.distinct(), listings)


def profile_users(users: DataFrame) -> TableProfile:
    """Count missing values, duplicates, users with multiple versions and shared emails."""
    conformed = add_missing_columns(users, schemas.USERS)
    user_emails = (
        conformed.filter(F.col("email").isNotNull())
        .select("email", "user_id")
        .distinct()
    )
    findings = _union_findings(
        _compute_metrics(users, _missing_metrics(users)),
        _profile_versions(conformed, "user_id"),
        _count_as_finding(
            _find_duplicate_keys(user_emails, "email"), "shared", "email"
        ),
    )
    return TableProfile(findings, users.distinct())


def profile_products(products: DataFrame) -> TableProfile:
    """Count missing values, duplicates, products with multiple versions and negative prices."""
    conformed = add_missing_columns(products, schemas.PRODUCTS)
    findings = _union_findings(
        _compute_metrics(
            conformed, _missing_metrics(products) | _negative_metrics("price")
        ),
        _profile_versions(conformed, "product_id"),
    )
    return TableProfile(findings, products.distinct())


PROFILERS: dict[str, Callable[[DataFrame], TableProfile]] = {
    "clickstream": profile_clickstream,
    "transaction_log": profile_transactions,
    "users": profile_users,
    "products": profile_products,
}


def profile_table(table_name: str, df: DataFrame) -> TableProfile:
    """Profile a DataFrame with the profiler registered for ``table_name``."""
    if table_name not in PROFILERS:
        raise ValueError(
            f"No checks for {table_name!r}; choose from {', '.join(PROFILERS)}"
        )
    return PROFILERS[table_name](df)


def add_missing_columns(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Add any missing schema columns as typed nulls so that every check can run."""
    missing_fields = [
        field for field in expected_schema if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def _union_findings(*findings: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, findings)


def _compute_metrics(df: DataFrame, metrics: _Metrics) -> DataFrame:
    """Compute table-level metrics in a single aggregation, returning one finding per metric."""
    labels = build_literal_structs(
        [(*label, None, None) for label in metrics], FINDINGS_SCHEMA
    )
    return (
        df.agg(F.array(*metrics.values()).cast("array<bigint>").alias("amounts"))
        .select(F.posexplode("amounts").alias("place", "amount"))
        .select(
            labels[F.col("place")].withField("amount", F.col("amount")).alias("finding")
        )
        .select("finding.*")
    )


def _null_metrics(df: DataFrame) -> _Metrics:
    return {("nulls", name): F.count_if(F.isnull(named(name))) for name in df.columns}


def _missing_metrics(df: DataFrame) -> _Metrics:
    """Build per-column counts of missing values: nulls, plus NaNs in floating-point columns."""
    metrics = {}
    for column in df.schema:
        is_missing = F.isnull(named(column.name))
        if isinstance(column.dataType, (DoubleType, FloatType)):
            is_missing |= F.isnan(named(column.name))
        metrics["missing", column.name] = F.count_if(is_missing)
    return metrics


def _is_negative(column: str) -> Column:
    return F.col(column).try_cast("double") < 0


def _negative_metrics(column: str) -> _Metrics:
    return {("negative", column): F.count_if(_is_negative(column))}


def _duplicate_row_metrics(distinct_count: Column | int = 1) -> _Metrics:
    return {("duplicate_rows", None): total(F.col("copies") - distinct_count)}


def _profile_versions(df: DataFrame, key: str) -> DataFrame:
    """Count a dimension's duplicate rows and its keys with more than one distinct row."""
    key_counts = (
        count_duplicates(with_fingerprint(df, key))
        .groupBy(key)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
    )
    versions = F.col("versions")
    version_metrics = {("several_versions", key): F.count_if(versions > 1)}
    return _compute_metrics(
        key_counts, _duplicate_row_metrics(versions) | version_metrics
    )


def _count_category_values(
    duplicate_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # Referencing ``copies`` stops it being pruned, so Spark reuses the duplicate count's shuffle.
    row_count = F.count_if(F.col("copies") > 0)
    string_columns = [F.col(name).cast("string").alias(name) for name in columns]
    return (
        duplicate_counts.unpivot("copies", string_columns, "column_name", "text_value")
        .groupBy("column_name", "text_value")
        .agg(row_count.alias("amount"))
        .withColumn("check_name", F.lit("category"))
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def _count_as_finding(df: DataFrame, check: str, column: str) -> DataFrame:
    return _compute_metrics(df, {(check, column): F.count("*")})
