"""Maintain the user and product dimensions as current-state and SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc_date
from tillhouse.operators.dedupe import compare_rows, latest_per_key, get_upsert_changes
from tillhouse.operators.joins import with_keys
from tillhouse.operators.neighbours import build_scd2_periods
from tillhouse.plans.bronze import merge_versions
from tillhouse.sales.catalogue import build_price_periods
from tillhouse.sources import schemas
from tillhouse.sources.lake import Lake, publish
from tillhouse.sources.revised import MergeOnReadTable
from tillhouse.sources.scratch import materialize, short_lived
from tillhouse.sources.table import Table, partition_by_hash

USER_ATTRIBUTES = ("email", "region", "tier", "account_status")
USER_BUCKETS = 32


class DuplicateKeyError(RuntimeError):
    """Raised when a table that requires a unique key contains duplicates."""


def current_users(lake: Lake, buckets: int | None = None) -> MergeOnReadTable:
    """Return the current users table. Pass ``buckets`` only to change the count in a rebuild."""
    base_table = _bucket_by_user(
        lake.silver("current_users", schemas.USERS, sort_by=("user_id",)), buckets
    )
    return MergeOnReadTable(base_table, "user_id", "updated_at")


def user_history(lake: Lake, buckets: int | None = None) -> MergeOnReadTable:
    history_schema = build_user_periods(lake.bronze("users").read([])).schema
    base_table = lake.silver(
        "user_history", history_schema, sort_by=("user_id", "valid_from")
    )
    return MergeOnReadTable(_bucket_by_user(base_table, buckets), "user_id")


def current_products(lake: Lake) -> Table:
    return lake.silver("current_products", schemas.PRODUCTS)


def rebuild_current_users(
    lake: Lake, versions_df: DataFrame, buckets: int | None = None
) -> None:
    current_users(lake, buckets).overwrite(
        latest_per_key(versions_df, ["user_id"], "updated_at")
    )


def rebuild_current_products(lake: Lake, versions_df: DataFrame) -> None:
    current_products(lake).overwrite(
        latest_per_key(versions_df, ["product_id"], "utc_date")
    )


def upsert_users(lake: Lake, versions_df: DataFrame) -> DataFrame:
    """Upsert into the current users table and return all users with their upsert ``outcome``.

    Incoming versions win ties and stale versions are ignored. Only changed users are written.
    """
    table = current_users(lake)
    changes_df = _compute_changes(
        table.read_for_merge(), versions_df, "user_id", "updated_at"
    )
    table.revise(changes_df)
    return _with_upsert_outcome(
        table.read(), changes_df, "user_id", schemas.USERS.names
    ).drop("before")


def upsert_products(lake: Lake, versions_df: DataFrame) -> DataFrame:
    """Upsert the current products and return them all with ``previous_price`` and ``outcome``.

    A newer snapshot with the same price and category counts as unchanged.
    """
    table = current_products(lake)
    changes_df = _compute_changes(
        table.read_for_merge(), versions_df, "product_id", "utc_date"
    )
    table.merge(changes_df, ["product_id"])
    current_df = table.read()
    require_unique_key(current_df, "product_id")
    return _with_upsert_outcome(
        current_df, changes_df, "product_id", ["price", "category"]
    ).select(
        *current_df.columns, F.col("before.price").alias("previous_price"), "outcome"
    )


def _compute_changes(
    existing_df: DataFrame, versions_df: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    # Filter the table to the incoming keys first so a small batch can be joined without a shuffle.
    incoming_df = versions_df.select(*existing_df.columns)
    return materialize(
        get_upsert_changes(
            with_keys(existing_df, incoming_df, [key_col]),
            incoming_df,
            key_col,
            version_col,
        )
    )


def require_unique_key(df: DataFrame, key_col: str) -> None:
    duplicate = df.groupBy(key_col).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{duplicate['count']} rows have the {key_col} {duplicate[key_col]!r}"
        )


def _with_upsert_outcome(
    current_df: DataFrame,
    changes_df: DataFrame,
    key_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add each key's pre-upsert row as ``before``, and an ``outcome`` based on ``compare_cols``."""
    previous_df = changes_df.select(
        key_col, F.col("before").alias("old"), F.lit(True).alias("changed")
    )
    before = F.when(F.col("changed"), F.col("old")).otherwise(
        F.struct(*current_df.columns)
    )
    is_updated = F.struct(*compare_cols) != F.struct(
        *(f"before.{name}" for name in compare_cols)
    )
    outcome = F.when(F.col("before").isNull(), "inserted").when(is_updated, "updated")
    return (
        current_df.join(previous_df, key_col, "left")
        .select(*current_df.columns, before.alias("before"))
        .withColumn("outcome", outcome.otherwise("unchanged"))
    )


def rebuild_price_history(lake: Lake) -> DataFrame:
    """Rebuild the silver price history from bronze products and return the stored rows."""
    periods_df = build_price_periods(lake.bronze("products").read())
    return publish(lake.silver("price_history", periods_df.schema), periods_df)


def build_user_periods(versions_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods tracking each user's email, region, tier and status."""
    versions_df = versions_df.select(
        *schemas.USER_VERSION_KEY, *USER_ATTRIBUTES
    ).distinct()
    update_date = to_utc_date("updated_at")
    return build_scd2_periods(
        versions_df, "user_id", "updated_at", USER_ATTRIBUTES, block=update_date
    )


def rebuild_user_history(lake: Lake, buckets: int | None = None) -> DataFrame:
    """Rebuild the silver user history from bronze users and return the stored rows."""
    history = user_history(lake, buckets)
    history.overwrite(build_user_periods(lake.bronze("users").read()))
    return history.read()


def merge_user_history(lake: Lake, versions_df: DataFrame) -> DataFrame:
    """Merge versions into bronze, update the affected periods and return the full history.

    Periods are recomputed from all of a user's versions. A version with no attribute changes is
    absent from the history, but can start a period once a late-arriving version directly precedes it.
    """
    bronze = lake.bronze("users")
    history = user_history(lake)
    key_cols = ["user_id"]
    merge_versions(
        bronze, versions_df.to(bronze.schema).distinct(), schemas.USER_VERSION_KEY
    )
    with short_lived(lake.spark) as persist:
        periods_df = persist(
            build_user_periods(with_keys(bronze.read(), versions_df, key_cols))
        )
        comparison_df = compare_rows(
            periods_df, with_keys(history.read_for_merge(), periods_df, key_cols)
        )
        history.revise(
            with_keys(
                periods_df,
                comparison_df.filter(F.col("in_left") != F.col("in_right")),
                key_cols,
            )
        )
    return history.read()


def _bucket_by_user(table: Table, buckets: int | None) -> Table:
    buckets = buckets or table.buckets() or USER_BUCKETS
    return replace(table, partitioning=partition_by_hash("user_id", buckets))
