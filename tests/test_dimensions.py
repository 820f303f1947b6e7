"""Tests for the current user and product dimensions and their SCD Type 2 history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, list_data_files, make_df
from tests.tiny_shop import product, user
from tillhouse.plans import dimensions
from tillhouse.sources.schemas import PRODUCTS, USERS


def test_user_upsert_ignores_stale_versions_and_prefers_incoming_on_ties(spark, lake):
    existing = [user(user_id, "2023-02-01", "North") for user_id in (1, 2, 3, 4)]
    incoming = [
        user(1, "2023-01-31", "Stale"),
        user(2, "2023-02-01", "Corrected"),
        user(3, "2023-02-02", "Between"),
        user(3, "2023-02-03", None),
        user(5, "2020-01-01", "New"),
    ]
    dimensions.rebuild_current_users(lake, make_df(spark, USERS, existing))
    result = dimensions.upsert_users(lake, make_df(spark, USERS, incoming))
    assert_rows_equal(
        result.select("user_id", "region", "outcome"),
        [
            (1, "North", "unchanged"),
            (2, "Corrected", "updated"),
            (3, None, "updated"),
            (4, "North", "unchanged"),
            (5, "New", "inserted"),
        ],
    )

    files = list_data_files(lake.silver_root)
    rerun_result = dimensions.upsert_users(lake, make_df(spark, USERS, incoming))
    assert_rows_equal(rerun_result.select("outcome"), [("unchanged",)] * 5)
    assert list_data_files(lake.silver_root) == files


def test_user_updates_do_not_rewrite_existing_files_until_compaction(spark, lake):
    existing = make_df(
        spark, USERS, [user(user_id, "2023-01-01", "North") for user_id in range(2000)]
    )
    updates = make_df(
        spark, USERS, [user(user_id, "2023-01-02", "South") for user_id in range(150)]
    )
    lake.bronze("users").overwrite(existing)
    dimensions.rebuild_current_users(lake, existing, buckets=3)
    dimensions.rebuild_user_history(lake, buckets=3)
    bronze_files = list_data_files(lake.bronze_root)
    silver_files = list_data_files(lake.silver_root)

    dimensions.upsert_users(lake, updates)
    dimensions.merge_user_history(lake, updates)
    assert bronze_files < list_data_files(lake.bronze_root)
    assert silver_files < (files_after_merge := list_data_files(lake.silver_root))
    dimensions.merge_user_history(lake, updates)
    assert list_data_files(lake.silver_root) == files_after_merge

    current = dimensions.current_users(lake)
    history = dimensions.user_history(lake)
    for table, north_count in ((current, 1850), (history, 2000)):
        table.compact()
        assert_rows_equal(
            table.base.read().groupBy("region").count(),
            [("North", north_count), ("South", 150)],
        )
    assert len(list_data_files(lake.silver_root)) == 6


def test_newer_snapshot_with_same_price_is_stored_but_reported_unchanged(spark, lake):
    nan = float("nan")
    existing = [product(nan, "2023-01-01", "a"), product(5.0, "2023-01-01", "b")]
    snapshot = [product(nan, "2023-01-02", "a"), product(None, "2023-01-02", "b")]
    incoming = make_df(spark, PRODUCTS, snapshot)
    dimensions.rebuild_current_products(lake, make_df(spark, PRODUCTS, existing))
    columns = ("product_id", F.day("utc_date"), "previous_price", "outcome")
    result = dimensions.upsert_products(lake, incoming).select(*columns)
    assert_rows_equal(result, [("a", 2, nan, "unchanged"), ("b", 2, 5.0, "updated")])
    rerun_result = dimensions.upsert_products(lake, incoming).select(*columns)
    assert_rows_equal(
        rerun_result, [("a", 2, nan, "unchanged"), ("b", 2, None, "unchanged")]
    )


def test_product_upsert_raises_on_duplicate_keys_in_target(spark, lake):
    duplicates = [product(1.0, "2023-01-01"), product(2.0, "2023-01-02")]
    dimensions.current_products(lake).overwrite(make_df(spark, PRODUCTS, duplicates))
    with pytest.raises(dimensions.DuplicateKeyError, match="product0"):
        dimensions.upsert_products(lake, make_df(spark, PRODUCTS, []))


def test_late_arriving_versions_split_and_merge_validity_intervals(spark, lake):
    existing = [
        *(user(1, f"2023-{month}-01", "North") for month in ("01", "03")),
        *(user(2, f"2023-{month}-01", "North") for month in ("01", "03")),
        user(2, "2023-02-01", "South"),
        user(3, "2023-01-01", None),
    ]
    late_updates = make_df(
        spark, USERS, [user(1, "2023-02-01", "South"), user(2, "2023-02-01", "North")]
    )
    lake.bronze("users").overwrite(make_df(spark, USERS, existing))
    assert dimensions.rebuild_user_history(lake).count() == 5

    for _ in range(2):
        history = dimensions.merge_user_history(lake, late_updates)
        assert_rows_equal(
            history.select(
                "user_id", "region", F.month("valid_from"), F.month("valid_to")
            ),
            [
                (1, "North", 1, 2),
                (1, "South", 2, 3),
                (1, "North", 3, None),
                (2, "North", 1, None),
                (3, None, 1, None),
            ],
        )
