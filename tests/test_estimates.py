"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import day, run_duckdb, sorted_rows
from tillhouse.functions.sketches import distinct_estimate
from tillhouse.plans.queries import approx_visitor_rollup, visitor_sample
from tillhouse.plans.traffic import update_visitor_sketches
from tillhouse.quality import queries as quality
from tillhouse.quality.screening import find_heavy_hitters
from tillhouse.quality.sql import daily_reconciliation
from tillhouse.sales.queries import approx_order_value_quantiles
from tillhouse.sales.sql import MONTH_START, ORDERS_CTE, USABLE_AMOUNT
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.schemas import VISITOR_KEY
from tillhouse.web.audience import estimate_visitors_per_period
from tillhouse.web.hits import sample_visitors
from tillhouse.web.sql import HAS_VISITOR


@pytest.fixture(params=["awkward_shop", "large_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(result, num_key_columns: int = 2) -> dict[tuple, tuple]:
    rows = sorted_rows(result)
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 1 + 0.04 * exact


def test_distinct_estimate_is_accurate_at_high_cardinality(spark):
    (estimate,) = spark.range(2_000_000).agg(distinct_estimate(F.col("id"))).first()
    assert is_within_tolerance(estimate, 2_000_000)


def test_approx_daily_reconciliation(spark, folder):
    estimates = index_by_key(quality.approx_daily_reconciliation(spark, folder))
    exact = index_by_key(run_duckdb(folder, daily_reconciliation()))
    assert estimates.keys() == exact.keys()
    for key, (estimate, expected, is_suspect) in estimates.items():
        assert (
            is_within_tolerance(estimate, exact[key][0]) and expected == exact[key][1]
        )
        assert is_suspect == (
            None if expected is None else 5 * abs(estimate - expected) > expected
        )


def test_approx_visitor_rollup(spark, folder):
    query = f"""
        SELECT period, start, count(DISTINCT (visid_high, visid_low)) FROM (
            SELECT *, unnest(['day', 'week', 'month', 'all']) AS period,
                unnest([utc_date, date_trunc('week', utc_date)::DATE, {MONTH_START}, NULL]) AS start
            FROM clickstream WHERE {HAS_VISITOR}
        ) GROUP BY ALL
    """
    estimates = index_by_key(approx_visitor_rollup(spark, folder))
    exact = index_by_key(run_duckdb(folder, query))
    assert estimates.keys() == exact.keys()
    assert all(
        is_within_tolerance(estimates[key][0], count) for key, (count,) in exact.items()
    )


def test_incremental_sketch_updates_match_full_recompute(spark, lake, awkward_shop):
    hits_df = read_extract(spark, awkward_shop, "clickstream")
    update_visitor_sketches(
        lake, hits_df.filter(F.col("utc_date") <= day("2023-03-01"))
    )
    sketches_df = update_visitor_sketches(
        lake, hits_df.filter(F.col("utc_date") >= day("2023-03-01"))
    )
    recomputed_df = approx_visitor_rollup(spark, awkward_shop)
    assert sorted_rows(estimate_visitors_per_period(sketches_df)) == sorted_rows(
        recomputed_df
    )


def test_approx_column_cardinality(spark, folder):
    estimates = index_by_key(quality.approx_column_cardinality(spark, folder))
    assert len(estimates) == 36
    for (table, column), (non_null_count, estimate) in estimates.items():
        query = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ((exact_non_null, exact_distinct),) = sorted_rows(run_duckdb(folder, query))
        assert non_null_count == exact_non_null and is_within_tolerance(
            estimate, exact_distinct
        )


def test_approx_order_value_quantiles(spark, folder):
    query = f"""
        WITH {ORDERS_CTE}
        SELECT {MONTH_START}, transaction_type, list_sort(list(total_purchase_usd))
        FROM orders WHERE {USABLE_AMOUNT} IS NOT NULL GROUP BY ALL
    """
    estimates = index_by_key(approx_order_value_quantiles(spark, folder))
    exact = index_by_key(run_duckdb(folder, query))
    assert estimates.keys() == exact.keys()
    for key, (count, *quantiles) in estimates.items():
        (amounts,) = exact[key]
        assert count == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            assert amount in amounts
            assert bisect_left(amounts, amount) <= (probability + 0.001) * count + 1
            assert bisect_right(amounts, amount) >= (probability - 0.001) * count - 1


def test_approx_heavy_hitters(spark, folder):
    query = """
        WITH members(kind, value) AS (
            SELECT 'visitor', visid_high || ':' || visid_low FROM clickstream
            UNION ALL SELECT 'page', pagename FROM clickstream
            UNION ALL SELECT 'email', email FROM transaction_log
            UNION ALL SELECT 'product', unnest(items) FROM transaction_log
        )
        SELECT kind, value, count(*), (sum(count(*)) OVER (PARTITION BY kind))::BIGINT
        FROM members WHERE value IS NOT NULL GROUP BY kind, value
    """
    heavy_hitters = index_by_key(quality.approx_heavy_hitters(spark, folder))
    exact = index_by_key(run_duckdb(folder, query))
    assert {
        key for key, (count, total) in exact.items() if 100 * count >= total
    } <= heavy_hitters.keys()
    for key, (estimate, population) in heavy_hitters.items():
        count, total = exact[key]
        assert (
            population == total
            and 200 * count >= total
            and 1000 * abs(estimate - count) <= total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    unique_value = F.col("id").cast("string")
    value = (
        F.when(bucket < 10, "heavy").when(bucket < 14, "light").otherwise(unique_value)
    )
    (heavy_hitter,) = find_heavy_hitters(
        {"ids": spark.range(500_000).select(value)}
    ).collect()
    assert (
        heavy_hitter.key_value == "heavy" and abs(heavy_hitter.estimate - 5000) <= 500
    )


def test_sample_keeps_all_hits_for_ten_percent_of_visitors(spark, folder):
    query = f"""
        SELECT visid_high, visid_low, count(*) FROM clickstream WHERE {HAS_VISITOR} GROUP BY ALL
    """
    sample = index_by_key(visitor_sample(spark, folder))
    population = index_by_key(run_duckdb(folder, query))
    assert sample.items() <= population.items()
    assert abs(len(sample) - len(population) / 10) <= 1 + 1.2 * sqrt(len(population))


def test_sample_depends_only_on_visitor_key_fraction_and_seed(spark, shop):
    hits_df = read_extract(spark, shop, "clickstream")

    def get_sampled_keys(df, fraction, seed):
        return set(
            sorted_rows(sample_visitors(df, fraction, seed).select(*VISITOR_KEY))
        )

    baseline = get_sampled_keys(hits_df, 0.1, 1)
    assert baseline == get_sampled_keys(
        hits_df.select(*VISITOR_KEY).distinct().repartition(3), 0.1, 1
    )
    assert baseline < get_sampled_keys(
        hits_df, 0.2, 1
    ) and baseline != get_sampled_keys(hits_df, 0.1, 2)
