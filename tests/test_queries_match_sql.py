"""Test that each built-in query with a reference SQL statement returns exactly the same result."""

from __future__ import annotations

import re
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_executed_plan
from tillhouse.quality.queries import refetch_comparison
from tillhouse.quality.sql import REFETCH_COMPARISON
from tillhouse.registry import discover_queries
from tillhouse.sources.extracts import import_extracts
from tillhouse.sources.lake import Lake


def build_sql_test_params(*domains: str) -> list:
    return [
        pytest.param(query, statement, id=name)
        for domain in domains
        for name, query in discover_queries(domain).items()
        if (
            statement := getattr(
                import_module(f"tillhouse.{domain}.sql"), name.upper(), None
            )
        )
    ]


@pytest.mark.parametrize(
    "query, statement",
    build_sql_test_params("sales", "quality", "web", "plans", "streaming"),
)
def test_query_matches_sql_on_edge_case_data(spark, awkward_shop, query, statement):
    result_df = query(spark, awkward_shop)
    assert assert_matches_sql(result_df, awkward_shop, statement) > 0
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )


@pytest.mark.parametrize(
    "query, statement", build_sql_test_params("sales", "quality", "web")
)
def test_query_matches_sql_on_sample_data(spark, shop, query, statement):
    assert assert_matches_sql(query(spark, shop), shop, statement) > 0


def test_refetch_comparison_matches_sql_on_lake_with_schema_drift(
    spark, awkward_shop, tmp_path
):
    import_extracts(Lake.under(spark, str(tmp_path)), awkward_shop)
    assert_matches_sql(
        refetch_comparison(spark, str(tmp_path)), awkward_shop, REFETCH_COMPARISON
    )
