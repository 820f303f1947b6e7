"""Test that corpus queries with exact results match their reference SQL."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_matches_sql, get_executed_plan
from tillhouse.llm import queries, sql
from tillhouse.llm.__main__ import main


@pytest.mark.parametrize(
    "name",
    [
        "document_quality",
        "page_url_verdicts",
        "near_duplicate_groups",
        "repeated_passage_removal",
    ],
)
def test_query_matches_sql_on_sample_corpus(spark, shop, name):
    result_df = getattr(queries, name)(spark, shop)
    assert assert_matches_sql(result_df, shop, getattr(sql, name.upper())) > 0
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_executed_plan(result_df)
    )


def test_cli_writes_query_result(spark, small_shop, tmp_path):
    main(["page_url_verdicts", small_shop, str(tmp_path / "verdicts")])
    output_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert assert_matches_sql(output_df, small_shop, sql.PAGE_URL_VERDICTS) > 0
