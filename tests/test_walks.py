"""Test PageRank and campaign removal effects against exact solutions of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import assert_rows_equal, run_duckdb, sorted_rows
from tillhouse.web.queries import page_importance
from tillhouse.web.sql import PAGE_TRANSITIONS


@pytest.fixture(params=["awkward_shop", "shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_page_rank_matches_stationary_distribution(spark, folder):
    transitions = sorted_rows(run_duckdb(folder, PAGE_TRANSITIONS))
    page_index = {page: i for i, page in enumerate({row[0] for row in transitions})}
    num_pages = len(page_index)
    transition_matrix = np.zeros((num_pages, num_pages))
    for source, target, count, *_ in transitions:
        if target not in (None, source):
            transition_matrix[page_index[source], page_index[target]] = count
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transition_matrix.T,
        np.full(num_pages, 0.15 / num_pages),
    )
    assert_rows_equal(
        page_importance(spark, folder), zip(page_index, expected.tolist()), 1e-8
    )
