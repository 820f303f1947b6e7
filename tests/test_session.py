"""Test concurrent Spark actions and the session configuration they share."""

from __future__ import annotations

from threading import Barrier

import pytest

from tillhouse.session import run_concurrently, sql_default

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_actions_run_concurrently_preserve_order_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def action(name):
        barrier.wait()
        return name, sc.getLocalProperty("team")

    sc.setLocalProperty("team", "sales")
    try:
        results = run_concurrently(
            spark, [lambda: action("first"), lambda: action("second")]
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [("first", "sales"), ("second", "sales")]


def test_exception_propagates_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_sql_default_applies_until_outermost_context_exits(spark):
    with sql_default(spark, CONFIG_KEY, 5):
        with sql_default(spark, CONFIG_KEY, 5):
            pass
        assert spark.conf.get(CONFIG_KEY) == "5"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_sql_default_does_not_override_user_config(spark, configure):
    configure({CONFIG_KEY: 7})
    with sql_default(spark, CONFIG_KEY, 5):
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY) == "7"
