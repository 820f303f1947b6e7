"""Spark session setup and concurrent execution of independent Spark actions.

Job results do not depend on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_defaults_lock = Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order.

    One action's tasks can use the cores that another leaves idle while it plans, commits or
    waits for a straggler task. If one fails, the others still finish before its error is raised.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def sql_default(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a SQL config for the duration of a block, unless the user has already set it.

    The setting is reference-counted across threads and unset when the last block exits.
    """
    session_key = spark, key
    with _defaults_lock:
        use_default = (
            session_key in _default_ref_counts or spark.conf.get(key, None) is None
        )
        if use_default:
            _default_ref_counts[session_key] += 1
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if use_default:
            _release_default(session_key)


def _release_default(session_key: tuple[SparkSession, str]) -> None:
    spark, key = session_key
    with _defaults_lock:
        _default_ref_counts[session_key] -= 1
        if not _default_ref_counts[session_key]:
            del _default_ref_counts[session_key]
            spark.conf.unset(key)
