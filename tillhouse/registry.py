"""Discovery of predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = ("plans", "sales", "quality", "web", "streaming", "models")

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module (default: all packages)."""
    modules = (
        import_module(f"tillhouse.{package}.queries")
        for package in packages or QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
