"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not apply common subexpression elimination inside higher-order function lambdas, so
    an array expression referenced in one would be recomputed for every element.
    """
    return F.transform(F.array(value), body)[0]


def array_sum(integers: Column) -> Column:
    return F.aggregate(integers, F.lit(0), lambda acc, x: acc + x)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
