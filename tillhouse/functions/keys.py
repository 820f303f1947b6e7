"""Predicates and sort expressions for composite keys."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def complete(*col_names: str) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def composite_key(*col_names: str) -> Column:
    """Combine the columns into a struct key, or return null if any of them is null."""
    parts = (F.col(name).alias(f"part{i}") for i, name in enumerate(col_names))
    return F.when(complete(*col_names), F.struct(*parts))


def nulls_last_sort_key(*col_names: str) -> Column:
    """Return a struct that contains the columns and sorts by them in order, with nulls last."""
    field_pairs = [
        (F.col(name).isNull().alias(f"no_{name}"), F.col(name)) for name in col_names
    ]
    return F.struct(*(field for pair in field_pairs for field in pair))
