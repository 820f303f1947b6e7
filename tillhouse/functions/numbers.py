"""Amount, ratio and sum expressions that handle null and invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_amount_or_null(col_name: str) -> Column:
    """Return the amount if finite and non-negative, else null. Spark orders NaN above infinity."""
    amount = F.col(col_name)
    return F.when((amount >= 0) & (amount < float("inf")), amount)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def midpoint_change_percent(current: Column, previous: Column) -> Column:
    """Return the change from ``previous`` to ``current`` as a percentage of their mean.

    Consumers of the sales report depend on this string format: the ratio is rounded to two
    decimal places before scaling, so -0.14 is rendered as ``-14.000000000000002``. The result is
    null if either value is null or the mean is zero.
    """
    mean = (current + previous) / 2
    return (F.round(F.try_divide(current - previous, mean), 2) * 100).cast("string")
