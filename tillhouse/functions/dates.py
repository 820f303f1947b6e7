"""Date, epoch and timestamp helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"
_MINUTES_PATTERN = _DATE_PATTERN + r"[ T]\d{2}:\d{2}"
_SECONDS_PATTERN = _MINUTES_PATTERN + r":\d{2}(\.\d+)?"
_ZONE_PATTERN = r" ?(Z|UTC|[+-]\d{2}(:?\d{2})?)"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}_{self.last}"

    def holds(self, day: str = "utc_date") -> Column:
        """Return a date range predicate that Spark pushes down to partitions and row groups."""
        return F.col(day).between(self.first, self.last)

    def months(self) -> Column:
        """Return an array column with the start date of each month that overlaps the range."""
        return F.lit(self.month_starts())

    def month_starts(self) -> list[date]:
        first_month, last_month = (
            12 * day.year + day.month - 1 for day in (self.first, self.last)
        )
        return [
            date(month // 12, month % 12 + 1, 1)
            for month in range(first_month, last_month + 1)
        ]

    def by_year(self) -> list[DateRange]:
        """Split the range at calendar year boundaries."""
        return [
            DateRange(
                max(self.first, date(year, 1, 1)), min(self.last, date(year, 12, 31))
            )
            for year in range(self.first.year, self.last.year + 1)
        ]


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def utc_date_in(days: Iterable[date]) -> Column:
    """Check whether ``utc_date`` is in ``days``. A SQL IN list builds faster than ``isin``."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"utc_date IN ({date_literals})") if date_literals else F.lit(False)


def month_start(day: Column | str = "utc_date") -> Column:
    return F.trunc(day, "month").alias("month_start")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. The result is exact for every 64-bit integer."""
    value = F.col(value) if isinstance(value, str) else value
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def abs_diff_exceeds(left: Column, right: Column, threshold: int) -> Column:
    """Check whether two integers differ by more than ``threshold``, handling overflow."""
    abs_diff = F.try_subtract(F.greatest(left, right), F.least(left, right))
    return F.when(
        left.isNotNull() & right.isNotNull(),
        F.coalesce(abs_diff > threshold, F.lit(True)),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, returning null for invalid input.

    The date and time may be separated by a space or ``T``. Fractional seconds and the time zone
    are optional, surrounding spaces are trimmed, and a date without a time is parsed as midnight.
    The format is validated first because a plain cast would default a missing zone to the session
    time zone and a missing date to today.
    """
    text = F.trim(text)
    missing_suffix = (
        F.when(text.rlike(_SECONDS_PATTERN + r"\z"), "Z")
        .when(text.rlike(_SECONDS_PATTERN + _ZONE_PATTERN + r"\z"), "")
        .when(text.rlike(_DATE_PATTERN + r"\z"), "T00:00:00Z")
        .when(text.rlike(_MINUTES_PATTERN + r"\z"), ":00Z")
    )
    with_seconds = F.when(
        text.rlike(_MINUTES_PATTERN + _ZONE_PATTERN + r"\z"),
        F.regexp_replace(text, _MINUTES_PATTERN, "$0:00"),
    )
    return F.coalesce(F.concat(text, missing_suffix), with_seconds).try_cast(
        "timestamp_ltz"
    )
