"""Tests for date and numeric column expressions and date ranges."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, make_df
from tillhouse.functions.dates import (
    DateRange,
    floor_div,
    abs_diff_exceeds,
    parse_timestamp,
    to_utc_date,
)
from tillhouse.functions.numbers import midpoint_change_percent, valid_amount_or_null

LEAST, GREATEST = -(2**63), 2**63 - 1

# The unparseable strings are synthetic test data.
TIMESTAMPS = {
    "2021-09-05 17:17:29": datetime(2021, 9, 5, 17, 17, 29),
    "  2021-09-05T17:17:29 ": datetime(2021, 9, 5, 17, 17, 29),
    "2021-09-05T17:17:29.491Z": datetime(2021, 9, 5, 17, 17, 29, 491_000),
    "2021-09-05T23:17:29-05:00": datetime(2021, 9, 6, 4, 17, 29),
    "2021-09-05T17:17:29+0530": datetime(2021, 9, 5, 11, 47, 29),
    "2021-09-05 17:17": datetime(2021, 9, 5, 17, 17),
    "2021-09-05": datetime(2021, 9, 5),
    "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    "2021-02-30 00:00:00": None,
    "0000-00-00 00:00:00": None,
    "2021-09-05 junk": None,
    "07/19/2022 18:40": None,
    "17:17:29": None,
    "now": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_timestamp_uses_utc_in_any_session_timezone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    df = make_df(spark, "text string", [(text,) for text in TIMESTAMPS])
    assert_rows_equal(df.select("text", parse_timestamp("text")), TIMESTAMPS.items())


def test_to_utc_date_ignores_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2021, 9, 5, 23, 59, 59),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    df = make_df(
        spark,
        "moment timestamp",
        [(ts.replace(tzinfo=timezone.utc),) for ts in timestamps],
    )
    assert_rows_equal(
        df.select(to_utc_date("moment")), [(ts.date(),) for ts in timestamps]
    )


def test_floor_div_is_exact_for_negative_and_extreme_values(spark):
    values = [LEAST, -3601, -3600, -1, 0, 3599, 3600, GREATEST]
    df = make_df(spark, "value long", [(value,) for value in values])
    assert_rows_equal(
        df.select("value", floor_div("value", 3600)), [(v, v // 3600) for v in values]
    )


def test_abs_diff_exceeds_is_true_on_overflow(spark):
    cases = [(0, 10, False), (11, 0, True), (LEAST, GREATEST, True), (None, 50, None)]
    df = make_df(spark, "a long, b long", [case[:2] for case in cases])
    assert_rows_equal(
        df.select("a", "b", abs_diff_exceeds(F.col("a"), F.col("b"), 10)), cases
    )


def test_only_finite_non_negative_amounts_are_valid(spark):
    amounts = [None, float("nan"), float("inf"), float("-inf"), -0.01, 0.0, 12.5]
    df = make_df(spark, "amount double", [(amount,) for amount in amounts])
    assert_rows_equal(
        df.select(valid_amount_or_null("amount").alias("usable")).dropna(),
        [(0.0,), (12.5,)],
    )


def test_midpoint_change_percent_rounds_before_scaling(spark):
    cases = [
        (13.0, 15.0, "-14.000000000000002"),
        (17.0, 15.0, "13.0"),
        (15.0, 17.0, "-13.0"),
        (-5.0, -5.0, "0.0"),
        (5.0, -5.0, None),
        (5.0, None, None),
    ]
    df = make_df(spark, "now double, before double", [case[:2] for case in cases])
    pct_change = midpoint_change_percent(F.col("now"), F.col("before"))
    assert_rows_equal(df.select("now", "before", pct_change), cases)


def test_date_range_splits_at_year_boundaries():
    chunks = DateRange(day("2020-12-31"), day("2022-01-01")).by_year()
    assert list(map(str, chunks)) == [
        "2020-12-31_2020-12-31",
        "2021-01-01_2021-12-31",
        "2022-01-01_2022-01-01",
    ]


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(day("2021-01-02"), day("2021-01-01"))
