"""Streaming jobs that incrementally maintain sales tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DateRange, month_start, utc_date_in
from tillhouse.operators.joins import join_within_days
from tillhouse.quality.audits import get_order_records
from tillhouse.sales.report import (
    PRODUCT_MONTH_COLUMNS,
    REPORT_WINDOW,
    monthly_net_units,
)
from tillhouse.sales.units import is_purchase, is_return
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, schema
from tillhouse.sources.scratch import short_lived
from tillhouse.sources.table import Partitioning
from tillhouse.streaming.live import LiveTable, create_foreach_batch_table

NET_SALES = schema(
    product_id=STRING,
    transaction_year=INT,
    transaction_month=INT,
    total_items_sold=BIGINT,
    entries=BIGINT,
)
CONFIRMATIONS = schema(
    order_id=STRING, confirmed_date=DATE, booked_date=DATE, booked=BOOLEAN
)

_CUSTOMER_PRODUCT_KEY = ("email", "product_id")
_IS_RETURN_BY_UNIT_COLUMN = {"purchased_units": False, "returned_units": True}
_BY_WEEK = Partitioning("week_start", lambda: F.trunc("utc_date", "week"))


def monthly_net_sales(
    lake: Lake, transactions: DataFrame, window: DateRange = REPORT_WINDOW
) -> LiveTable:
    """Maintain monthly net units per product, updating past months for returns and late purchases.

    Net units for the customers in a micro-batch are computed before and after the batch, and the
    delta is applied to the gold table. A row is deleted when its ``entries`` count drops to zero.
    """
    job_name = "monthly_net_sales"
    metric_columns = ("total_items_sold", "entries")
    table = lake.gold(job_name, NET_SALES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_merged(batch_id):
            return
        with short_lived(lake.spark) as persist:
            before_df, after_df = map(
                monthly_net_units,
                _split_before_and_after(persist(_get_affected_days(batch_df))),
            )
            updated_df = (
                table.read()
                .unionByName(
                    before_df.withColumns(
                        {name: -F.col(name) for name in metric_columns}
                    )
                )
                .unionByName(after_df)
                .groupBy(*PRODUCT_MONTH_COLUMNS)
                .agg(*(F.sum(name).alias(name) for name in metric_columns))
            )
            table.rewrite(updated_df.filter(F.col("entries") > 0), batch_id=batch_id)

    units_df = _explode_units(transactions, window)
    changes_df = units_df.withColumn("added", F.lit(1)).unionByName(
        _compute_returner_totals(units_df, window), allowMissingColumns=True
    )
    return create_foreach_batch_table(lake, job_name, changes_df, table, process_batch)


def _explode_units(transactions: DataFrame, window: DateRange) -> DataFrame:
    """Return one row per unit purchased or returned within the date range."""
    return (
        transactions.filter(window.holds() & (is_purchase() | is_return()))
        # Hash the email because erasure requests cannot be applied to the state store.
        .withColumn("email", F.unhex(F.sha2("email", 256)))
        .withColumn("product_id", F.explode("items"))
        .filter(F.col("product_id").isNotNull())
        .select(*_CUSTOMER_PRODUCT_KEY, "utc_date", is_return().alias("is_return"))
    )


def _compute_returner_totals(units_df: DataFrame, window: DateRange) -> DataFrame:
    """Return each day's ``total`` units to date for the batch's customers who returned the product.

    The state store holds one row per customer and product, with a counter for each purchase date
    and each return date, so the date range bounds the row size.
    """
    counter_key = 2 * F.unix_date("utc_date") + F.col("is_return").cast("int")
    # approx_top_k is exact here because it has capacity for every possible key in the date range.
    max_counters = F.lit(2 * ((window.last - window.first).days + 1))
    counters = F.call_function("approx_top_k", counter_key, max_counters, max_counters)
    return (
        units_df.groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(counters.alias("counters"))
        .filter(F.exists("counters.item", lambda item: item % 2 != 0))
        .select(*_CUSTOMER_PRODUCT_KEY, F.inline("counters"))
        .select(
            *_CUSTOMER_PRODUCT_KEY,
            F.date_from_unix_date(F.shiftright("item", 1)).alias("utc_date"),
            (F.col("item") % 2 != 0).alias("is_return"),
            F.col("count").alias("total"),
        )
    )


def _get_affected_days(changes_df: DataFrame) -> DataFrame:
    """Return the customer-days a batch can affect, with unit counts ``before`` and ``after`` it.

    If a customer has not returned the product, new rows cannot affect their earlier purchases, so
    those are excluded. The customer and exact date of their new purchases are irrelevant, so these
    are aggregated by month with a null email.
    """
    total_units = F.sum("total")
    added_units = F.count("added")
    units_after = F.coalesce(total_units, added_units)
    daily_df = changes_df.groupBy(*_CUSTOMER_PRODUCT_KEY, "utc_date", "is_return").agg(
        total_units.isNotNull().alias("has_returned"),
        (units_after - added_units).alias("before"),
        units_after.alias("after"),
    )
    has_returned = F.col("has_returned")
    return daily_df.groupBy(
        F.when(has_returned, F.col("email")).alias("email"),
        "product_id",
        F.when(has_returned, F.col("utc_date"))
        .otherwise(month_start())
        .alias("utc_date"),
    ).agg(
        *(
            F.sum(F.when(F.col("is_return") == return_flag, F.col(snapshot))).alias(
                f"{name}_{snapshot}"
            )
            for name, return_flag in _IS_RETURN_BY_UNIT_COLUMN.items()
            for snapshot in ("before", "after")
        )
    )


def _split_before_and_after(daily_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return pre-batch and post-batch snapshots in the ``count_daily_customer_units`` schema."""

    def select_snapshot(snapshot: str) -> DataFrame:
        unit_columns = (
            F.coalesce(f"{name}_{snapshot}", F.lit(0)).alias(name)
            for name in _IS_RETURN_BY_UNIT_COLUMN
        )
        return daily_df.select(
            *_CUSTOMER_PRODUCT_KEY, "utc_date", *unit_columns
        ).filter(F.greatest(*_IS_RETURN_BY_UNIT_COLUMN) > 0)

    return select_snapshot("before"), select_snapshot("after")


def order_confirmations(
    lake: Lake,
    hits: DataFrame,
    transactions: DataFrame,
    days_early: int = 1,
    days_late: int = 3,
) -> LiveTable:
    """Match each web order confirmation to its earliest booking date within the allowed range.

    Either side may arrive first, with any delay: an unmatched confirmation is written immediately
    as not booked and updated when the booking arrives. Each micro-batch recomputes only the date
    partitions it can affect.
    """
    job_name = "order_confirmations"
    orders_df = get_order_records(hits, transactions)
    ledger = lake.stream_ledger(
        job_name, orders_df.schema, partitioning=_BY_WEEK, sort_by=("utc_date",)
    )
    table = lake.gold(
        job_name, CONFIRMATIONS, partitioning=Partitioning("confirmed_date")
    )
    day_offsets = (-days_early, days_late)

    def read_orders(dates: set[date], booked: bool) -> DataFrame:
        week_starts = {day - timedelta(days=day.weekday()) for day in dates}
        records_df = ledger.read(week_starts).filter(
            utc_date_in(dates) & (F.col("booked") == booked)
        )
        return records_df.drop("booked").distinct()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Replaying a batch is safe: duplicate ledger records do not change the matches.
        ledger.append(batch_df.distinct())
        batch_dates = (
            day for (day,) in batch_df.select("utc_date").distinct().collect()
        )
        affected_dates = _expand_dates(batch_dates, -days_late, days_early)
        matches_df = join_within_days(
            read_orders(affected_dates, booked=False).withColumnRenamed(
                "utc_date", "confirmed_date"
            ),
            read_orders(_expand_dates(affected_dates, *day_offsets), booked=True),
            keys=["order_id"],
            day="confirmed_date",
            other_day="utc_date",
            offsets=day_offsets,
            how="left",
        )
        table.replace_partitions(
            matches_df.groupBy("order_id", "confirmed_date")
            .agg(F.min("utc_date").alias("booked_date"))
            .withColumn("booked", F.col("booked_date").isNotNull())
        )

    return create_foreach_batch_table(lake, job_name, orders_df, table, process_batch)


def _expand_dates(
    dates: Iterable[date], first_offset: int, last_offset: int
) -> set[date]:
    offsets = range(first_offset, last_offset + 1)
    return {day + timedelta(days=offset) for day in dates for offset in offsets}
