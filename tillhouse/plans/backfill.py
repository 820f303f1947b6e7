"""Backfill a feed over a long date range, one calendar year at a time."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.dates import DateRange, utc_today
from tillhouse.plans.bronze import promote
from tillhouse.plans.fetch import write_to_stage
from tillhouse.plans.progress import RunProgress, StepListener
from tillhouse.sources.lake import Lake
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import DATE, schema


def backfill(
    lake: Lake,
    table_name: str,
    source: DataFrame,
    start_date: date,
    end_date: date | None = None,
    before_step: StepListener | None = None,
) -> DataFrame:
    """Load ``source`` into bronze from ``start_date`` through ``end_date`` (default: yesterday).

    Each year is written to its own staging directory and promoted from there. After an
    interruption, repeating the call loads only the unfinished years. Returns the source and bronze
    row counts for each year.
    """
    bronze_table = lake.bronze(table_name)
    date_range = DateRange(start_date, end_date or utc_today() - timedelta(days=1))
    yearly_steps = (
        {str(year): partial(_load, lake, table_name, source, year)}
        for year in date_range.by_year()
    )
    RunProgress(lake, f"backfill_{table_name}", str(date_range)).run(
        yearly_steps, before_step
    )
    return _build_backfill_summary(source, bronze_table.read(), date_range)


def _load(lake: Lake, table_name: str, source: DataFrame, chunk: DateRange) -> None:
    write_to_stage(
        lake.stage(table_name, fetch=str(chunk)), source.filter(chunk.holds())
    )
    promote(lake, table_name, watermark=None, fetch=str(chunk))


def _build_backfill_summary(
    source: DataFrame, bronze_df: DataFrame, date_range: DateRange
) -> DataFrame:
    def group_by_year(df: DataFrame) -> GroupedData:
        return df.filter(date_range.holds()).groupBy(F.year("utc_date").alias("year"))

    chunks_df = create_literal_df(
        source.sparkSession,
        [(chunk.first, chunk.last) for chunk in date_range.by_year()],
        schema(first_day=DATE, last_day=DATE),
    )
    bronze_counts_df = group_by_year(bronze_df).agg(
        F.count("*").alias("loaded_rows"),
        F.count_distinct("utc_date").alias("loaded_days"),
    )
    return (
        chunks_df.withColumn("year", F.year("first_day"))
        .join(
            group_by_year(source).agg(F.count("*").alias("source_rows")), "year", "left"
        )
        .join(bronze_counts_df, "year", "left")
        .drop("year")
        .fillna(0)
    )
