"""Incrementally fetch the days missing from bronze out of the source tables into the stage.

A source is any DataFrame with a ``utc_date`` column, such as a directory of files or a database
table. The date range is a simple predicate, so Spark can push it down to the source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.progress import Phase
from tillhouse.sources.lake import Lake, get_feed
from tillhouse.sources.table import Table

# The source may still correct dimension versions dated up to this many days before a run.
_DIMENSION_LOOKBACK_DAYS = 2


def build_fetch_phase(
    lake: Lake, sources: Mapping[str, DataFrame], run_date: date, watermark: date | None
) -> Phase:
    """Build a phase with one step per source table, each overwriting that table's staged data."""
    return {
        f"fetch_{name}": partial(fetch, lake, name, source, run_date, watermark)
        for name, source in sources.items()
    }


def fetch(
    lake: Lake,
    table_name: str,
    source: DataFrame,
    run_date: date,
    watermark: date | None,
) -> None:
    """Stage the complete days (those before ``run_date``) that a table's next load needs.

    Fact feeds are fetched from the watermark inclusive. Dimensions are fetched for the last two
    days, or from their latest loaded date if runs were missed. An empty table gets a full load.
    """
    start_date = watermark
    if get_feed(table_name).version_key:
        (last_loaded_date,) = (
            lake.bronze(table_name).read().agg(F.max("utc_date")).first()
        )
        start_date = last_loaded_date and min(
            last_loaded_date, run_date - timedelta(days=_DIMENSION_LOOKBACK_DAYS)
        )
    write_to_stage(
        lake.stage(table_name),
        filter_since(source, start_date).filter(F.col("utc_date") < run_date),
    )


def filter_since(df: DataFrame, start_date: date | None) -> DataFrame:
    """Return the rows on or after ``start_date``, or all rows if it is None."""
    return df if start_date is None else df.filter(F.col("utc_date") >= start_date)


def write_to_stage(stage: Table, df: DataFrame) -> None:
    """Overwrite the stage using the source schema, so that the checks can detect schema drift."""
    replace(stage, schema=df.schema).overwrite(df)
